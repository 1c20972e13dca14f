"""Individual masking functions, each applied to an entire column."""
