"""The stages of PHI detection for uploads."""
