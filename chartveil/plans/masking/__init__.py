"""Masking of uploads according to each upload's findings and mode."""
