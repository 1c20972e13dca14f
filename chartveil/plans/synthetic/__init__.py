"""Synthetic versions of the raw tables."""
