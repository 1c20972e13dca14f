"""Scanning, masking and export of entire tables and CSV files."""
