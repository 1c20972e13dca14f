"""Compliance scores and reports for the uploads."""
