"""Validation of landed CSV lines and ingestion into the raw zone."""
