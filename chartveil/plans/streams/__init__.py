"""Streaming jobs run as backfills over static tables."""
