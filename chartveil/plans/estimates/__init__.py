"""Approximate data profiling using sketches and samples."""
