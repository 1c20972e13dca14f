"""Detect, score and mask protected health information (PHI) in Spark tables."""
