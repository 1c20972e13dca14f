"""Model training on the input tables."""
