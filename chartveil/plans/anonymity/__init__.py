"""K-anonymity and re-identification risk of masked patients."""
