"""Column expressions for masking, tokenization, pattern matching and parsing, using only built-in Spark functions."""
