"""Audits of residual exposure after masking and of token integrity."""
