"""Masked relations, the analytics zone and external data releases."""
