"""Batch jobs that persist their output and are safe to rerun after an interruption."""
