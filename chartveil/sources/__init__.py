"""Data sources and sinks: CSV files, stored tables, zones and synthetic patient data."""
