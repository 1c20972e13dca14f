"""Models that support de-identification, trained and applied on Spark."""
