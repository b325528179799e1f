"""Change-data-capture ingestion, monitoring and load generation on Spark."""

__version__ = "0.1.0"
