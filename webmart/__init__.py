"""A web analytics warehouse on Spark: ingest, load, model, validate and report on site events."""

__version__ = "0.1.0"
