"""Load a paginated movie catalogue into a star schema with Spark, then monitor, maintain and analyse it."""

__version__ = "0.1.0"
