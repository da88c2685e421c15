"""Log and clickstream analytics on Spark, for both batch and streaming sources."""

__version__ = "0.1.0"
