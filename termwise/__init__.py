"""Term-to-term student persistence analytics on Apache Spark."""

__version__ = "0.2.0"
