"""Data-science jobs on Apache Spark: crawling, text search, graphs, models and experiments."""

__version__ = "0.2.0"
