"""Record linkage and deduplication of person records on Apache Spark."""

__version__ = "0.1.0"
