"""Apache Spark pipeline that transforms raw job board responses into a star schema and reports."""

__version__ = "0.1.0"
