"""A Spark marketing and sales warehouse that builds golden tables and reports from landed feeds."""

__version__ = "0.1.0"
