"""Spark jobs and operators for cleaning, querying and validating film, indicator and university records."""

__version__ = "0.1.0"
