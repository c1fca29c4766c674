"""Spark jobs that analyze how thumbnail content relates to video performance."""

__version__ = "0.1.0"
