"""Spark jobs that turn an online shop's department exports into a star-schema warehouse."""

__version__ = "0.1.0"
