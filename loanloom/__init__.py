"""Validate, clean, load and analyse loan applications and credit histories on Apache Spark."""

__version__ = "0.1.0"
