"""Spark-native engine for finding firms whose sustainability rating disagrees with
their financial fundamentals, and for measuring what that means for a portfolio.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), readers
and writers for the raw inputs (``sources``), scalar Column helpers (``functions``),
whole jobs (``plans``) and streaming ingest (``streaming``).
"""

__version__ = "0.1.0"
