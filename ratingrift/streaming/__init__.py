"""Streaming ingest: rating, fundamentals and vendor-file upserts keyed by ticker."""
