"""Structured Streaming jobs over the sale feed: ingest, enrichment and the live month effect."""
