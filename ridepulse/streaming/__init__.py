"""Incremental processing: streaming ingest of trip and rating files, and batch merges
into already-published tables."""
