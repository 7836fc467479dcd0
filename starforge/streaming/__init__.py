"""Structured Streaming loads: arriving rows merged into facts micro-batch by micro-batch."""
