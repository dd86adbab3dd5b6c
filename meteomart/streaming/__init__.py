"""Structured Streaming jobs: ready signals, incremental gold and running totals."""
