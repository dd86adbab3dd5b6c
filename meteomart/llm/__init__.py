"""Operators that turn a raw web corpus into training data: filters, deduplication, scoring and packing."""
