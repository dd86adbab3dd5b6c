"""Composed jobs: each reads its inputs, runs one plan and writes a lake layer or a sink."""
