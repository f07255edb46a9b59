"""Structured Streaming jobs that keep the customer rollup current."""
