"""Structured Streaming jobs that incrementally update tables. They accept streaming DataFrames from any source."""
