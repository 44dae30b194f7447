"""Structured Streaming jobs. Each consumes streaming DataFrames and persists its tables in a directory."""
