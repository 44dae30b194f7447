"""Streaming jobs that monitor and clean the feeds."""
