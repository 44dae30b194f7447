"""Timing and data quality audits for the feeds."""
