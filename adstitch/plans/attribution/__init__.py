"""Batch and streaming click attribution jobs, and analyses for tuning their settings."""
