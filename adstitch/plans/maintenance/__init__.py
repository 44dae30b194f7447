"""Maintenance jobs for the stored tables and logs."""
