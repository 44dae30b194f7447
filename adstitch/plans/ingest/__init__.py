"""Event ingestion and export: validation, publishing and the two wire formats."""
