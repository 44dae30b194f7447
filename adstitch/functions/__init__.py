"""Column expressions for timestamps, field values, text, and the JSON and protobuf wire formats."""
