"""I/O for input tables, streams, job outputs and durable job state."""
