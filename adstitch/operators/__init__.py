"""DataFrame transformations shared by the batch and the streaming jobs."""
