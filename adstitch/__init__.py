"""Click attribution for ad impression and click events, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
