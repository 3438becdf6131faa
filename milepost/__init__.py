"""Long-distance train and flight analytics on Spark."""

__version__ = "0.1.0"
