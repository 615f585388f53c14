"""Change data capture on Spark: replicate change topics into an index, search it and audit it."""

__version__ = "0.1.0"
