"""Change data capture (CDC) replication on Spark: apply row-change messages to keyed tables and verify the result."""

__version__ = "0.1.0"
