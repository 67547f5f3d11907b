"""Data sources and sinks: message brokers, Parquet folders, checkpoint logs and SQL databases."""
