"""Batch jobs that modify stored tables, folders or databases. Each is safe to rerun after an interruption."""
