"""DataFrame, file system and scratch storage utilities that are independent of the replication logic."""
