"""Detect and remove exact and near-duplicate passages across documents using seed-chain-align."""
