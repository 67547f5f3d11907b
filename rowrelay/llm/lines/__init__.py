"""Near-duplicate line removal using an exact set-similarity join."""
