"""PII detection using validated patterns, plus a character-level BiLSTM-CRF for formats the patterns miss."""
