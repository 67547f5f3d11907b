"""Locate public tokenizer files. They are read once on the driver and shipped with the tasks."""

from __future__ import annotations

import os
from pathlib import Path


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name
