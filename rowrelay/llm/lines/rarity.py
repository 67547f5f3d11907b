"""Approximate corpus-wide token frequencies, stored in a fixed-size table.

Tokens are hashed into cells, so a rare token may share a count with others. Collisions only add candidates: prefix
filtering is exact under any token ordering, as long as all lines use the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowrelay.llm.batches import Batches, map_batches, slice_texts
from rowrelay.llm.words import split_words

CELL_BITS = 22
LEVEL_BITS = 7

_NUM_PAGES = 1024
_LEVELS_PER_DOUBLING = 2


def compute_token_frequency_levels(documents: DataFrame) -> np.ndarray:
    """Return a one-byte, log-scaled token count for each of the four million hash cells."""
    schema = "page bigint, cells binary"
    counts = map_batches(
        documents.filter("text IS NOT NULL").select("text"), _count_cells, schema
    )
    levels = np.zeros(2**CELL_BITS, np.uint8).reshape(_NUM_PAGES, -1)
    for page, cells in (
        counts.groupBy("page").applyInArrow(_compute_page_levels, schema).collect()
    ):
        levels[page] = np.frombuffer(cells, np.uint8)
    return levels.ravel()


def hashes_to_cells(hashes: np.ndarray) -> np.ndarray:
    """Map unsigned hashes of any width to cell indices using their leading bits."""
    return (hashes >> (8 * hashes.itemsize - CELL_BITS)).astype(np.intp)


def count_upper_bound(levels: np.ndarray) -> np.ndarray:
    """Return an upper bound on a cell's token count for each frequency level."""
    return np.exp2(levels / _LEVELS_PER_DOUBLING)


def _count_cells(batches: Batches) -> Batches:
    counts = np.zeros(2**CELL_BITS, np.uint32)
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            np.add.at(
                counts,
                hashes_to_cells(split_words(batch["text"][chunk]).hashes),
                np.uint32(1),
            )
    pages = counts.reshape(_NUM_PAGES, -1)
    nonempty_pages = np.flatnonzero(pages.any(axis=1))
    yield pa.record_batch(
        {
            "page": nonempty_pages,
            "cells": pa.array(
                [pages[page].tobytes() for page in nonempty_pages], pa.binary()
            ),
        }
    )


def _compute_page_levels(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**CELL_BITS // _NUM_PAGES, np.int64)
    for batch in parts:
        page = batch["page"][:1]
        for cells in batch["cells"]:
            counts += np.frombuffer(cells.as_buffer(), np.uint32)
    levels = np.ceil(_LEVELS_PER_DOUBLING * np.log2(counts + 1)).astype(np.uint8)
    yield pa.record_batch({"page": page, "cells": [levels.tobytes()]})
