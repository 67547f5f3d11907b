"""Bulk shuffle of small records. Each bucket's records are packed into one value to avoid Spark's per-row overhead.

An *occurrence* records that a document contains a hashed ``key`` at position ``word``. A bucket keeps only each batch's
earliest occurrence of a key in memory. The rest are streamed, so a key can have any number of occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from rowrelay.llm.batches import Batches, map_batches, sizes_to_offsets

PACKED_SCHEMA = "bucket int, is_repeat boolean, records binary"
OCCURRENCE_FIELDS = {
    "key": "i8",
    "rank": "i8",
    "digest": "i8",
    "word": "i4",
    "state": "i1",
}

# Occurrence state flags. A key's earliest occurrence also records whether any occurrence of the key is open
# (_WANTED) and whether the key appears in another document (_SHARED).
OPEN, _WANTED, _SHARED = 1, 2, 4


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def build_records(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    records = np.zeros(len(columns["digest"]), kind)
    for name, values in columns.items():
        records[name] = values
    return records


def serialise_runs(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialise consecutive runs of records, with the given ``sizes``, as one binary value per run."""
    offsets = (sizes_to_offsets(sizes) * records.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, (offsets, records))]
    )


def pack_records(
    records: np.ndarray, hash_field: str, num_buckets: int, is_repeat: bool = False
) -> pa.RecordBatch:
    """Partition records by ``hash_field`` and return one `PACKED_SCHEMA` row per non-empty bucket."""
    bucket_ids = ((records[hash_field] >> 32).astype(np.uint32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    records = records.take(np.argsort(bucket_ids, kind="stable"))
    sizes = np.bincount(bucket_ids)
    non_empty = np.flatnonzero(sizes)
    values = serialise_runs(records, sizes[non_empty])
    columns = {
        "bucket": non_empty.astype(np.int32),
        "is_repeat": np.full(len(non_empty), is_repeat),
        "records": values,
    }
    return pa.record_batch(columns)


def map_buckets(
    packed: DataFrame, kernel: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Repartition by bucket and apply a kernel that reads its batches via `read_buckets` or `read_shared_occurrences`."""
    return map_batches(
        packed.repartition("bucket").sortWithinPartitions("bucket", "is_repeat"),
        kernel,
        schema,
    )


def read_buckets(batches: Batches, kind: np.dtype) -> Iterator[np.ndarray]:
    return (
        _concat_chunks(chunks, kind)
        for _, chunks in groupby(_iter_chunks(batches), itemgetter(0))
    )


def pack_occurrences(occurrences: np.ndarray, num_buckets: int) -> Batches:
    if len(occurrences):
        occurrences, earliest_idx, _ = group_by_key(occurrences)
        yield pack_records(occurrences.take(earliest_idx), "key", num_buckets)
        yield pack_records(
            occurrences.take(np.delete(np.arange(len(occurrences)), earliest_idx)),
            "key",
            num_buckets,
            is_repeat=True,
        )


def read_shared_occurrences(
    batches: Batches, kind: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of occurrences and the earliest occurrence of each one's key.

    Only keys that appear in multiple documents and have at least one open occurrence are included.
    """
    for (_, is_repeat), chunks in groupby(_iter_chunks(batches), itemgetter(0)):
        if not is_repeat:
            occurrences, earliest_idx, group_ids = group_by_key(
                _concat_chunks(chunks, kind)
            )
            earliest, keys = (
                occurrences.take(earliest_idx),
                occurrences["key"][earliest_idx],
            )
            is_shared = earliest["state"] & (_WANTED | _SHARED) == _WANTED | _SHARED
            parts = [(occurrences, group_ids)]
        else:
            repeats = (_concat_chunks([chunk], kind) for chunk in chunks)
            parts = (
                (records, keys.searchsorted(records["key"])) for records in repeats
            )
        for records, group_ids in parts:
            shared_idx = np.flatnonzero(is_shared[group_ids])
            yield records.take(shared_idx), earliest.take(group_ids[shared_idx])


def _iter_chunks(batches: Batches) -> Iterator[tuple[tuple[int, bool], bytes]]:
    for batch in batches:
        for chunk_key, rows in groupby(
            zip(*(column.to_pylist() for column in batch.columns)), itemgetter(0, 1)
        ):
            yield chunk_key, b"".join(map(itemgetter(2), rows))


def _concat_chunks(
    chunks: Iterable[tuple[tuple[int, bool], bytes]], kind: np.dtype
) -> np.ndarray:
    return np.frombuffer(b"".join(map(itemgetter(1), chunks)), kind)


def group_by_key(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort occurrences by key and aggregate each key's state flags onto its earliest occurrence.

    Returns the sorted occurrences, the index of each key's earliest occurrence and each occurrence's group id.
    """
    occurrences = occurrences.take(np.argsort(occurrences["key"].copy()))
    is_boundary = occurrences["key"][1:] != occurrences["key"][:-1]
    group_ids = sizes_to_offsets(is_boundary)
    earliest_idx = np.flatnonzero(np.append(True, is_boundary))
    repeated = candidates = np.flatnonzero(
        np.append(~is_boundary, False) | np.append(False, ~is_boundary)
    )
    for name in ("rank", "digest", "word"):
        minima = np.full(len(earliest_idx), np.iinfo(np.int64).max)
        values = occurrences[name][candidates].astype(np.int64)
        np.minimum.at(minima, group_ids[candidates], values)
        candidates = candidates[values == minima[group_ids[candidates]]]
    earliest_idx[group_ids[candidates]] = candidates
    state = occurrences["state"].copy()
    digest = occurrences["digest"]
    key_earliest = earliest_idx[group_ids[repeated]]
    state |= (state & OPEN) * _WANTED
    state[key_earliest[state[repeated] & _WANTED > 0]] |= _WANTED
    state[
        key_earliest[
            (state[repeated] & _SHARED > 0) | (digest[repeated] != digest[key_earliest])
        ]
    ] |= _SHARED
    occurrences["state"] = state
    return occurrences, earliest_idx, group_ids
