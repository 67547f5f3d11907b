"""SimHash near-duplicate detection using exact multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments, each of which keys one hash table. Two fingerprints with a small Hamming distance
differ in very few bits in at least one segment, so probing a small Hamming ball around each segment finds every match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
)

from rowrelay.llm.batches import Arrays, arrow_column
from rowrelay.llm.components import node_key, with_connected_components
from rowrelay.llm.documents import document_key, pack_columns, unpack_columns
from rowrelay.operators.sieve import FIXED_WORDS, prefilter_by_keys
from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.support.frames import union_all
from rowrelay.support.scratch import stage

BITS = 64
HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. ``max_bucket`` affects only the search strategy; see `find_near_duplicate_pairs`."""

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    max_bucket: int | None = None

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 2 <= self.segments <= BITS
        ):
            raise ValueError(
                "shingles need a word, the distance can't be negative, and there are 2 to 64 segments"
            )

    def balls(self) -> list[tuple[range, int]]:
        """Return each segment's bit range and probe radius. Pairs outside every radius exceed ``max_distance``."""
        base_radius, remainder = divmod(self.max_distance, self.segments)
        bounds = [
            BITS * segment // self.segments for segment in range(self.segments + 1)
        ]
        balls = [
            (range(bounds[i], bounds[i + 1]), base_radius - (i > remainder))
            for i in range(self.segments)
        ]
        return [(bits, radius) for bits, radius in balls if radius >= 0]

    def bucket_limit(self) -> int:
        """Return the maximum bucket size.

        The default is roughly where verifying a bucket starts to cost more than shuffling a full Hamming ball of probes.
        """
        return self.max_bucket or max(
            64,
            sum(math.comb(BITS, flips) for flips in range(self.max_distance + 1)) // 8,
        )


def find_simhash_components(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, labelling each connected component by its minimum id.

    ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle. Null texts and texts
    without words get fingerprint 0, which is matched like any other. Duplicate rows and ids are preserved. Rows with a
    null id are matched too, and a component with only null ids has a null ``component_id``. Other columns are ignored.
    """
    return _find_components(documents, settings).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the earliest row of each component from `find_simhash_components`, with all its columns.

    Exact duplicates are reduced to one row.
    """
    members = (
        _find_components(documents, settings)
        .filter("group IS NOT NULL")
        .select("document", "group")
    )
    members = stage(members, "simhash-members").frame
    representatives = members.groupBy("group").agg(F.min("document").alias("document"))
    dedup_flags = union_all(
        [members, representatives.withColumn("stays", lit(True))]
    ).groupBy("document")
    dedup_flags = dedup_flags.agg(
        expr("count(stays) > 0 AS stays"),
        expr("count_if(stays IS NULL) > 1 AS repeated"),
    )
    dedup_flags = stage(
        dedup_flags.filter("repeated OR NOT stays"),
        "simhash-verdicts",
        repeated=count_if("repeated"),
    )

    packed = pack_columns(documents, document=document_key()).withColumn(
        "digest", col("document.digest")
    )
    candidates, unaffected = prefilter_by_keys(
        packed, dedup_flags.frame.select("document.digest"), "digest", words=FIXED_WORDS
    )
    if dedup_flags.measures["repeated"]:
        # Deduplicate before the join so that identical rows are combined map-side and cannot skew a task.
        candidates = candidates.dropDuplicates(["document"])
    keys_to_drop = dedup_flags.frame.filter("NOT stays").select("document")
    return unpack_columns(
        unaffected.unionByName(candidates.join(keys_to_drop, "document", "left_anti"))
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint: each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return edges ``a, b`` between all unique ``fingerprint, first_id`` rows within ``max_distance`` of each other.

    Joining an oversized bucket to its probes would compare all pairs in it. Its members are removed from the index and
    probe the Hamming ball around their full fingerprint instead, which bounds the work per fingerprint and loses no edges.
    """
    tables, probes = [], []
    for segment, (bits, radius) in enumerate(settings.balls()):
        index_key = _bucket_key("fingerprint", segment, bits)
        probe_key = _bucket_key("flipped", segment, bits)
        tables.append(
            fingerprints.select(
                index_key,
                col("fingerprint").alias("other"),
                col("first_id").alias("other_id"),
            )
        )
        probes.append(
            _expand_hamming_ball(fingerprints, bits, radius)
            .filter(probe_key <= index_key)
            .select(probe_key, "fingerprint", "first_id")
        )
    index = union_all(tables)
    oversized_buckets = stage(
        index.groupBy("bucket").count().filter(col("count") > settings.bucket_limit()),
        "simhash-crowds",
    )

    candidates = []
    if oversized_buckets.rows:
        members = index.join(oversized_buckets.frame, "bucket", "left_semi")
        members = members.selectExpr(
            "other AS fingerprint", "other_id AS first_id"
        ).distinct()
        full_index = fingerprints.selectExpr(
            "fingerprint AS flipped", "fingerprint AS other", "first_id AS other_id"
        )
        candidates.append(
            _expand_hamming_ball(members, range(BITS), settings.max_distance).join(
                full_index, "flipped"
            )
        )
        index = index.join(oversized_buckets.frame, "bucket", "left_anti")
    candidates.append(union_all(probes).join(index, "bucket"))
    matches = union_all(candidates).filter(
        expr("bit_count(fingerprint ^ other)").between(1, settings.max_distance)
    )
    return matches.select(
        node_key("first_id", "fingerprint").alias("a"),
        node_key("other_id", "other").alias("b"),
    )


def _find_components(documents: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Assign each document to a connected component.

    The result also includes ``document`` and ``group``, which identifies a multi-row component even if it has no id.
    """
    spark = documents.sparkSession
    kernel = partial(_compute_fingerprints, settings.shingle_words)
    fingerprint = arrow_column(
        spark, kernel, "bigint", col("text").cast("binary")
    ).alias("fingerprint")
    hashed_docs = stage(
        documents.select("doc_id", document_key().alias("document"), fingerprint),
        "simhashes",
    ).frame

    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    fingerprints = stage(fingerprints, "simhash-classes").frame
    labels = with_connected_components(
        fingerprints, "fingerprint", find_near_duplicate_pairs(fingerprints, settings)
    )
    labels = stage(labels.select("fingerprint", "group"), "simhash-labels")
    hashed_docs = join_lookup(
        hashed_docs,
        labels.frame,
        ["fingerprint"],
        "document",
        fits_broadcast(spark, labels.rows),
    )
    return hashed_docs.withColumn("component_id", coalesce("group.id", "doc_id"))


def _compute_fingerprints(shingle_words: int, arrays: Arrays) -> Arrays:
    for texts in arrays:
        yield pa.array(
            [
                compute_fingerprint(text or b"", shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )


def _bucket_key(fingerprint_column: str, segment: int, bits: range) -> Column:
    """Combine the segment index and the segment's bits into a single bucket key."""
    value = shiftrightunsigned(fingerprint_column, bits.start).bitwiseAND(
        2 ** len(bits) - 1
    )
    return (value * BITS + segment).alias("bucket")


def _expand_hamming_ball(df: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode each fingerprint into one ``flipped`` value per combination of up to ``radius`` flips within ``bits``."""
    df = df.withColumns({"flipped": col("fingerprint"), "bit": lit(bits.start - 1)})
    for _ in range(radius):
        # Bits are chosen in ascending order; bits.stop is a sentinel meaning no more flips.
        df = df.withColumn(
            "bit", expr(f"explode(sequence(least(bit + 1, {bits.stop}), {bits.stop}))")
        )
        df = df.withColumn(
            "flipped",
            expr(f"IF(bit < {bits.stop}, flipped ^ shiftleft(1L, bit), flipped)"),
        )
    return df.drop("bit")
