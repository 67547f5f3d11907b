"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Text is split on added tokens and then into words. Each word starts as one token per byte. Two flat lists hold the
tokens and the merge rank of each adjacent pair. Each step scans for the lowest rank, merges that pair, and updates
only the two adjacent ranks. For typical word lengths this is faster than a heap.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, normalizers

from rowrelay.llm.batches import (
    Arrays,
    MemoCache,
    arrow_column,
    sizes_to_offsets,
    slice_texts,
)
from rowrelay.llm.documents import sanitised_text, with_struct_fields

SHORT_WORD_BYTES = 128

_NO_MERGE = 2**30 - 1
_MAX_BMP_CODE_POINT = 0xFFFF
# The byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace character classes.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}


@dataclass(frozen=True)
class Vocabulary:
    """BPE tables. ``ranks`` maps ``left * len(tokens) + right`` to a merge rank; ``merged`` maps ranks to token ids."""

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: dict[int, int]
    merged: list[int]
    added: dict[str, int]
    basic_words: re.Pattern
    all_words: re.Pattern


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document's full text into a ``token_ids`` column, without a shuffle.

    Null or empty text yields an empty array. An added token's literal string is encoded as that token. Rows are
    encoded independently, so duplicates are preserved.
    """
    kernel = partial(_encode_texts, vocabulary)
    return documents.withColumn(
        "token_ids",
        arrow_column(documents.sparkSession, kernel, "array<int>", sanitised_text()),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including added tokens, into a ``decoded`` text column.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    kernel = partial(map, Decoder(vocabulary.tokens))
    return df.withColumn(
        "decoded", arrow_column(df.sparkSession, kernel, "string", col("token_ids"))
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one UDF, using one Python worker per task where `encode` plus `decode` would use two."""
    kernel = partial(_round_trip_texts, vocabulary)
    return_type = "token_ids array<int>, decoded string"
    return with_struct_fields(
        documents,
        arrow_column(documents.sparkSession, kernel, return_type, sanitised_text()),
    )


def merge_by_scanning(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply all merges to one word's byte token ids, lowest rank first, breaking ties by leftmost position."""
    get_rank = vocabulary.ranks.get
    vocab_size = len(vocabulary.tokens)
    merged_ids = vocabulary.merged
    ranks = [
        get_rank(left * vocab_size + right, _NO_MERGE)
        for left, right in zip(parts, parts[1:])
    ]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        pos = ranks.index(min_rank)
        parts[pos] = merged_id = merged_ids[min_rank]
        del parts[pos + 1], ranks[pos]
        if pos:
            ranks[pos - 1] = get_rank(
                parts[pos - 1] * vocab_size + merged_id, _NO_MERGE
            )
        if pos < len(ranks):
            ranks[pos] = get_rank(merged_id * vocab_size + parts[pos + 1], _NO_MERGE)
    return parts


def merge_with_heap(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply the same merges as `merge_by_scanning` using a heap, to avoid quadratic time on long words."""
    end = len(parts)
    vocab_size = len(vocabulary.tokens)
    prev_pos = [*range(-1, end)]
    next_pos = [*range(1, end + 1)]

    def get_rank(pos: int) -> int:
        if pos < 0 or parts[pos] is None or next_pos[pos] == end:
            return _NO_MERGE
        return vocabulary.ranks.get(
            parts[pos] * vocab_size + parts[next_pos[pos]], _NO_MERGE
        )

    heap = sorted((get_rank(pos), pos) for pos in range(end))
    while heap and heap[0][0] != _NO_MERGE:
        rank, pos = heapq.heappop(heap)
        if rank == get_rank(pos):
            parts[pos], parts[next_pos[pos]] = vocabulary.merged[rank], None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
    return [part for part in parts if part is not None]


def _encode_word(vocabulary: Vocabulary, word: str) -> bytes:
    parts = [*map(vocabulary.byte_ids.__getitem__, word.encode())]
    merge = merge_by_scanning if len(parts) <= SHORT_WORD_BYTES else merge_with_heap
    return array("i", merge(parts, vocabulary)).tobytes()


def _encode_texts(vocabulary: Vocabulary, arrays: Arrays) -> Arrays:
    encode_word_cached = MemoCache(partial(_encode_word, vocabulary)).__getitem__
    added_longest_first = sorted(vocabulary.added, key=len, reverse=True)
    added_token_pattern = re.compile(
        f"({'|'.join(map(re.escape, added_longest_first)) or '(?!)'})"
    )

    def encode_segments(text: str) -> Iterator[bytes]:
        for segment in added_token_pattern.split(text):
            if segment in vocabulary.added:
                yield array("i", [vocabulary.added[segment]]).tobytes()
            else:
                is_bmp_only = len(segment.encode("utf-16-le")) == 2 * len(segment)
                word_pattern = (
                    vocabulary.basic_words if is_bmp_only else vocabulary.all_words
                )
                yield b"".join(map(encode_word_cached, word_pattern.findall(segment)))

    for texts in arrays:
        for row_slice in slice_texts(texts):
            encoded = [
                b"".join(encode_segments(text)) for text in texts[row_slice].to_pylist()
            ]
            ids = np.frombuffer(b"".join(encoded), np.int32)
            yield pa.ListArray.from_arrays(
                sizes_to_offsets([len(row) // ids.itemsize for row in encoded]), ids
            )


class Decoder:
    def __init__(self, tokens: list[bytes]):
        self.table = pa.array([*tokens, b""], pa.binary())
        self.unknown = len(tokens)

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        token_bytes = self.table.take(
            np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        )
        rows = pa.ListArray.from_arrays(
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            token_bytes,
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(rows, b"").to_pylist()
            ],
            pa.string(),
        )


def _round_trip_texts(vocabulary: Vocabulary, arrays: Arrays) -> Arrays:
    decoder = Decoder(vocabulary.tokens)
    for ids in _encode_texts(vocabulary, arrays):
        yield pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])


def load_vocabulary(path: Path | str) -> Vocabulary:
    """Load a byte-level BPE file in tokenizers format, ignoring its truncation, padding and post-processor settings."""
    settings = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_settings(settings)
    token_to_id = settings["model"]["vocab"]
    alphabet = _byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in settings["added_tokens"]}
    tokens = [b""] * (max([*token_to_id.values(), *added_tokens.values()]) + 1)
    for token, token_id in (token_to_id | added_tokens).items():
        tokens[token_id] = (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in settings["model"]["merges"]
    ]
    return Vocabulary(
        tokens=tokens,
        byte_ids=[
            token_to_id[character] for character in sorted(alphabet, key=alphabet.get)
        ],
        ranks={
            token_to_id[left] * len(tokens) + token_to_id[right]: rank
            for rank, (left, right) in enumerate(merges)
        },
        merged=[token_to_id[left + right] for left, right in merges],
        added=added_tokens,
        basic_words=_compile_word_pattern(_MAX_BMP_CODE_POINT),
        all_words=_compile_word_pattern(sys.maxunicode),
    )


def _validate_byte_level_settings(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or settings["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token[option]
            for token in settings["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes use their own code point; the rest start at U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 32
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }


@cache
def _compile_word_pattern(last_character: int) -> re.Pattern:
    """Compile the word regex for code points up to ``last_character``. A BMP-only pattern is much faster.

    Regex engines support different Unicode versions, so the character classes are derived from the tokenizers library.
    """
    characters = "".join(
        chr(code) for code in range(last_character + 1) if not 0xD800 <= code <= 0xDFFF
    )
    class_ranges = {}
    for name, class_pattern in _CHARACTER_CLASSES.items():
        matched_chars = normalizers.Replace(
            Regex(f"[^{class_pattern}]+"), ""
        ).normalize_str(characters)
        code_points = np.frombuffer(matched_chars.encode("utf-32-le"), np.uint32)
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        class_ranges[name] = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return re.compile(_WORD_PATTERN.format(**class_ranges))
