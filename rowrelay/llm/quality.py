"""Quality filtering by tokenizer fertility: text that public vocabularies encode unusually poorly is rarely prose.

Typical values vary by language and script, so the threshold bands are fitted to the corpus itself.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from types import MappingProxyType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    percentile,
    rint,
    size,
    when,
    xxhash64,
)

from rowrelay.llm.batches import (
    Arrays,
    MemoCache,
    arrow_column,
    sizes_to_offsets,
    slice_texts,
)
from rowrelay.llm.documents import (
    pack_columns,
    unpack_columns,
    sanitised_text,
    with_struct_fields,
)
from rowrelay.operators.skew import fits_broadcast, join_lookup
from rowrelay.support.scratch import stage

# Words in other scripts count as "Unlisted", and those without letters as "Other".
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Han",
    "Hiragana",
    "Katakana",
    "Hangul",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Telugu",
    "Thai",
    "Georgian",
    "Armenian",
    "Ethiopic",
)

# Minimum characters per token and maximum fallback share, for scripts with too few documents to fit a band.
# Text without letters must meet prose thresholds. Unlisted scripts have no entry, as their prose can be all raw bytes.
_FIXED_THRESHOLDS = {
    "Latin": (1.0, 0.4),
    "Cyrillic": (0.8, 0.4),
    "Greek": (0.7, 0.5),
    "Arabic": (0.7, 0.5),
    "Hebrew": (0.7, 0.5),
    "Han": (0.55, 0.8),
    "Hiragana": (0.7, 0.4),
    "Katakana": (0.6, 0.5),
    "Hangul": (0.7, 0.7),
    "Devanagari": (0.6, 0.5),
    "Bengali": (0.4, 0.6),
    "Tamil": (0.75, 0.6),
    "Telugu": (0.4, 0.8),
    "Thai": (0.75, 0.4),
    "Georgian": (0.35, 0.5),
    "Armenian": (0.6, 0.5),
    "Ethiopic": (0.36, 0.92),
    "Other": (2.5, 0.15),
}
_LEAST_CHARS, _MOST_FALLBACK = (
    dict(zip(_FIXED_THRESHOLDS, bounds)) for bounds in zip(*_FIXED_THRESHOLDS.values())
)
_SCRIPT_NAMES = ("Other", *SCRIPTS, "Unlisted")

# Pre-tokenization regex used with byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PIECE_CHARS = 1024
_SLICE_BYTES = 2 * 2**20
_BAND_ROW_BYTES = 160
_IQR_PER_STDDEV = 1.349
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, script string, "
    "chars_per_token double, fallback_share double, token_entropy double"
)


class Vocabularies(NamedTuple):
    """Byte-level BPE ranks, and a SentencePiece model with byte fallback."""

    ranks: dict[bytes, int]
    pieces: bytes


class Threshold(NamedTuple):
    """A bound on a metric: an upper bound if ``side`` is 1, a lower bound if -1.

    It is at least ``margin + ratio * median`` from the group's median. If no group is large enough, it falls back to
    the script's entry in ``by_script``, and then to ``otherwise``.
    """

    reason: str
    measure: str
    side: int
    otherwise: float
    margin: float = 0.0
    ratio: float = 0.0
    by_script: Mapping[str, float] = MappingProxyType({})


@dataclass(frozen=True)
class QualityRules:
    """Filter settings. Fitted bounds are at least ``deviations`` standard deviations (IQR estimate) from the median."""

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 4.0
    min_group: int = 20
    limits: Sequence[Threshold] = (
        Threshold(
            "short_tokens",
            "chars_per_token",
            -1,
            otherwise=0.3,
            ratio=0.2,
            by_script=_LEAST_CHARS,
        ),
        Threshold("long_tokens", "chars_per_token", 1, otherwise=12.0, ratio=1.5),
        Threshold(
            "byte_fallback",
            "fallback_share",
            1,
            otherwise=1.0,
            margin=0.15,
            by_script=_MOST_FALLBACK,
        ),
        Threshold("low_entropy", "token_entropy", -1, otherwise=3.0, margin=1.25),
    )


def load_vocabularies(ranks_path: Path | str, model_path: Path | str) -> Vocabularies:
    """Read a ``.tiktoken`` rank file and a SentencePiece model."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    return Vocabularies(
        {base64.b64decode(token): int(rank) for token, rank in lines},
        Path(model_path).read_bytes(),
    )


def measure_quality(documents: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Add quality metrics computed over each full text, without a shuffle.

    * ``n_words``, ``word_chars`` and ``n_symbols`` (the number of characters in ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in a trigram that occurs more than once;
    * ``script``: the dominant script by character count, classifying each word by its first letter;
    * ``chars_per_token`` and ``token_entropy`` under the byte-level vocabulary. This is order-2 Renyi entropy in bits,
      used because its estimate, unlike Shannon entropy's, doesn't grow with text length;
    * ``fallback_share``: the fraction of SentencePiece tokens that are raw bytes.

    Each word is encoded with one leading space, so whitespace doesn't affect tokenization. Null texts and texts
    without words get 0 for the counts and null for the other metrics.
    """
    kernel = partial(_measure_texts, vocabularies)
    return with_struct_fields(
        documents,
        arrow_column(documents.sparkSession, kernel, _METRICS_SCHEMA, sanitised_text()),
    )


def apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``reasons`` and ``kept`` to the result of `measure_quality`.

    The base rules reject short and repetitive texts. Bands are fitted to the remaining rows per ``lang`` and script,
    or per script alone if the language is null, missing or rare. Bounds are inclusive. Duplicate rows all count
    towards the fit and get the same result. The input is written to scratch space, so drop unneeded columns first.
    """
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    lang = col("lang") if "lang" in metrics_df.columns else lit(None).cast("string")
    df = pack_columns(
        stage(metrics_df, "measures").frame,
        base_failed=too_short | repetitive,
        base_reasons=F.array(
            when(too_short, "few_words"), when(repetitive, "repetitive")
        ),
        language=when(lang.isNotNull(), xxhash64("script", lang)),
        script=xxhash64("script"),
    )
    bands = stage(_fit_bands(df.filter("NOT base_failed"), rules), "bands")
    can_broadcast = fits_broadcast(metrics_df.sparkSession, bands.rows, _BAND_ROW_BYTES)
    for join_key in ("language", "script"):
        df = join_lookup(
            df,
            bands.frame.toDF(join_key, f"{join_key}_edges"),
            [join_key],
            "row.chars_per_token",
            can_broadcast,
        )

    bounds = coalesce(
        "language_edges",
        "script_edges",
        F.array(*map(_get_fixed_threshold, rules.limits)),
    )
    violations = [
        when(limit.side * (col("row")[limit.measure] - bounds[i]) > 0, limit.reason)
        for i, limit in enumerate(rules.limits)
    ]
    df = df.withColumn(
        "reasons", array_compact(concat("base_reasons", F.array(*violations)))
    )
    return unpack_columns(
        df.withColumn("kept", size("reasons") == 0), "base_failed", "kept", "reasons"
    )


def _get_fixed_threshold(limit: Threshold) -> Column:
    script_bounds = (
        when(col("row.script") == script, bound)
        for script, bound in limit.by_script.items()
    )
    return coalesce(*script_bounds, lit(limit.otherwise))


def _fit_bands(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``group, edges`` rows. Exact quartiles use values rounded to 0.01 to limit each task's histogram size."""

    def compute_bound(limit: Threshold) -> Column:
        quartiles = percentile(
            rint(col("row")[limit.measure] * 100) / 100, [0.25, 0.5, 0.75]
        )
        spread = rules.deviations * (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
        return quartiles[1] + limit.side * greatest(
            spread, limit.margin + limit.ratio * quartiles[1]
        )

    groups = df.withColumn(
        "group", explode(array_compact(F.array("language", "script")))
    ).groupBy("group")
    bands = groups.agg(
        F.array(*map(compute_bound, rules.limits)).alias("edges"),
        count("*").alias("documents"),
    )
    return bands.filter(col("documents") >= rules.min_group).drop("documents")


class QualityScorer:
    """Computes quality metrics for batches of texts, tokenizing each distinct word only once."""

    def __init__(self, vocabularies: Vocabularies):
        ranks, model = vocabularies
        self.bytes = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_fallback = [
            self.pieces.is_byte(piece) for piece in range(len(self.pieces))
        ]
        self.first_letter = regex.compile(
            "|".join(rf"(\p{{{script}}})" for script in (*SCRIPTS, "Letter"))
        )
        self.known = MemoCache(self._describe)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        split = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(split.flatten()).to_numpy() > 0
        encoded_words = split.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(split).to_numpy()[is_word]
        word_ids = encoded_words.indices.to_numpy()

        def sum_per_text(weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

        word_lengths = pc.utf8_length(encoded_words.dictionary).to_numpy()[word_ids]
        (script_ids, piece_counts, fallback_counts), tokens = self._look_up(
            encoded_words
        )
        token_counts = tokens.value_lengths().to_numpy()
        script_chars = np.bincount(
            text_indices * len(_SCRIPT_NAMES) + script_ids,
            word_lengths,
            len(texts) * len(_SCRIPT_NAMES),
        )
        script = np.array(_SCRIPT_NAMES)[
            script_chars.reshape(len(texts), -1).argmax(axis=1)
        ]
        entropy = _collision_entropy(
            np.repeat(text_indices, token_counts),
            tokens.flatten().to_numpy(),
            len(texts),
        )
        n_words = sum_per_text()
        word_chars = sum_per_text(word_lengths)
        text_bytes = texts.cast(pa.binary()).to_pylist()
        counts = {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": [
                len(text) - len(text.translate(None, b"#*$%&|<>"))
                for text in text_bytes
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in text_bytes],
            "n_repeat_words": sum_per_text(
                _flag_repeated_trigrams(text_indices, word_ids)
            ),
        }
        fertility = {
            "script": script,
            "chars_per_token": (word_chars + n_words)
            / np.maximum(sum_per_text(token_counts), 1),
            "fallback_share": sum_per_text(fallback_counts)
            / np.maximum(sum_per_text(piece_counts), 1),
            "token_entropy": entropy,
        }
        columns = [
            *map(pa.array, counts.values()),
            *(pa.array(v, mask=n_words == 0) for v in fertility.values()),
        ]
        return pa.StructArray.from_arrays(columns, [*counts, *fertility])

    def _look_up(self, words: pa.DictionaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return the three header values from `_describe` and the token IDs for each word."""
        records = [*map(self.known.__getitem__, words.dictionary.to_pylist())]
        values = np.frombuffer(b"".join(records), np.int32)
        sizes = np.fromiter(map(len, records), np.int64) // values.itemsize
        header_indices = sizes_to_offsets(sizes)[:-1] + np.arange(3)[:, None]
        tokens = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes - 3), np.delete(values, header_indices.ravel())
        )
        return values[header_indices].take(
            words.indices.to_numpy(), axis=1
        ), tokens.take(words.indices)

    def _describe(self, word: str) -> bytes:
        """Pack a word's script ID, piece count and fallback count into bytes, followed by its byte-level token IDs."""
        tokens, pieces = [], []
        # Chunk long words, because BPE merging is quadratic in word length.
        for start in range(0, len(word), _PIECE_CHARS):
            chunk = word[start : start + _PIECE_CHARS]
            tokens += self.bytes.encode_ordinary(chunk if start else f" {chunk}")
            pieces += self.pieces.encode(chunk)
        letter = self.first_letter.search(word)
        fallback_count = sum(map(self.is_fallback.__getitem__, pieces))
        return array(
            "i",
            [letter.lastindex if letter else 0, len(pieces), fallback_count, *tokens],
        ).tobytes()


def _measure_texts(vocabularies: Vocabularies, arrays: Arrays) -> Arrays:
    scorer = QualityScorer(vocabularies)
    return (
        scorer.measure(texts[chunk])
        for texts in arrays
        for chunk in slice_texts(texts, _SLICE_BYTES)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [*filter(bytes.strip, text.split(b"\n"))]
    return len(lines) - len(set(lines))


def _flag_repeated_trigrams(
    text_indices: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Flag words in repeated trigrams. IDs are built word by word, so equal IDs mean equal n-grams in the same text."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts]
    for offset in range(3):
        keys = ngram_ids.astype(np.int64) << 32 | word_ids[starts + offset]
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _collision_entropy(
    text_indices: np.ndarray, tokens: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the negative log2 probability that two of a text's tokens are equal, smoothed to stay finite."""
    keys, counts = np.unique(text_indices << 32 | tokens, return_counts=True)
    total, equal_pairs = (
        np.bincount(keys >> 32, weights, num_texts)
        for weights in (counts, counts * (counts - 1))
    )
    return np.log2((total * (total - 1) + 1) / (equal_pairs + 1))
