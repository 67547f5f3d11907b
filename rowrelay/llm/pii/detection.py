"""Finding and masking personal data in whole texts. The tagger reads every character, and nothing is shuffled."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowrelay.llm.batches import (
    Arrays,
    arrow_column,
    offsets_of,
    owners,
    places_in_runs,
)
from rowrelay.llm.documents import whole_text
from rowrelay.llm.pii.network import best_tags, symbols_of, tag_scores
from rowrelay.llm.pii.patterns import RULES, Span, pattern_spans
from rowrelay.llm.pii.training import Tagger
from rowrelay.llm.splicing import spliced

# A window is a core, which no other window's core overlaps, with a margin of context on each side.
CORE_CHARS = 320
MARGIN_CHARS = 40

_WINDOWS_AT_ONCE = 1024
# From the shortest IP address to the longest legal e-mail address.
_SPAN_CHARS = range(7, 255)
# The logarithm of how much likelier a span must be than no span.
_MIN_LEAD = 3.0
_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_model": pa.bool_(),
        }
    )
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_model: boolean>>"


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``spans``: structs of ``kind, start, end, by_model``, in code points with ends exclusive.

    They hold all that the patterns find, and what the tagger finds elsewhere, ordered by kind as the patterns list
    them and then by start. Null and empty texts have none. Rows are independent, so repeated rows stay repeated.
    """
    spans = arrow_column(
        documents.sparkSession, partial(_find_spans, tagger), _SPANS_TYPE, whole_text()
    )
    return documents.withColumn("spans", spans)


def mask_personal_data(found: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` by its kind, such as ``<EMAIL>``. A null text stays null."""
    edits = expr(
        "transform(spans, span -> struct(span.start, span.end, '<' || upper(span.kind) || '>' AS insert))"
    )
    return found.withColumn("text", spliced(found.sparkSession, col("text"), edits))


def tagged_spans(texts: Sequence[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text: decoded window by window, and then reconciled over the whole text."""
    sightings = [[] for _ in texts]
    for number, span, lead in _sightings(texts, tagger):
        sightings[number].append((span, lead))
    return [
        [span for span in reconciled(own) if _is_plausible(text[span.start : span.end])]
        for text, own in zip(texts, sightings)
    ]


def reconciled(sightings: Sequence[tuple[Span, float]]) -> list[Span]:
    """Overlapping sightings are parts or repeats of one span. It covers them all, and has the kind that leads most."""
    groups = []
    for (kind, start, end), lead in sorted(
        sightings, key=lambda sighting: sighting[0].start
    ):
        if not groups or start >= groups[-1][1]:
            groups.append([start, end, Counter()])
        groups[-1][1] = max(groups[-1][1], end)
        groups[-1][2][kind] += lead
    return [Span(max(leads, key=leads.get), start, end) for start, end, leads in groups]


def _is_plausible(value: str) -> bool:
    return len(value) in _SPAN_CHARS and len(set(value)) > 1


def _sightings(
    texts: Sequence[str], tagger: Tagger
) -> Iterator[tuple[int, Span, float]]:
    """The decoded spans that reach into their window's core, each with its text's number and its lead."""
    counts = np.array([-(-len(text) // CORE_CHARS) for text in texts], np.int64)
    margin = "\n" * MARGIN_CHARS
    padded = margin.join(
        [
            "",
            *(
                text.ljust(count * CORE_CHARS, "\n")
                for text, count in zip(texts, counts)
            ),
            "",
        ]
    )
    if not counts.any():
        return
    windows = sliding_window_view(symbols_of(padded), CORE_CHARS + 2 * MARGIN_CHARS)
    text_of = owners(counts)
    core_starts = places_in_runs(text_of) * CORE_CHARS
    starts = offsets_of(counts * CORE_CHARS + MARGIN_CHARS)[text_of] + core_starts
    for batch in np.array_split(
        np.arange(len(starts)), -(-len(starts) // _WINDOWS_AT_ONCE)
    ):
        scores = tag_scores(
            tagger.weights, np.ascontiguousarray(windows[starts[batch]].T)
        )
        tags = best_tags(scores, tagger.weights.transitions)
        for window in np.flatnonzero(tags[MARGIN_CHARS:-MARGIN_CHARS].any(axis=0)):
            number = text_of[batch[window]]
            shift = int(core_starts[batch[window]]) - MARGIN_CHARS
            leads = _leads(
                scores[:, :, window], tags[:, window], tagger.weights.transitions
            )
            for kind, start, end in _runs(tags[:, window], tagger.kinds):
                if (
                    start < MARGIN_CHARS + CORE_CHARS
                    and end > MARGIN_CHARS
                    and leads[start:end].sum() >= _MIN_LEAD
                ):
                    span = Span(
                        kind,
                        max(start + shift, 0),
                        min(end + shift, len(texts[number])),
                    )
                    yield number, span, float(leads[start:end].sum())


def _leads(scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """By how much each step of a window's path scores higher than staying outside."""
    moves = transitions[np.append(0, tags[:-1]), tags] - transitions[0, 0]
    return scores[np.arange(len(tags)), tags] - scores[:, 0] + moves


def _runs(tags: np.ndarray, kinds: Sequence[str]) -> list[Span]:
    kind = (tags.astype(int) - 1) // 2
    edges = [
        *np.flatnonzero((np.diff(kind, prepend=-2) != 0) | (tags % 2 == 1)).tolist(),
        len(tags),
    ]
    return [
        Span(kinds[kind[start]], start, end)
        for start, end in zip(edges, edges[1:])
        if tags[start]
    ]


def _find_spans(tagger: Tagger, arrays: Arrays) -> Arrays:
    order = [*dict.fromkeys([*RULES, *tagger.kinds])]
    for array in arrays:
        texts = array.to_pylist()
        rows = map(_combined, map(pattern_spans, texts), tagged_spans(texts, tagger))
        yield pa.array(
            [
                sorted(row, key=lambda span: (order.index(span[0]), span[1]))
                for row in rows
            ],
            _SPANS,
        )


def _combined(
    certain: list[Span], tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    certain = sorted(certain, key=lambda span: span.start)
    starts = [span.start for span in certain]
    reach = [*accumulate((span.end for span in certain), max, initial=0)]
    added = [
        span for span in tagged if reach[bisect_left(starts, span.end)] <= span.start
    ]
    return [(*span, False) for span in certain] + [(*span, True) for span in added]
