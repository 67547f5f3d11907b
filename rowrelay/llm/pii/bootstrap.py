"""Bootstrap labelled PII spans from an unlabelled corpus.

Corpus passages are labelled by the patterns, then augmented with synthetic values: labelled PII in formats the
patterns miss, and unlabelled hard negatives such as dates and digests.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from rowrelay.llm.documents import sanitised_text
from rowrelay.llm.pii.patterns import RULES, Span, extract_digits, pattern_spans
from rowrelay.llm.pii.training import Example

# Template placeholders: # is a digit, H a hexadecimal digit, B a number up to 255, W a word, D a top-level domain,
# ? any printable character and R a long run of one character.
PII_TEMPLATES = {
    "email": (
        "W@W.D",
        "W.W@W.D",
        "W_W##@W.W.D",
        "W+W@W-W.D",
        "W.##@W#.W.D",
        "W[at]W.D",
        "W(at)W.D",
        "W.W[at]W[dot]D",
        "W [at] W [dot] D",
        "W (at) W (dot) D",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "HHHH:HHH:HHHH:H:HHHH:HHHH:HH:HHHH",
        "HHHH:HHHH::HHHH:HHH:HHHH",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "########",
    "#.#",
    "#.##",
    "#.#.#",
    "v#.##.#",
    "##%",
    "$#,###.##",
    "#,###,###",
    "20##-0#-##",
    "##/##/20##",
    "##.##.19##",
    "##:##",
    "##:##:##",
    "19##-20##",
    "(19##)",
    "[##]",
    "##-##",
    "#.#######",
    "#, ##, ###",
    "20##-0#-## ##:##:##",
    "H" * 7,
    "H" * 32,
    '"' + "H" * 40 + '"',
    "@W",
    "W @ W",
    "W.D",
    "www.W.D",
    "https://W.D/W/####",
    "W_W",
    "W.W()",
    "W-W",
    "(W)",
    "[W]",
    "W: W",
    "W##",
    "# + #",
    "?",
    "??",
    "????",
    "W???",
    "????????",
    "R",
    "W" * 12,
    "#" * 50,
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
)

_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
_DELIMITER_PAIRS = (("", ""),) * 8 + (
    ("", "."),
    ("", "."),
    ("", ","),
    ("", ";"),
    ("", "!"),
    ("", ".\n"),
    ("(", ")"),
    ("<", ">"),
)
_PASSAGE_CHARS = 160
# Skip checksum validation: a mistyped card number is still PII and has the same format as a valid one.
_FORMAT_ONLY_RULES = RULES | {
    "card": RULES["card"]._replace(
        check=lambda value: 16 <= len(extract_digits(value)) <= 19
    )
}


def bootstrap_examples(
    documents: DataFrame, max_passages: int = 12_000, seed: int = 0
) -> list[Example]:
    """Generate ``max_passages`` examples from at most that many distinct passages of up to 160 characters.

    Only those passages are collected to the driver. About ``max_passages`` texts are sampled by hash. Each contributes
    one passage at a hash-derived offset and one around its first digit or @. The result is empty if there are no texts.
    """
    is_sampled = xxhash64(lit(seed), "text") / 2.0**64 + 0.5 <= max_passages / max(
        documents.count(), 1
    )
    texts = (
        documents.filter(is_sampled)
        .select(sanitised_text().alias("text"))
        .filter("text <> ''")
    )
    hashed_offset = (
        f"pmod(xxhash64({seed}, text), greatest(length(text) - {_PASSAGE_CHARS}, 1))"
    )
    pii_hint_offset = f"nullif(regexp_instr(text, '[0-9@]'), 0) - {_PASSAGE_CHARS // 3}"
    starts = texts.selectExpr(
        "text", f"explode(array({hashed_offset}, {pii_hint_offset})) AS at"
    ).filter("at IS NOT NULL")
    passages = starts.selectExpr(
        f"substr(text, greatest(at, 1), {_PASSAGE_CHARS}) AS text"
    ).distinct()
    sample = passages.orderBy(xxhash64(lit(seed), "text")).limit(max_passages).collect()
    return generate_synthetic_examples([row.text for row in sample], max_passages, seed)


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int
) -> list[Example]:
    rng = Random(seed)
    return [
        _generate_example(passage, rng) for passage in islice(cycle(passages), count)
    ]


def _generate_example(text: str, rng: Random) -> Example:
    words = re.findall("[A-Za-z]{2,14}", text) or ["user"]
    # Digits within a longer token, such as a digest, are false positives for the card pattern.
    spans = [
        span
        for span in pattern_spans(text, _FORMAT_ONLY_RULES)
        if _has_valid_boundaries(text, span)
    ]
    insertion_points = [
        0,
        *(match.end() for match in re.finditer(r"(?<=[^\d)])\s(?=[^\d(])", text)),
    ]
    for offset in sorted(
        rng.sample(insertion_points, min(rng.randrange(5), len(insertion_points))),
        reverse=True,
    ):
        kind = rng.choice([*PII_TEMPLATES, *[None] * len(PII_TEMPLATES)])
        value = "".join(
            _fill_placeholder(char, words, rng)
            for char in rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES))
        )
        prefix, suffix = rng.choice(_DELIMITER_PAIRS)
        inserted = f"{prefix}{value}{suffix} "
        spans = [
            span.shifted(len(inserted)) if span.start >= offset else span
            for span in spans
        ]
        if kind:
            spans.append(Span(kind, 0, len(value)).shifted(offset + len(prefix)))
        text = text[:offset] + inserted + text[offset:]
    return Example(text, spans)


def _has_valid_boundaries(text: str, span: Span) -> bool:
    return span.kind != "card" or not (
        text[: span.start][-1:].isalpha() or text[span.end :][:1].isalpha()
    )


def _fill_placeholder(placeholder: str, words: Sequence[str], rng: Random) -> str:
    if placeholder == "R":
        return rng.choice(string.printable) * rng.randint(3, 120)
    if placeholder == "W" and rng.random() < 0.5:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10)))
    choices = {
        "#": string.digits,
        "H": string.hexdigits[:16],
        "B": range(256),
        "W": words,
        "D": _DOMAINS,
    }
    return str(
        rng.choice(
            string.printable
            if placeholder == "?"
            else choices.get(placeholder, placeholder)
        )
    )
