"""Line-first cleaning: judge every line, drop the failures, then reject documents
that lost too much of their text.

A line fails when it is a menu (words strung together with separators), when
its words are drowned in symbols or shouting, when it is a short fragment
without closing punctuation, when it carries a boilerplate phrase, or when it
repeats an earlier line of the same document. Blank lines stay.

Defined cases: a null or empty text has no words and is not kept; repeated rows
are judged alike; a document of any length is judged whole. An input column
whose name an output column needs is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridflow.llm.arrow_text import row_of, row_sums, split_words, text_slices, window_hashes

#: A document with fewer words is rejected.
MIN_WORDS = 10
#: A document is rejected when more percent of its words lie in repeated windows.
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: A document is rejected when its failing lines hold more than this share of its word characters.
MAX_LOST_SHARE = 0.5

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEPARATORS = "|»›•·>/"
SEPARATOR_WORD = re.compile(f"[{SEPARATORS}]+")
CLUTTER = "#*$%&<>|~^=_+!?"
CLUTTERED_WORD = re.compile(r"[#*$%&<>|~^=_+]{2}|[!?]{2}")
CLOSING = tuple(".!?…:;。！？।؟\"'”’»)]")
FRAGMENT_WORDS = 5
#: Phrases of site furniture, in lower case.
BOILERPLATE = [
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "accept cookies",
    "enable cookies",
    "enable javascript",
    "require javascript",
    "requires javascript",
    "subscribe to our newsletter",
    "skip to content",
    "skip to main content",
    "lorem ipsum",
]
SYMBOLS = "#*$%&|<>"

MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_lines")]
    + [T.StructField("lost_share", T.DoubleType()), T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
)


def _has_any(line: str, parts: Iterable[str]) -> bool:
    return any(p in line for p in parts)


def line_fails(line: str) -> bool:
    """Whether one line (with at least one word) breaks a punctuation, navigation
    or boilerplate rule. Words are looked at one by one only in lines that hold
    the characters in question."""
    n_words = len(line.encode().split())  # bytes are split at the same spaces as WORD
    if n_words > 2 and _has_any(line, SEPARATORS):
        if 3 * sum(1 for w in WORD.findall(line) if SEPARATOR_WORD.fullmatch(w)) >= n_words:
            return True
    if _has_any(line, CLUTTER) and CLUTTERED_WORD.search(line):
        if 2 * sum(1 for w in WORD.findall(line) if CLUTTERED_WORD.search(w)) >= n_words:
            return True
    if n_words < FRAGMENT_WORDS and not line.rstrip().endswith(CLOSING):
        return True
    return _has_any(line.lower(), BOILERPLATE)


def clean_text(text: str) -> tuple[str, int, int, int, int]:
    """(remaining text, repeated lines, failed lines, word characters lost, all word characters)."""
    seen, keep, repeated, failed, lost, total = set(), [], 0, 0, 0, 0
    for line in text.split("\n"):
        size = len(line) - sum(map(line.count, " \t\r\v\f"))
        total += size
        if size:
            again = line in seen
            seen.add(line)
            repeated += again
            if again or line_fails(line):
                failed += 1
                lost += size
                continue
        keep.append(line)
    return "\n".join(keep), repeated, failed, lost, total


def _clean_batches(batches: Iterator[pa.RecordBatch], text: str, max_lost: float) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text):
        texts = batch.column(text)
        words = split_words(texts)
        n_words = np.diff(words.first)
        # words in windows that occur twice or more in their own row
        at, window = window_hashes(words.hashes, words.first, REPEAT_WINDOW)
        row = row_of(words.first)[at]
        order = np.argsort(window, kind="stable")  # equal windows stay in order of their rows
        same = (window[order][1:] == window[order][:-1]) & (row[order][1:] == row[order][:-1])
        twice = np.zeros(len(at) + 1, bool)
        twice[1:-1] |= same
        twice[:-2] |= same
        hit = at[order[twice[:-1]]]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        edges[hit] += 1  # no window starts twice
        edges[hit + REPEAT_WINDOW] -= 1
        n_repeat = row_sums(np.cumsum(edges[:-1]) > 0, words.first)
        plain = texts.to_pylist()
        lines = [clean_text(t or "") for t in plain]
        dup, failed, lost, total = np.array([x[1:] for x in lines], np.int64).reshape(-1, 4).T
        share = lost / np.maximum(total, 1)
        base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
        columns = {
            "n_words": n_words,
            "word_chars": total,
            "n_symbols": np.array([sum(map((t or "").count, SYMBOLS)) for t in plain], np.int64),
            "n_dup_lines": dup,
            "n_repeat_words": n_repeat,
            "n_failed_lines": failed,
            "lost_share": share,
            "base_failed": base_failed,
            "kept": ~base_failed & (share <= max_lost),
        }
        cleaned = pa.array([None if t is None else x[0] for t, x in zip(plain, lines, strict=True)], texts.type)
        rest = [(n, cleaned if n == text else batch.column(n)) for n in batch.schema.names if n not in columns]
        yield pa.RecordBatch.from_arrays(
            [c for _, c in rest] + [pa.array(v) for v in columns.values()], [n for n, _ in rest] + list(columns)
        )


def clean_lines(docs: DataFrame, text: str = "text", max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Every input row with its text cleaned of failing lines, the measures in
    MEASURES, and ``kept``: whether the document passes as a whole."""
    taken = {f.name for f in MEASURES}
    docs = docs.select([f"`{c}`" for c in docs.columns if c.lower() not in taken])
    schema = T.StructType([*docs.schema.fields, *MEASURES.fields])
    return docs.mapInArrow(partial(_clean_batches, text=text, max_lost=max_lost_share), schema)
