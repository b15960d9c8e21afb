"""Secret scan: known forms, and sliding-window entropy over candidate strings.

Known forms are assignments to password-like names, access keys and long
hexadecimal runs.  Any other unbroken string is judged by the Shannon entropy
of its windows, kept up to date by counts as the window slides; each character
class has its own threshold, since its alphabet bounds the entropy.  Known words
and placeholders are taken out first, and what is left of a string is judged by
itself; known forms are always reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .words import utf8

ASSIGN = re.compile(rb"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
# A name before "=" is no part of the value; at the end, "=" is padding.
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_-]{18,}={0,2}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW, SHORTEST = 20, 18
# Least bits per character of a window, by character class (20 characters hold 4.32 at most,
# and the limits of shorter strings, which are one window, are lower in proportion).
CLASSES = ((re.compile(rb"[0-9]+"), math.inf), (re.compile(rb"[0-9A-Fa-f]+"), 3.0),
           (re.compile(rb"[A-Za-z]+"), 4.2), (re.compile(rb"[A-Za-z0-9+/_=-]+"), 3.7))
# Placeholders, and rows of the alphabet or a keyboard, which are mixed but not random.
ALLOWED = re.compile(rb"(?i:example|placeholder|lorem|ipsum|x{4,}|0?1234567890?|qwertyuiop|asdfghjkl|zxcvbnm|abcdefgh"
                     + b"".join(b"(?:%c" % c for c in b"ijklmnopqrstuvwxyz") + b")?" * 18 + b")")
# c * log2(c) for the counts of a window.
PART = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def window_entropies(text: bytes, window: int = WINDOW) -> Iterator[float]:
    """Shannon entropy in bits per character of each window, from counts updated step by step."""
    counts, total = Counter(), 0.0
    for i, char in enumerate(text):
        if i >= window:
            old = text[i - window]
            total += PART[counts[old] - 1] - PART[counts[old]]
            counts[old] -= 1
        total += PART[counts[char] + 1] - PART[counts[char]]
        counts[char] += 1
        if i >= window - 1:
            yield math.log2(window) - total / window


def is_random(text: bytes) -> bool:
    """Whether a window of a candidate string is as mixed as a generated secret."""
    text = ALLOWED.sub(b"", text)
    # Paths and words joined by dashes are judged by their letters.
    letters = text.translate(None, b"/_=-")
    if letters.isalpha():
        text = letters
    if len(text) < SHORTEST:
        return False
    window = min(WINDOW, len(text))
    least = next((limit for kind, limit in CLASSES if kind.fullmatch(text)), math.inf)
    least *= math.log2(window) / math.log2(WINDOW)
    return any(entropy >= least for entropy in window_entropies(text, window))


def find_secrets(text: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret in a UTF-8 text, in bytes, sorted."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    # Known forms as stretches that don't overlap: the last one before a candidate's end tells whether any meets it.
    known: list[list[int]] = []
    for start, _, end in sorted(spans):
        if known and start < known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    for m in CANDIDATE.finditer(text):
        before = bisect_right(known, [m.end() - 1, len(text) + 1]) - 1
        if (before < 0 or known[before][1] <= m.start()) and is_random(m[0]):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def characters_at(text: bytes, positions: np.ndarray) -> np.ndarray:
    """Positions in a UTF-8 text counted in characters instead of bytes."""
    following = np.flatnonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) == 0x80)
    return positions - np.searchsorted(following, positions)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in utf8(batch.column(1)):
            found = find_secrets(text) if text else []
            if found and not text.isascii():
                starts, kinds, ends = np.array(found).T
                found = zip(*(c.tolist() for c in (characters_at(text, starts), kinds, characters_at(text, ends))))
            rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
        spans = pa.array(rows, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), spans], names=["id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end).

    Positions count characters, the end is exclusive, and spans are sorted by
    start.  A NULL or empty text has none; repeated rows are reported each.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _scan, f"id {kind}, spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"
    ).withColumnRenamed("id", id_col)
