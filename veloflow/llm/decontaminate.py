"""Benchmark decontamination by word n-grams.

The n-grams of the benchmark items are normalised, hashed and broadcast; every
document is scanned in place, window by window, and each hash hit is verified
on the words themselves.  A benchmark too large for one broadcast is taken in
blocks of bounded size, one pass per block, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .shared import in_parts, saved
from .words import mix, utf8

# Words are runs of digits, a-z after lower-casing, and non-ASCII characters.
WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
AS_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c in WORD_BYTES else 32 for c in range(256))
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Benchmark text in one broadcast block; its index is about three times as large.
BLOCK_BYTES = 8 << 20


@dataclass
class Windows:
    """Windows of one length, one per item that has it: sorted hashes, where the words stand, and the item."""
    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for i in range(length):
        total = mix(total + words[i:len(words) - length + 1 + i].astype(np.uint64))
    return total


class Benchmark:
    """The windows of a block of benchmark items, ready to be found in documents."""

    def __init__(self, items: list[tuple], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        known = self.vocabulary
        texts = [np.array([known.setdefault(w, len(known) + 1) for w in (text or "").encode().translate(AS_WORDS).split()],
                          dtype=np.int32) for _, text in items]
        self.words = np.concatenate([*texts, np.empty(0, dtype=np.int32)])
        counts = np.array([len(t) for t in texts], dtype=np.int64)
        starts, lengths = np.cumsum(counts) - counts, np.minimum(counts, window)
        self.windows = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            hashes = [hash_windows(texts[i], length) for i in own]
            at = np.concatenate([starts[i] + np.arange(len(h)) for i, h in zip(own, hashes)])
            item = np.repeat(own, [len(h) for h in hashes]).astype(np.int32)
            hashes = np.concatenate(hashes)
            order = np.lexsort((item, hashes))
            hashes, at, item = hashes[order], at[order].astype(np.int32), item[order]
            # A window that an item repeats counts once.
            again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (item[1:] == item[:-1]))
            again = again[self.same(at[again + 1], self.words, at[again], length)] + 1
            self.windows[length] = Windows(*(np.delete(c, again) for c in (hashes, at, item)))

    def same(self, at: np.ndarray, row: np.ndarray, there: np.ndarray, length: int) -> np.ndarray:
        """Whether the words from ``at`` on equal those of ``row`` from ``there`` on."""
        equal = np.ones(len(at), dtype=bool)
        for i in range(length):
            equal &= self.words[at + i] == row[there + i]
        return equal

    def scan(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, list[set], np.ndarray]:
        """For each text its word count and items found; for all words in a row, whether hit.

        The last value holds the position of each text's first word in that row.
        """
        get, row, counts = self.vocabulary.get, [], []
        for text in texts:
            words = [get(w, 0) for w in (text or b"").translate(AS_WORDS).split()]
            counts.append(len(words))
            row += words
            row.append(0)  # no window reaches into the next text
        row, counts = np.array(row, dtype=np.int64), np.array(counts, dtype=np.int64)
        starts = np.concatenate([[0], np.cumsum(counts + 1)])[:-1].astype(np.int64)
        edges, items = np.zeros(len(row) + 1, dtype=np.int64), [set() for _ in texts]
        unknown = np.concatenate([[0], np.cumsum(row == 0)])
        for length, known in self.windows.items():
            at = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(row) >= length else []
            if not len(at):
                continue
            hashes = np.zeros(len(at), dtype=np.uint64)
            for i in range(length):
                hashes = mix(hashes + row[at + i].astype(np.uint64))
            first = np.searchsorted(known.hashes, hashes)
            hit = known.hashes[np.minimum(first, len(known.hashes) - 1)] == hashes
            at, first = at[hit], first[hit]
            # Every item that has the window.
            n = np.searchsorted(known.hashes, hashes[hit], side="right") - first
            spot = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
            at = np.repeat(at, n)
            same = self.same(known.starts[spot], row, at, length)
            at, spot = at[same], spot[same]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            found = np.unique(np.stack([np.searchsorted(starts, at, side="right") - 1, known.items[spot]]), axis=1)
            for text, item in found.T.tolist():
                items[text].add(self.items[item])
        return counts, np.cumsum(edges[:-1]) > 0, items, starts


def blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of bounded size."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BLOCK_BYTES
    for i in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i).collect()]


def _report(broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            counts, hit, items, starts = broadcast.value.scan(utf8(batch["text"]))
            hits = [np.flatnonzero(hit[s:s + n]) for s, n in zip(starts, counts)]
            earlier = zip(batch["hits"].to_pylist(), batch["items"].to_pylist())
            both = [(np.union1d(h, old or []).astype(np.int64), sorted({str(i) for i in found} | set(named or [])))
                    for h, found, (old, named) in zip(hits, items, earlier)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text"], pa.array(counts),
                 pa.array([h for h, _ in both], pa.list_(pa.int64())),
                 pa.array([i for _, i in both], pa.list_(pa.string()))],
                names=["id", "text", "n_words", "hits", "items"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the positions of the words inside any occurrence of a
    benchmark window, ``items`` the ids of the items they come from, as sorted
    text.  An item shorter than a window is one window; an item or document
    without words (NULL or empty) matches nothing.  Repeated rows are reported
    each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("array<long>").alias("hits"),
                        F.lit(None).cast("array<string>").alias("items"))
    for i, items in enumerate(blocks(benchmark, item_col, item_text_col)):
        if i:
            found = saved(found, "leaks")
        found = found.mapInArrow(_report(spark.sparkContext.broadcast(Benchmark(items, window))),
                                 found.schema)
    return found.select(F.col("id").alias(id_col), "n_words", "hits", "items")


def without_spans(text: str, hits: np.ndarray) -> str:
    """``text`` without the words at positions ``hits`` and what stands between them."""
    data = text.encode()
    spans = [m.span() for m in WORD.finditer(data.translate(AS_WORDS))]
    kept, last, previous = [], 0, None
    for at in hits:
        if previous is not None and at == previous + 1:
            last = spans[at][1]
        else:
            kept.append(data[last:spans[at][0]])
            last = spans[at][1]
        previous = at
    return b"".join([*kept, data[last:]]).decode()


def _clean(broadcast, text_col: str, cut: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            at = batch.schema.get_field_index(text_col)
            counts, hit, items, starts = broadcast.value.scan(utf8(batch.column(at)))
            if not cut:
                yield batch.filter(pa.array([not found for found in items], pa.bool_()))
                continue
            texts = [without_spans(text, np.flatnonzero(hit[s:s + n])) if found else text for text, found, s, n
                     in zip(batch.column(at).to_pylist(), items, starts, counts)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
    return run


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, cut: bool = False,
                 text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, or with those words cut out."""
    spark = docs.sparkSession
    ship_package(spark)
    for i, items in enumerate(blocks(benchmark, item_col, item_text_col)):
        if i:
            docs = saved(docs, "clean")
        docs = docs.mapInArrow(
            _clean(spark.sparkContext.broadcast(Benchmark(items, window)), text_col, cut), docs.schema)
    return docs
