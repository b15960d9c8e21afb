"""Token counts by rank-synchronous merging of pre-tokens held as numpy arrays.

All pre-tokens new to a batch lie in one ragged array of symbols.  Each step
merges, in every pre-token at once, its pair of lowest rank; what survives is
counted.  Repeated pre-tokens are merged once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tokens import REMEMBERED, PreTokens, byte_symbols, read_tokenizer

NO_RANK = np.iinfo(np.int32).max


class Merger:
    """The merge table of a byte-level BPE vocabulary."""

    def __init__(self, definition: dict):
        vocabulary = definition["model"]["vocab"]
        self.size = max(vocabulary.values()) + 1
        self.bytes = np.array([vocabulary[c] for c in byte_symbols()], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in definition["model"]["merges"]]
        codes = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.ranks = codes[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)

    def count(self, pre_tokens: list[bytes]) -> np.ndarray:
        """How many symbols of each pre-token survive all merges."""
        lengths = np.array([len(p) for p in pre_tokens], dtype=np.int64)
        symbols = self.bytes[np.frombuffer(b"".join(pre_tokens), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pre_tokens)), lengths)
        counts = lengths.copy()
        while len(symbols):
            code = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            known = (self.codes[at] == code) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            span = np.diff(first, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(rank, first), span)
            merge = (rank == lowest) & (lowest < NO_RANK)
            # In a run like "aaa" pairs overlap: from the left, every other one merges.
            place = np.arange(len(merge))
            run = np.maximum.accumulate(np.where(merge, -1, place))
            merge &= (place - run) % 2 == 1
            symbols = np.where(merge, self.merged[np.minimum(rank, len(self.merged) - 1)], symbols)
            counts -= np.bincount(owner[merge], minlength=len(counts))
            keep = (lowest < NO_RANK) & ~np.append(False, merge[:-1])
            symbols, owner = symbols[keep], owner[keep]
        return counts


def _count(definition) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokens = PreTokens(definition.value)
        merger = Merger(pre_tokens.definition)
        known = dict.fromkeys(pre_tokens.special, 1)
        for batch in batches:
            counts = []
            for start in range(0, len(batch), 512):
                texts = [pre_tokens.split(t or "") for t in batch.column(1).slice(start, 512).to_pylist()]
                new = [t for t in set().union(*texts) if t not in known]
                known.update(zip(new, merger.count([t.encode() for t in new]).tolist()))
                counts += [sum(map(known.__getitem__, t)) for t in texts]
                if len(known) > REMEMBERED:
                    known = dict.fromkeys(pre_tokens.special, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), batch.column(2)],
                                             names=["id", "n_tokens", "n_bytes"])
    return run


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a byte-level BPE file in JSON form.  No begin
    or end tokens are added; a special token's string inside a text counts as
    that one token.  A NULL or empty text has 0 tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(_count(definition), f"id {kind}, n_tokens LONG, n_bytes LONG")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
