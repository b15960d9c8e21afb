"""Packing documents into sequences of equal length: concatenate and cut.

Documents are tokenized once and written with their position inside their
partition.  Prefix sums over the partitions' token totals (one number each)
then give every document its place in one long row of tokens, which is cut
into windows of fixed length.  Only the last window can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .shared import in_parts, saved
from .tokens import TokenIds, read_tokenizer


def _tokenize(definition, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(definition.value)
        kind = np.dtype("<u2" if tokens.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        part, total = TaskContext.get().partitionId(), 0
        for batch in in_parts(batches):
            texts = batch.column(1).to_pylist()
            ids = [np.array([*tokens.encode(t or ""), end_id], kind).tobytes() for t in texts]
            counts = [len(i) // kind.itemsize for i in ids]
            starts = list(accumulate(counts, initial=total))
            total = starts.pop()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "part", "start", "n_tokens", "ids"])
    return run


def _cut(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            columns = {name: [] for name in
                       ("at", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset")}
            for at, (place, n, data) in enumerate(zip(
                    *(batch[c].to_pylist() for c in ("place", "n_tokens", "ids")))):
                ids = np.frombuffer(data, f"<u{len(data) // n}").astype("<u4")
                start = 0
                while start < n:
                    offset = (place + start) % length
                    taken = min(length - offset, n - start)
                    piece = ids[start:start + taken].tobytes()
                    for name, value in zip(columns, (at, start, taken, piece, zlib.crc32(piece), n,
                                                     (place + start) // length, offset)):
                        columns[name].append(value)
                    start += taken
            documents = batch["id"].take(pa.array(columns.pop("at"), pa.int64()))
            pieces = columns.pop("ids")
            yield pa.RecordBatch.from_arrays(
                [documents, pa.array(pieces, pa.binary()), *(pa.array(c, pa.int64()) for c in columns.values())],
                names=["id", "ids", *columns])
    return run


def pack(docs: DataFrame, length: int = 1024, id_col: str = "doc_id", text_col: str = "text",
         end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """The pieces of documents that make up sequences of ``length`` tokens.

    Every document is its token ids and ``end_id``; a NULL or empty text is
    ``end_id`` alone.  One row per piece: the document's id, ``ids`` (unsigned
    little-endian 32-bit integers), ``ids_crc32``, ``start`` and ``length``
    within the document of ``doc_tokens`` tokens, ``sequence_id`` and
    ``offset`` within the sequence.  Repeated rows are packed each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    tokens = saved(rows.mapInArrow(
        _tokenize(definition, end_id),
        f"id {kind}, part INT, start LONG, n_tokens LONG, ids BINARY"), "token-ids")
    # One row per partition; the running sum needs no more.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "id", (F.col("before") + F.col("start")).alias("place"), "n_tokens", "ids")
    pieces = placed.mapInArrow(
        _cut(length), f"id {kind}, ids BINARY, start LONG, length LONG, ids_crc32 LONG, "
                      "doc_tokens LONG, sequence_id LONG, offset LONG")
    return pieces.withColumnRenamed("id", id_col)
