"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder that holds ``documents``,
``benchmark``, ``pages`` and ``labels`` as Parquet, works on whole tables with
production settings, and returns a digest of the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .bpe_stream import decode_ids, encode_texts
from .decontaminate import find_leaks
from .exact_dedup import duplicate_groups
from .near_dedup import near_duplicate_groups
from .packing import pack
from .secrets import scan_secrets
from .shared import ascii_lower
from .sharding import assign_shards
from .surrogates import replace_entities
from .token_counts import count_tokens
from .toxicity import score_toxicity
from .vector_clusters import cluster_vectors
from .warc import read_archives, write_archives

SHARDS = 40
MAX_TOKENS = 1024
TOXIC_FROM = 0.7
SURROGATE_KEY = "corpus-release-1"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in a ten-word window of a benchmark item."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its personal data replaced, and how many places changed."""
    replaced = replace_entities(read_table(spark, data_dir, "documents"), SURROGATE_KEY)
    return replaced.select("doc_id", "text", F.size("entities").cast("long").alias("n_replaced"))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the copy of its text that stays, the size of its group, and its text's hash."""
    docs = read_table(spark, data_dir, "documents")
    hashes = docs.select("doc_id", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"))
    return duplicate_groups(docs).join(hashes, "doc_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, secrets by kind, and digests of where they stand."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def joined(spans: str):
        return F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))")

    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts,
                        F.sha2(joined("filter(spans, s -> s.kind <> 'entropy')"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85 or more on three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards whose document counts differ by one at most."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, and whether they exceed a context of 1024."""
    counted = count_tokens(read_table(spark, data_dir, "documents"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack(read_table(spark, data_dir, "documents"), MAX_TOKENS).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and report the records read back."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages")))
    return records.drop("html", "url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of all ids is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of 40, its squared distance from the centroid, and the sums of distances."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    centroid_hash = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    sums = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    sums = (sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
            .join(found.centroids, "cluster")
            .select("cluster", "cluster_inertia", "inertia", centroid_hash.alias("centroid_sha256")))
    return found.members.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def word_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, token by token."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"))
    hashed = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = decode_ids(hashed, readable=False)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
