"""Toxicity scores for texts whose insults may be disguised.

Disguised words (leetspeak, spaced-out letters, repeated letters) are read as
noise on a channel: the possible readings of each character form a lattice,
and a Viterbi search picks the one that a character language model of the
corpus finds likeliest.  The restored words are then scored with a lexicon
learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .shared import saved
from .words import Shingler, utf8

# Letters that digits and signs are used for.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
        "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
# Bits that a reading costs, besides the language model's: using a sign for a letter,
# dropping a sign, collapsing repeated letters, and reading a doubled letter, which many
# words have, as a single one.
SUBSTITUTED, DROPPED, COLLAPSED, HALVED = 1.0, 12.0, 1.0, 5.0

# Punctuation around words; before a word, signs that can stand for a letter stay.
BEFORE = ".,;:?\"'«»“”„…–—¿¡*%&#-_=/\\<>[]{}~^`)"
AFTER = BEFORE + "@!|+(€"
REPEATED = re.compile(r"(.)\1+")
SPACED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")

# Signs that divide words and stand for no letter.
BETWEEN = re.compile(r"[^\w%s]+|_+" % re.escape("".join(sign for sign in LEET if not sign.isalnum())))
# Of a longer string without such signs, so many runs of a character are read: the
# lexicon knows it by its beginning, if at all.
LONGEST = 40
BEGINNING = re.compile(r"(?:(.)\1*){1,%d}" % LONGEST)

# Letter codes of the language model: 0 is a word's edge, 1-26 are a-z, others share the rest.
CODES = 32
CODE_OF_BYTE = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90
                         else 27 + b % 5 if b >= 128 else 0 for b in range(256)], dtype=np.int64)

# A lexicon entry is a word, or a beginning of words of one of these lengths.
STEMS = range(3, 9)
# Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 30_000
# Entries count as if seen in this many more documents of average toxicity.
SHRINKAGE = 2.0
LEAST_PRECISION = 0.55
# Entries that may enter the lexicon by chance, on average.
CHANCE = 0.1
# Score of a text without any lexicon entry.
NO_SIGN = 0.02


def code(char: str) -> int:
    return int(CODE_OF_BYTE[char.encode()[-1]])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CODES ** 3, dtype=np.int64)
    for batch in batches:
        for start in range(0, len(batch), 256):
            text = b"\n".join(t or b"" for t in utf8(batch.column(0).slice(start, 256)))
            c = CODE_OF_BYTE[np.frombuffer(text, dtype=np.uint8)]
            if len(c) > 2:
                counts += np.bincount(c[:-2] * CODES ** 2 + c[1:-1] * CODES + c[2:], minlength=CODES ** 3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["trigram", "n"])


def language_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Bits of each letter after two others, from the letter trigrams of all texts.

    The table has a fixed size; every task sends its own sums.
    """
    ship_package(docs.sparkSession)
    counts = np.full(CODES ** 3, 0.1)
    for row in (docs.select(text_col).mapInArrow(_count_trigrams, "trigram LONG, n LONG")
                .groupBy("trigram").agg(F.sum("n").alias("n")).collect()):
        counts[row["trigram"]] += row["n"]
    counts = counts.reshape(CODES, CODES, CODES)
    return -np.log2(counts / counts.sum(axis=2, keepdims=True))


def readings(text: str, edges: bool = False) -> list[list[tuple[str, float]]]:
    """The lattice of a disguised word: for each run of a character, its readings and their cost.

    With ``edges``, words may also end after every letter; a space marks that.
    """
    lattice = []
    for m in re.finditer(r"(.)\1*", text):
        char, n = m[1], len(m[0])
        if char.isalpha():
            options = [(char, COLLAPSED), (char * 2, COLLAPSED)]
            if n < 3:
                options = [(char * n, 0.0)] + [(char, HALVED)] * (n == 2)
        else:
            options = [("", DROPPED if char in LEET else 0.0)]
            for letter in LEET.get(char, ""):
                options += [(letter, SUBSTITUTED)] + [(letter * 2, SUBSTITUTED)] * (n > 1)
        if edges:
            options += [(read, cost) for letters, cost in options for read in
                        {letters + " ", " ".join(letters), " ".join(letters) + " "} - {letters}]
        lattice.append(options)
    return lattice


def restore(text: str, bits: np.ndarray, edges: bool = False) -> str:
    """The likeliest reading of a disguised word (Viterbi search over the last two letters)."""
    best = {(0, 0): (0.0, "")}
    for options in readings(text, edges):
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, read) in best.items():
            for letters, extra in options:
                x, y, total = a, b, cost + extra
                for letter in letters:
                    z = code(letter)
                    total, x, y = total + float(bits[x, y, z]), y, z
                if (x, y) not in after or total < after[x, y][0]:
                    after[x, y] = (total, read + letters)
        best = after
    return min((cost + float(bits[a, b, 0]), read) for (a, b), (cost, read) in best.items())[1]


class Restorer:
    """Words of a text in lower case, with disguised ones restored."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.restored = lru_cache(maxsize=100_000)(lambda text: restore(text, bits))

    def word(self, token: str) -> str:
        """A token without punctuation around it; restored if it is disguised."""
        inner = token.lstrip(BEFORE).rstrip(AFTER)
        if inner.isalpha() and not REPEATED.search(inner) or not any(map(str.isalpha, inner)):
            return inner
        # The lattice reads three or more of a character alike.
        short = REPEATED.sub(lambda m: m[0][:3], inner)
        return self.restored(BEGINNING.match(short)[0])

    def words(self, token: str) -> set[str]:
        """The word that a token is, and those that dashes or other signs in it divide."""
        parts = BETWEEN.split(token)
        return {self.word(token), *(self.word(p) for p in set(parts) if len(p) >= min(STEMS) and len(parts) > 1)}

    def spaced(self, text: str, longest: int) -> Iterator[list[str]]:
        """Lexicon entries in words written with a space after every letter, for each place where one may begin.

        Where such words end is unknown, so every end counts, up to ``longest``
        letters.  Words too short for that, which any text holds by chance, must
        stand by themselves in the likeliest division into words.
        """
        for m in SPACED.finditer(text):
            words = restore(m[0][::2], self.bits, edges=True).split()
            yield from ([word + "$"] for word in words if len(word) < min(STEMS))
            run = restore(m[0][::2], self.bits)
            for i in range(len(run) - min(STEMS) + 1):
                ends = range(i + min(STEMS), min(i + longest, len(run)) + 1)
                yield [*(run[i:end] + "$" for end in ends), *(run[i:i + n] for n in STEMS if i + n <= len(run))]


def entries(word: str) -> list[str]:
    """The lexicon entries that a word can match."""
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


def _training_entries(bits) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, counts = Restorer(bits.value), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = {w for t in set(text.lower().split()) for w in restorer.words(t)}
                counts[toxic].update({e for w in words for e in entries(w)})
        rows = [(e, counts[0][e], counts[1][e]) for e in counts[1]]
        rows += [(e, n, 0) for e, n in counts[0].items() if e not in counts[1]]
        for start in range(0, len(rows), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*rows[start:start + 100_000])], names=["entry", "clean", "toxic"])
    return run


def _contexts(model) -> Callable:
    """Rows (entry, word, hash of the words around it, toxic) for every place of a candidate entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, candidates = model.value
        restorer = Restorer(bits)
        for batch in batches:
            found = set()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = ["", *text.lower().split(), ""]
                own = {t: [(e, w) for w in restorer.words(t) for e in entries(w) if e in candidates]
                       for t in set(tokens)}
                for before, token, after in zip(tokens, tokens[1:], tokens[2:]):
                    if own[token]:
                        around = zlib.crc32(f"{before} {token} {after}".encode())
                        found.update((entry, word, around, toxic) for entry, word in own[token])
            entry, word, around, toxic = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(entry, pa.string()), pa.array(word, pa.string()), pa.array(around, pa.int64()),
                 pa.array(toxic, pa.int32())], names=["entry", "word", "around", "toxic"])
    return run


def _least_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds two minhashes by which copies of a text are recognised."""
    shingler = Shingler(3)
    for batch in batches:
        sets = [shingler.shingles(t) for t in utf8(batch["text"])]
        least = [(int(s.min().astype(np.int64)), int((s * np.uint64(0x9E3779B97F4A7C15)).min().astype(np.int64)))
                 if len(s) else (0, 0) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch["text"], batch["toxic"], *(pa.array(c, pa.int64()) for c in zip(*least))]
            if least else [batch["text"], batch["toxic"], pa.array([], pa.int64()), pa.array([], pa.int64())],
            names=["text", "toxic", "m1", "m2"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, bits: np.ndarray, id_col: str = "doc_id",
                  text_col: str = "text") -> dict[str, float]:
    """Words and word beginnings with the share of toxic documents among those that have them.

    Learns from ``TRAINING_ROWS`` labelled documents at most, chosen by a hash
    of their id.  Of near copies one counts, so that a text repeated often does
    not make its words look toxic.
    """
    spark = docs.sparkSession
    chosen = saved(labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1))
                   .select(id_col, F.col("toxic").cast("int").alias("_toxic"))
                   .orderBy(F.xxhash64(id_col), "_toxic").limit(TRAINING_ROWS), "training-labels")
    rows = (docs.where(F.col(text_col).isNotNull()).join(F.broadcast(chosen), id_col)
            .select(F.col(text_col).alias("text"), F.col("_toxic").alias("toxic"))
            .mapInArrow(_least_shingles, "text STRING, toxic INT, m1 LONG, m2 LONG"))
    distinct = saved(rows.dropDuplicates(["m1", "m2"]), "training-texts")
    total = {r["toxic"]: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    share = toxic / max(1, toxic + clean)
    if not toxic:
        return {}
    entry_counts = saved(
        distinct.select("text", "toxic")
        .mapInArrow(_training_entries(spark.sparkContext.broadcast(bits)),
                    "entry STRING, clean LONG, toxic LONG")
        .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("clean + toxic >= 3"), "entry-counts")
    # So many toxic documents that chance alone would hardly give one such entry.
    least = max(3, round(math.log(CHANCE / max(1, entry_counts.count())) / math.log(min(share, 0.5))))
    precision = (F.col("toxic") + share * SHRINKAGE) / (F.col("toxic") + F.col("clean") + SHRINKAGE)
    frequent = (F.col("toxic") >= least) & (precision >= LEAST_PRECISION)
    candidates = {r["entry"]: r["p"] for r in
                  entry_counts.where(frequent).select("entry", precision.alias("p")).collect()}
    # A passage that many documents share is one context, however often it occurs.  A word
    # beginning must show in several words; most of one word's evidence says nothing of others.
    found = (distinct.select("text", "toxic")
             .mapInArrow(_contexts(spark.sparkContext.broadcast((bits, candidates))),
                         "entry STRING, word STRING, around LONG, toxic INT")
             .distinct().groupBy("entry", "word")
             .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
             .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"),
                                   F.max("toxic").alias("one_word"))
             .where(frequent & (F.col("entry").endswith("$") | (2 * F.col("one_word") <= F.col("toxic")))).select("entry", precision.alias("p")))
    return {r["entry"]: min(r["p"], candidates[r["entry"]]) for r in found.collect()}


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, lexicon = model.value
        restorer, known = Restorer(bits), {}
        longest = max((len(e) - 1 for e in lexicon if e.endswith("$")), default=0)

        def precision(found: list[str]) -> float:
            return max(lexicon.get(e, 0.0) for e in found)

        for batch in batches:
            scores = []
            for text in batch.column(1).to_pylist():
                text = (text or "").lower()
                tokens = text.split()
                distinct = set(tokens)
                for token in distinct:
                    if token not in known:
                        known[token] = max(precision(entries(w)) for w in restorer.words(token))
                shares = [known[t] for t in distinct if known[t]]
                if sum(len(t) == 1 for t in tokens) > 3:
                    shares += [precision(e) for e in restorer.spaced(text, longest)]
                clean = math.prod(1 - p for p in shares)
                scores.append(1 - (1 - NO_SIGN) * clean)
                if len(known) > 1_000_000:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["id", "score"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score`` from 0 to 1, higher for toxic texts.

    ``labels`` has the id and ``toxic`` (0 or 1; others are ignored).  Nothing
    but the text enters the score.  A NULL or empty text, and any text if there
    are no labels, gets the lowest score.  Repeated rows are scored each.
    """
    spark = docs.sparkSession
    bits = language_model(docs, text_col)
    model = (bits, learn_lexicon(docs, labels, bits, id_col, text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_score(spark.sparkContext.broadcast(model)),
                           f"id {kind}, score DOUBLE").withColumnRenamed("id", id_col)
