"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

What follows a stretch of text can change how its end is merged.  Such a change
spreads to the left merge by merge: a merge takes a symbol that its left
neighbour would have joined later, which frees that neighbour for a still later
merge, and so on.  The merge list bounds the length of such a chain, and with
it how far back a change can reach (``sufficient_lookahead``).  So a word of
any length is encoded through a window: tokens that end further than this from
the window's end are stable and are given out, and the window moves on.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ship_package
from .tokens import REMEMBERED, byte_symbols, is_latin, read_tokenizer

# Words of Latin-1 texts in lower case: contractions, letters, single digits, other signs.
LETTERS, DIGITS, SPACES = r"a-zªµºß-öø-ÿ", r"0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{SPACES}{LETTERS}{DIGITS}]+")
# The split and normal form that LATIN_WORD stands for, as tokenizer files state them.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMAL_FORMS = ["NFC", "Replace", "Lowercase"]

WINDOW = 4  # in units of the lookahead
SHORT_WORD = 48  # symbols up to which looking at all pairs again is faster than a queue
CHARACTERS_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 512


def sufficient_lookahead(merges: list[tuple[str, str]], length: dict[str, int]) -> int:
    """How many symbols after a token decide it, whatever comes later.

    A chain goes from a merge (a, b) to a later merge (x, y) whose y begins
    with a; each merge carries the change back by the length of its left part.
    """
    left_part = {a + b: a for a, b in merges}
    reach: dict[str, int] = {}  # by symbol: the longest way a later merge carries on from it
    longest = max(length.values())
    for a, b in reversed(merges):
        way = length[a] + reach.get(a, 0)
        longest = max(longest, way)
        begins = b
        while begins is not None:
            reach[begins] = max(reach.get(begins, 0), way)
            begins = left_part.get(begins)
    return longest


class Transducer:
    """Encodes words given as byte symbols."""

    def __init__(self, model: dict):
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        symbols = byte_symbols()
        length = dict.fromkeys(symbols + [s + end for s in symbols], 1)
        for a, b in merges:
            if a not in length or b not in length or a + b in length:
                raise ValueError(f"merge {a} {b} does not build a new symbol from earlier ones")
            length[a + b] = length[a] + length[b]
        self.lookahead = sufficient_lookahead(merges, length)
        self.length = {vocabulary[s]: n for s, n in length.items()}
        self.inner = {s: vocabulary[s] for s in symbols}
        self.final = {s: vocabulary[s + end] for s in symbols}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}

    def merge(self, ids: list[int]) -> list[int]:
        """``ids`` after all merges, lowest rank first, equal ones from the left."""
        if len(ids) > SHORT_WORD:
            return self._merge_long(ids)
        rank_of, none = self.ranks.get, len(self.merged)
        # By symbol, the rank of its pair with the next one.
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])] + [none]
        while (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            ids[at:at + 2] = [self.merged[lowest]]
            del ranks[at]
            ranks[at] = rank_of((ids[at], ids[at + 1]), none) if at + 1 < len(ids) else none
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of pairs, so that each merge looks only at its neighbours."""
        ranks, end = self.ranks, len(ids)
        queue = [(ranks[pair], at) for at, pair in enumerate(zip(ids, ids[1:])) if pair in ranks]
        heapify(queue)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        while queue:
            rank, at = heappop(queue)
            right = after[at]
            if right == end or ranks.get((ids[at], ids[right])) != rank:
                continue
            merged = ids[at] = self.merged[rank]
            ids[right] = None
            right = after[at] = after[right]
            before[right] = at
            if right < end and (rank := ranks.get((merged, ids[right]))) is not None:
                heappush(queue, (rank, at))
            left = before[at]
            if left >= 0 and (rank := ranks.get((ids[left], merged))) is not None:
                heappush(queue, (rank, left))
        return [i for i in ids if i is not None]

    def encode(self, word: str) -> Iterator[int]:
        """Token ids of one word, given out as soon as no later symbol can change them."""
        inner, start, window = self.inner, 0, WINDOW * self.lookahead
        while len(word) - start > window:
            stable = start + window - self.lookahead
            for token in self.merge([inner[s] for s in word[start:start + window]]):
                if start + self.length[token] > stable:
                    break
                start += self.length[token]
                yield token
        yield from self.merge([*(inner[s] for s in word[start:-1]), self.final[word[-1]]])


class Encoder:
    """Token ids of texts exactly as the tokenizer file defines them."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        steps = (parsed["normalizer"] or {}).get("normalizers", [])
        split = (parsed["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        if [s["type"] for s in steps] != NORMAL_FORMS or split != WORD_SPLIT:
            raise ValueError("a lower-casing tokenizer that splits words without their white space is needed")
        self.tokenizer = Tokenizer.from_str(definition)
        self.transducer = Transducer(parsed["model"])
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in parsed["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.shown = dict(enumerate(byte_symbols()))
        self.known: dict[str, bytes] = {}  # by plain word
        self.known_symbols: dict[str, bytes] = {}  # by the byte symbols of a word

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.cut.split(text) if self.cut and self.cut.search(text) else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                for piece in _pieces(part):
                    out += self._words(piece)
        return b"".join(out)

    def _words(self, text: str) -> list[bytes]:
        if not is_latin(text):
            normal = self.tokenizer.normalizer.normalize_str(text)
            return [self._ids(symbols) for symbols, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        words, known = LATIN_WORD.findall(text.lower()), self.known
        for word in set(words).difference(known):
            known[word] = self._ids(word.encode().decode("latin-1").translate(self.shown))
        return [known[w] for w in words]

    def _ids(self, symbols: str) -> bytes:
        found = self.known_symbols.get(symbols)
        if found is None:
            found = np.array(list(self.transducer.encode(symbols)), "<u4").tobytes()
            self.known_symbols[symbols] = found
        return found

    def forget(self) -> None:
        """Drop remembered words when they are many."""
        if len(self.known_symbols) > REMEMBERED:
            self.known.clear()
            self.known_symbols.clear()


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about a million characters, cut before white space, where no word goes on."""
    start = 0
    while len(text) - start > CHARACTERS_AT_ONCE:
        space = re.compile(r"[ \n]").search(text, start + CHARACTERS_AT_ONCE)
        if not space:
            break
        yield text[start:space.start()]
        start = space.start()
    yield text[start:]


class Decoder:
    """Text of token ids, made up piece by piece from the bytes of each token.

    ``readable`` restores the words, with a space after each; otherwise tokens
    stand as in the vocabulary, with spaces between them.
    """

    def __init__(self, definition: str, readable: bool):
        parsed = json.loads(definition)
        vocabulary, end = parsed["model"]["vocab"], parsed["model"].get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        if parsed["decoder"] is not None:
            raise ValueError("a tokenizer file without a decoder of its own is needed")
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.bytes = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in (vocabulary | special).items():
            if not readable:
                self.bytes[i] = b" " + token.encode()
            elif token in special:
                self.bytes[i] = token.encode() + b" "
            else:
                ends = bool(end) and token.endswith(end)
                self.bytes[i] = bytes(byte_of[s] for s in token.removesuffix(end)) + b" " * ends
        self.readable = readable

    def decode(self, ids: bytes) -> str:
        """The text; bytes that are no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        table, numbers = self.bytes, np.frombuffer(ids, "<u4")
        parts = [state.decode(b"".join([table[i] for i in numbers[start:start + CHARACTERS_AT_ONCE].tolist()]))
                 for start in range(0, len(numbers), CHARACTERS_AT_ONCE)]
        text = "".join(parts) + state.decode(b"", final=True)
        return text.removesuffix(" ") if self.readable else text[1:]


def _encode(definition) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [encoder.encode(text or "") for text in part.column("text").to_pylist()]
                encoder.forget()
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("id"), counts, pa.array(ids, pa.binary())],
                                                 names=["id", "n_tokens", "ids"])
    return run


def _decode(definition, readable: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(definition.value, readable)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = pa.array([decoder.decode(ids or b"") for ids in part.column("_ids").to_pylist()], pa.string())
                columns = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*columns, texts], names=[*part.schema.names[:-1], "_text"])
    return run


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``ids``, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a BPE file in JSON form with marked word ends.
    No begin or end tokens are added; a special token's string inside a text
    becomes that token.  A NULL or empty text, or one of white space, has no
    tokens.  Repeated rows and ids are encoded row by row; an empty table gives
    an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer, "word_bpe_49k.json"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(_encode(definition), f"id {kind}, n_tokens LONG, ids BINARY")
    return encoded.withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ids_col: str = "ids", text_col: str = "text", readable: bool = True,
               tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with the text of its ids in place of ``ids_col``.

    With ``readable`` words are restored with one space between them; without,
    tokens stand as in the vocabulary.  NULL or no ids give an empty text; ids
    that the vocabulary lacks between its tokens are skipped.  All other columns
    stay; ``text_col`` must not name one of them.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer, "word_bpe_49k.json"))
    others = [c for c in encoded.columns if c != ids_col]
    rows = encoded.select(*others, F.col(ids_col).alias("_ids"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    decoded = rows.mapInArrow(_decode(definition, readable), ", ".join([*fields, "_text STRING"]))
    return decoded.withColumnRenamed("_text", text_col)
