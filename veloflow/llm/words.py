"""Word and shingle hashes of texts, computed for whole Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

LOWER = bytes(range(65)) + b"abcdefghijklmnopqrstuvwxyz" + bytes(range(91, 256))
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 2_000_000


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8."""
    return column.cast(pa.large_binary()).to_pylist()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


class Shingler:
    """Hashed shingles of a text: its words, split at ASCII white space, A-Z in lower case."""

    def __init__(self, size: int):
        self.size = size
        self.known: dict[bytes, int] = {}

    def word_hashes(self, words: Iterable[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        hashes = []
        for word in words:
            value = known.get(word)
            if value is None:
                value = known[word] = xxhash.xxh3_64_intdigest(word)
            hashes.append(value)
        return np.array(hashes, dtype=np.uint64)

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct shingle hashes; a shorter text is one shingle, none without words."""
        words = self.word_hashes((text or b"").translate(LOWER).split())
        if not len(words):
            return words
        size = min(self.size, len(words))
        total = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            total = mix(total + words[i:len(words) - size + 1 + i])
        return np.unique(total)
