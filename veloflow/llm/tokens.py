"""Pre-tokens and token ids of texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re

import regex
import tiktoken
from tokenizers import Tokenizer

from ..storage import filesystem

# How byte-level BPE tokenizers split a text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Twice as much white space in a row goes to the tokenizer itself; the faster encoder fails on very long runs.
SPACE_BLOCK = 2048
# Pre-tokens a task remembers before it starts afresh.
REMEMBERED = 500_000


def read_tokenizer(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; without a path, ``name`` in the folder TOKENIZER_DIR."""
    fsys, inner = filesystem(path or os.path.join(os.environ["TOKENIZER_DIR"], name))
    with fsys.open_input_stream(inner) as f:
        return f.read().decode()


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def is_latin(text: str) -> bool:
    """Whether all characters are Latin-1, whose classes no Unicode version changes."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def has_long_space(text: str) -> bool:
    """Whether one of the text's blocks is all white space, as in every run of two blocks' length."""
    return any(text[i:i + SPACE_BLOCK].isspace() for i in range(0, len(text), SPACE_BLOCK))


class PreTokens:
    """Pre-tokens of texts exactly as the tokenizer cuts them, special tokens included."""

    def __init__(self, definition: str):
        self.definition = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        before = self.definition["pre_tokenizer"] or {}
        if (before.get("type"), before.get("use_regex"), before.get("add_prefix_space"),
                self.definition["normalizer"]) != ("ByteLevel", True, False, None):
            raise ValueError("a byte-level BPE tokenizer without prefix space or normalizer is needed")
        self.special = {t["content"]: t["id"] for t in self.definition["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def split(self, text: str) -> list[str]:
        if self.cut and self.cut.search(text):
            return [token for part in self.cut.split(text) if part
                    for token in ([part] if part in self.special else self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if is_latin(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


class TokenIds:
    """Token ids of texts as the tokenizer gives them, without begin or end tokens.

    Plain Latin-1 texts go through a faster encoder over the same vocabulary.
    """

    def __init__(self, definition: str):
        pre_tokens = PreTokens(definition)
        self.tokenizer, self.special = pre_tokens.tokenizer, pre_tokens.cut
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in pre_tokens.definition["model"]["vocab"].items() if token not in pre_tokens.special}
        self.fast = tiktoken.Encoding("plain", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if is_latin(text) and not (self.special and self.special.search(text)) and not has_long_space(text):
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids
