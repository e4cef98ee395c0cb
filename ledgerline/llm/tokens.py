"""Byte-pair tokens of whole texts, from a public vocabulary file, with a memory of words already seen."""

from __future__ import annotations

import base64
import re
from array import array

import tiktoken

#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a task remembers; further words are encoded each time.
REMEMBERED = 400_000

_DOUBLE_SPACE = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ids of a ``.tiktoken`` vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordTokens(dict):
    """Token ids of a word with the space before it, as bytes; ``text`` joins them for a whole text.

    A single space between two other characters always starts a new piece of the split pattern, so the
    tokens of a text are those of its space-separated words in turn.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.code = "H" if max(ranks.values()) < 1 << 16 else "I"
        self.width = array(self.code).itemsize
        self._encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array(self.code, self._encode(" " + word)).tobytes()
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def text(self, text: str, end: int) -> bytes:
        """The ids of ``text`` and then ``end``, each an unsigned integer of type ``code``."""
        first, *rest = _SINGLE_SPACE.split(text) if _DOUBLE_SPACE.search(text) else text.split(" ")
        return b"".join((array(self.code, self._encode(first)).tobytes(), *map(self.__getitem__, rest),
                         array(self.code, [end]).tobytes()))
