"""Byte-level BPE token ids from a public tokenizer file."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken

#: Splits a text into the pieces that merges stay within.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 bytes stand for themselves; the others, in order, are
    written as the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the ordinary tokens, as bytes, and of the special ones of a ``tokenizers`` byte-level BPE file."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    byte = _byte_of_character()
    return {bytes(byte[c] for c in token): rank for token, rank in data["model"]["vocab"].items()
            if token not in special}, special


class ByteTokenizer:
    """Encodes with the ids of a ``tokenizers`` byte-level BPE file, whose ids follow its merges."""

    def __init__(self, path: str):
        ranks, special = read_vocabulary(path)
        self._special = tuple(special)
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=PIECES, mergeable_ranks=ranks,
                                           special_tokens=special)

    @staticmethod
    @functools.lru_cache(maxsize=2)
    def load(path: str) -> ByteTokenizer:
        """The tokenizer of a file, read once in each Python process."""
        return ByteTokenizer(path)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text; special tokens written out in it get their own ids."""
        if any(token in text for token in self._special):
            ids = self._encoding.encode(text, allowed_special="all")
        else:
            ids = self._encoding.encode_ordinary(text)
        return np.array(ids, dtype=np.uint32)
