"""Encode texts as the SentencePiece library does with a BPE model, and decode them again.

Merging pieces step by step gives one result for each text. The same result is
found from left to right: take the longest piece that fits, as long as it and the
piece before it are what merging their joint text gives; otherwise try shorter
ones, and go back where none is left. Positions that turned out to lead nowhere
are remembered, so no text is gone through more than once per position.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

#: Stands for a space within pieces.
SPACE = "▁"
#: Stretches of text whose pieces are remembered in each Python process, and neighbouring pieces.
STRETCHES, NEIGHBOURS = 1 << 19, 1 << 18


class _Rights(dict):
    """Whether merging the joint text of two pieces gives the same two, by the right one."""

    def __init__(self, fits: Callable[[str, str], bool], left: str):
        super().__init__()
        self._fits, self._left = fits, left

    def __missing__(self, right: str) -> bool:
        self[right] = fits = self._fits(self._left, right)
        return fits


class _Stretches(dict):
    """Results for stretches of text, each found once until there are too many."""

    def __init__(self, encode: Callable[[str], tuple[tuple[int, ...], str]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, text: str) -> tuple[tuple[int, ...], str]:
        if len(self) >= STRETCHES:
            self.clear()
        self[text] = found = self._encode(text)
        return found


class PieceCodec:
    """Encodes and decodes with a SentencePiece BPE model with byte fallback.

    The model must leave texts as they are but for a space put before them, as
    models for byte-exact round trips do.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        ordinary = [i for i, piece in enumerate(self.pieces)
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._score = {self.pieces[i]: model.get_score(i) for i in ordinary}
        self._ids = {self.pieces[i]: i for i in ordinary}
        self._written = [str(i) for i in range(len(self.pieces))]
        self._bytes = {i: bytes.fromhex(piece[3:-1]) for i, piece in enumerate(self.pieces) if model.is_byte(i)}
        self._byte_ids = sorted(self._bytes, key=self._bytes.get)
        if len(self._bytes) < 256 or model.decode(model.encode(" a  Ａ ")) != " a  Ａ ":
            raise ValueError("the model changes texts or cannot encode every byte")
        self._raw = [self._bytes.get(i) or piece.encode() for i, piece in enumerate(self.pieces)]
        self._encoded = _Stretches(self._encode_stretch)
        self._beside: dict[str, _Rights] = {}
        self._known = 0
        # A piece that merging never arrives at cannot be part of a result.
        reached = {piece: piece for piece in self._score if len(piece) == 1 or self._merged(piece) == [piece]}
        self._automaton = ahocorasick.Automaton()
        self._longest, self._shorter = {}, {}
        for piece in reached:
            self._automaton.add_word(piece, piece)
            begins = [reached.get(piece[:n]) for n in range(1, len(piece) + 1)]
            self._shorter[piece] = next(filter(None, begins[-2::-1]), None)
            for n in range(len(piece)):
                self._longest[piece[:n + 1]] = next(filter(None, begins[n::-1]), None)
        self._reach = max(map(len, reached))
        self._automaton.make_automaton()
        # No piece goes on with a space after another character, or holds a line break, so texts can be cut there.
        joined = {a + b for piece in self._score for a, b in zip(piece, piece[1:])}
        if any(pair[1] == SPACE != pair[0] or "\n" in pair for pair in joined):
            raise ValueError("the model has pieces that reach over words or lines")
        self._stretches = re.compile(f"\\n+|{SPACE}*[^{SPACE}\\n]+|{SPACE}+")

    @staticmethod
    @functools.lru_cache(maxsize=1)
    def load(path: str) -> PieceCodec:
        """The codec of a model file, made once in each Python process."""
        return PieceCodec(path)

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging, best score and then leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self._score.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -float("inf"):
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces side by side."""
        self._known += 1
        return self._merged(left + right) == [left, right]

    def _match(self, text: str, at: int) -> str:
        """The longest piece that the text goes on with, or a character that the model lacks."""
        ahead = text[at:at + self._reach]
        return self._longest.get(ahead[:self._automaton.longest_prefix(ahead)]) or ahead[0]

    def _encode_stretch(self, text: str) -> tuple[tuple[int, ...], str]:
        """Ids of a stretch that no piece reaches out of, also written out."""
        if self._known > NEIGHBOURS:
            self._beside, self._known = {}, 0
        failed: set[int] = set()
        pieces: list[str] = []
        at, piece, rights = 0, self._match(text, 0), None
        while True:
            end = at + len(piece)
            if (rights is None or rights[piece]) and end not in failed:
                pieces.append(piece)
                if end == len(text):
                    break
                rights = self._beside.get(piece)
                if rights is None:
                    rights = self._beside[piece] = _Rights(self._fits, piece)
                at, piece = end, self._match(text, end)
                continue
            piece = self._shorter.get(piece)
            while piece is None:
                failed.add(at)
                last = pieces.pop()
                at, piece = at - len(last), self._shorter.get(last)
                rights = self._beside[pieces[-1]] if pieces else None
        try:
            ids = tuple(map(self._ids.__getitem__, pieces))
        except KeyError:  # a character that the model lacks
            ids = tuple([i for piece in pieces
                         for i in ([self._ids[piece]] if piece in self._ids else map(self._byte_ids.__getitem__, piece.encode()))])
        return ids, ",".join(map(self._written.__getitem__, ids))

    def encode(self, text: str) -> tuple[list[int], str]:
        """Token ids of the whole text, and the same as decimal text joined by commas."""
        if not text:
            return [], ""
        stretches = self._stretches.findall(SPACE + text.replace(" ", SPACE))
        ids, written = zip(*map(self._encoded.__getitem__, stretches))
        return list(itertools.chain.from_iterable(ids)), ",".join(written)

    def decode(self, ids: list[int]) -> str:
        """The text that token ids stand for, without the space put before it."""
        text = b"".join(map(self._raw.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(SPACE).replace(SPACE, " ")


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """One row per row of ``docs``: its whole text as token ids, and the text these give back.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8). ``model`` is the
    path of a SentencePiece file, readable by every executor. A null text is
    empty and has no tokens, repeated rows each give a row, an empty table gives
    none, and other columns are ignored.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec.load(model)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids, written = codec.encode(text or "")
                rows.append((doc_id, len(ids), _sha256(written), _sha256(codec.decode(ids))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInPandas(
        encoded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
