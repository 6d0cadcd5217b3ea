"""Count the word pieces of texts without building them.

Word pieces are the longest vocabulary entries that fit, taken from left to
right. A trie of the vocabulary with failure links finds their number in one
pass over a word: where no entry goes on, the link leads to the state for what
is still unmatched, and a number stored with it tells how many pieces that
completes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ivory.llm.shingles import byte_codes, slices, span_hashes
from ivory.llm.tokens import read_vocabulary

#: Texts are taken together up to about so many bytes; a word repeated within them is matched once.
SLICE_BYTES = 1 << 23
#: When so few words are still unfinished, each is taken to its end alone.
FEW_WORDS = 32


class PieceCounter:
    """Counts greedy longest matches of a vocabulary that has every single byte."""

    def __init__(self, vocabulary: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        is_entry = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_entry.append(False)
                node = children[node][byte]
            is_entry[node] = True
        if len(children[0]) < 256 or not all(is_entry[node] for node in children[0].values()):
            raise ValueError("the vocabulary lacks single bytes")
        # Breadth first, so that a link's target is ready before it is needed.
        link, popped, queue = [0] * len(children), [0] * len(children), [0]
        for parent in queue:
            for byte, node in children[parent].items():
                queue.append(node)
                if is_entry[node]:
                    popped[node] = 1  # all of it is one piece and the root goes on
                    continue
                state, pieces = link[parent], popped[parent]
                while byte not in children[state]:
                    pieces += popped[state]
                    state = link[state]
                link[node], popped[node] = children[state][byte], pieces
        left = [0] * len(children)
        for node in queue[1:]:
            left[node] = popped[node] + left[link[node]]
        self._link, self._popped, self._left = (np.array(x, dtype=np.int64) for x in (link, popped, left))
        edges = sorted((node << 8 | byte, child) for node, next_ in enumerate(children) for byte, child in next_.items())
        self._single = dict(edges), link, popped
        self._edges, self._targets = np.array(edges, dtype=np.int64).T.copy()

    @staticmethod
    @functools.lru_cache(maxsize=1)
    def load(path: str) -> PieceCounter:
        """The counter for a vocabulary file, built once in each Python process."""
        return PieceCounter(read_vocabulary(path)[0])

    def _finish(self, rest: bytes, state: int, pieces: int) -> tuple[int, int]:
        """The state and the pieces completed after the ``rest`` of a word."""
        edges, link, popped = self._single
        for byte in rest:
            while (after := edges.get(state << 8 | byte)) is None:
                pieces += popped[state]
                state = link[state]
            state = after
        return state, pieces

    def count_spans(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces in each span of the bytes ``text``; all spans advance together, byte by byte."""
        order = np.argsort(starts - ends, kind="stable")  # longest first, so that those left are a prefix
        starts, lengths = starts[order], (ends - starts)[order]
        state, pieces = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
        running = len(order)
        for at in range(int(lengths[0]) if len(order) else 0):
            running = np.searchsorted(-lengths[:running], -at, side="left")
            if running <= FEW_WORDS:
                for i in range(running):
                    rest = text[starts[i] + at:starts[i] + lengths[i]].tobytes()
                    state[i], pieces[i] = self._finish(rest, int(state[i]), int(pieces[i]))
                break
            byte, waiting = text[starts[:running] + at].astype(np.int64), np.arange(running)
            while len(waiting):
                key = state[waiting] << 8 | byte[waiting]
                edge = np.minimum(np.searchsorted(self._edges, key), len(self._edges) - 1)
                fits = self._edges[edge] == key
                state[waiting[fits]] = self._targets[edge[fits]]
                waiting = waiting[~fits]
                pieces[waiting] += self._popped[state[waiting]]
                state[waiting] = self._link[state[waiting]]
        counts = np.empty_like(pieces)
        counts[order] = pieces + self._left[state]
        return counts

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Pieces in each text.

        A word is matched together with the white space before it, and equal
        ones are matched once. Pieces don't reach from a word into the next.
        """
        for held in slices(texts, SLICE_BYTES):
            data = np.frombuffer(b"".join(held), dtype=np.uint8)
            limits = np.cumsum([0] + [len(text) for text in held])
            blank = (data == 32) | ((data >= 9) & (data <= 13))
            cuts = np.union1d(limits, np.flatnonzero(blank[1:] & ~blank[:-1]) + 1)
            starts, ends = cuts[:-1], cuts[1:]
            hashes = span_hashes(byte_codes(fold_case=False)[data], starts, ends)
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            pieces = self.count_spans(data, starts[first], ends[first])[which]
            before = np.concatenate([[0], np.cumsum(pieces)])[np.searchsorted(cuts, limits)]
            yield from np.diff(before).tolist()


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``n_pieces`` of each row's whole text; 0 for a null or empty one.

    Repeated rows are counted each, and an empty table gives no rows.

    ``vocabulary`` is the path of a byte-level file of the ``tokenizers``
    library, readable by every executor.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter.load(vocabulary)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_pieces": list(counter.count(batch["text"]))})

    return docs.select("doc_id", "text").mapInPandas(counted, "doc_id long, n_pieces long")
