"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised once, where they are read. Only small piece
descriptions (document, position, length) are shuffled to be packed, never
texts or token ids. Each packing group is a bounded share of the pieces, so the
number of groups, not their size, grows with the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivory.llm.tables import materialise
from ivory.llm.tokens import ByteTokenizer

#: Ends every document in a sequence.
END_OF_DOCUMENT = 0
#: Pieces packed together, about. Sequences then number within half a percent of
#: the fewest that could hold the tokens; a group takes a task under a second.
GROUP_PIECES = 10_000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, slot long"


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """One row per piece of each document: its place, length and checksum.

    A document is its token ids and ``END_OF_DOCUMENT``. One longer than
    ``capacity`` is cut so that every piece but the first is full. A null text
    counts as empty, so each row yields at least one piece. ``slot`` numbers a
    task's pieces; it spreads them over packing groups.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer.load(vocabulary)
        slot = 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokenizer.encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                start, length = 0, len(ids) % capacity or capacity
                for piece in range(math.ceil(len(ids) / capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:start + length]), slot))
                    start, length, slot = start + length, capacity, slot + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "slot"])

    return docs.select("doc_id", "text").mapInPandas(pieces, PIECE_SCHEMA)


def sum_of_squares_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, placed in the given order.

    ``open_bins[g]`` counts the open bins with a gap of ``g``. An item goes
    where the sum of the squared counts becomes smallest, which keeps bins of
    every gap at hand for the items to come. Ties go to the smallest gap.
    """
    open_bins = np.zeros(capacity + 1, dtype=np.int64)
    with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    made = 0
    for i, length in enumerate(lengths.tolist()):
        # Half the change of the sum when a bin's gap shrinks from g to g - length.
        change = open_bins[:capacity + 1 - length] - open_bins[length:] + 1
        change[0] -= open_bins[0] + 1  # a filled bin is closed and no longer counts
        change[open_bins[length:] == 0] = np.iinfo(np.int64).max
        new = open_bins[capacity - length] if length < capacity else -1
        left = int(change.argmin())
        if change[left] <= new:
            bin_, gap = with_gap[left + length].pop(), left + length
            open_bins[gap] -= 1
        else:
            bin_, gap, made = made, capacity, made + 1
        bins[i], offsets[i] = bin_, capacity - gap
        if gap > length:
            with_gap[gap - length].append(bin_)
            open_bins[gap - length] += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces of at most ``capacity`` tokens in sequences, without cutting or dropping any.

    Adds ``sequence_id`` and ``offset``, the piece's place there. Sequences are
    gapless from offset 0. ``pieces`` must be a written table: its rows are
    counted to size the packing groups. Longer pieces go first within a group.
    Rows with equal lengths keep the order of ``doc_id``, ``piece`` and ``slot``.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "slot"], ascending=[False, True, True, True])
        bins, offsets = sum_of_squares_bins(group["length"].to_numpy(), capacity)
        return group[columns].assign(sequence_id=key[0] + bins * groups, offset=offsets)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return (pieces.withColumn("group", F.pmod(F.xxhash64("slot", "ids_crc32"), F.lit(groups)))
            .groupBy("group").applyInPandas(place, schema))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library, readable by every executor. An empty table gives no rows, a
    repeated row is packed as often as it occurs, and other columns are ignored.
    """
    return pack(materialise(tokenised_pieces(docs, vocabulary, capacity), "pieces"), capacity)
