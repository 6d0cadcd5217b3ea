"""Find documents with equal text by exchanging compressed fingerprints.

Every task fingerprints the texts it reads and sends the sorted fingerprints,
Golomb-Rice coded at a few bits each, to the owners of their ranges. An owner
answers each sender with a bitmap of the fingerprints that came more than
once. Only the texts behind those, the suspects, are then compared in full. A
filter of fixed size picks them out before texts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ivory.llm.tables import materialise

#: Fingerprints have this many times as many values as there are documents, so
#: about one document in so many is a suspect by chance.
ROOM = 256
#: Documents per owner, about.
OWNER_DOCUMENTS = 100_000
#: The filter of suspects has so many rows of ``ROW_BITS`` bits, 8 MB in all, however many suspects there are.
FILTER_ROWS = 2_048
ROW_BITS = 32_768


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code ascending, distinct, non-negative integers by the gaps between them.

    Returns the bits per remainder, the gaps' quotients in unary, and their
    remainders. The two streams are kept apart so both decode without a loop.
    """
    gaps = np.diff(values, prepend=-1) - 1
    bits = max(0, int(gaps.mean()).bit_length() - 1)
    ends = np.cumsum((gaps >> bits) + 1) - 1
    unary = np.zeros(ends[-1] + 1, dtype=np.uint8)
    unary[ends] = 1
    remainders = (gaps[:, None] >> np.arange(bits)) & 1
    return bits, np.packbits(unary).tobytes(), np.packbits(remainders.astype(np.uint8)).tobytes()


def golomb_decode(count: int, bits: int, unary: bytes, remainders: bytes) -> np.ndarray:
    """The ``count`` integers that ``golomb_encode`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))
    quotients = np.diff(ends, prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(remainders, dtype=np.uint8), count=count * bits).reshape(count, bits)
    return np.cumsum((quotients << bits) + low @ (1 << np.arange(bits)) + 1) - 1


def _send(room: int, width: int):
    """Per task and owner: the coded fingerprints, and the documents behind each of them."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        rows = pd.concat(held)
        prints = (rows["hash"].to_numpy().view(np.uint64) % np.uint64(room)).astype(np.int64)
        order = np.argsort(prints, kind="stable")
        prints, ids = prints[order], rows["doc_id"].to_numpy()[order]
        for owner in np.unique(prints // width):
            lo, hi = np.searchsorted(prints, [owner * width, (owner + 1) * width])
            values, place = np.unique(prints[lo:hi] - owner * width, return_inverse=True)
            yield pd.DataFrame([(TaskContext.get().partitionId(), owner, len(values), *golomb_encode(values),
                                 ids[lo:hi], place)],
                               columns=["sender", "owner", "count", "bits", "unary", "remainders", "ids", "place"])

    return send


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each sender, a bitmap of its fingerprints that others sent as well."""
    sent = [golomb_decode(*m) for m in zip(messages["count"], messages["bits"], messages["unary"],
                                           messages["remainders"])]
    values, times = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[times > 1]
    return messages[["sender", "owner"]].assign(
        bitmap=[np.packbits(np.isin(s, shared, assume_unique=True)).tobytes() for s in sent])


def _suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents whose fingerprint another task sent, or another document of the same task has."""
    for batch in batches:
        for count, ids, place, bitmap in zip(batch["count"], batch["ids"], batch["place"], batch["bitmap"]):
            shared = np.unpackbits(np.frombuffer(bitmap, dtype=np.uint8), count=count).astype(bool)
            shared |= np.bincount(place, minlength=count) > 1
            yield pd.DataFrame({"doc_id": np.asarray(ids)[shared[place]]})


def suspects(hashes: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose fingerprint is not its own alone.

    ``hashes`` is a written table of ``doc_id`` and ``hash``, a 64-bit hash of
    the text. No document with an equal partner is missed.
    """
    documents = max(1, hashes.count())
    room = documents * ROOM
    width = math.ceil(room / math.ceil(documents / OWNER_DOCUMENTS))
    sent = materialise(hashes.select("doc_id", "hash").mapInPandas(
        _send(room, width), "sender int, owner long, count int, bits int, unary binary, remainders binary, "
        "ids array<long>, place array<long>"), "fingerprints")
    answers = sent.drop("ids", "place").groupBy("owner").applyInPandas(
        _answer, "sender int, owner long, bitmap binary")
    return sent.join(answers, ["sender", "owner"]).select("count", "ids", "place", "bitmap").mapInPandas(
        _suspects, "doc_id long")


def possibly_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows whose ``doc_id`` is in ``ids``, and of a few others.

    Each id sets one bit. The more ids there are, the more other rows share a
    bit with one; none that is in ``ids`` is ever missed.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_ROWS * ROW_BITS))
    row, bit = F.floor(place / ROW_BITS).alias("row"), F.pmod(place, F.lit(ROW_BITS)).alias("bit")
    rows = ids.select(row, bit).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.substring("bits", (F.floor(F.col("bit") / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("bit") % 8).cast("int")) == 1
    return (docs.select("doc_id", "text", row, bit).join(F.broadcast(rows), "row").where(is_set)
            .select("doc_id", "text"))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: the document that stays of those with its text.

    Texts are equal when identical after ``normalised``; a null text counts as
    empty. Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with that
    text), ``group_size`` (rows with it), ``kept`` and ``text_sha256`` (of the
    normalised text). Rows that repeat a kept ``doc_id`` are all marked as kept.
    """
    text = normalised(F.col("text"))
    prints = materialise(docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"),
                                     F.xxhash64(text).alias("hash")), "hashes")
    ids = materialise(suspects(prints).distinct(), "suspects")
    compared = possibly_among(docs, ids).join(ids, "doc_id", "left_semi").select("doc_id", text.alias("text"))
    groups = (compared.groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so different texts under one
    ``doc_id`` all stay.
    """
    key = "text_sha256"
    while key in docs.columns:
        key += "_"
    dropped = find_copies(docs).where(~F.col("kept")).select("doc_id", F.col("text_sha256").alias(key)).distinct()
    return (docs.withColumn(key, F.sha2(normalised(F.col("text")), 256))
            .join(dropped.hint("merge"), ["doc_id", key], "left_anti").dropDuplicates(["doc_id", key]).select(docs.columns))
