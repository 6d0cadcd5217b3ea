"""Find words that stand together more often than chance would have them.

Texts are cut into shards where they are read. Each shard is indexed over its
words to count phrases; counts are then added up across shards. A phrase can only
be frequent if all runs of two and three words in it are, and few runs are. So
shards first exchange short hashes of these to learn which may be frequent
anywhere, and then send only phrases made up of those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivory.llm.tables import materialise
from ivory.llm.wordindex import BREAK, Phrases, WordIndex

#: Words that one shard holds, about.
SHARD_WORDS = 500_000
#: Words of the corpus for each task that adds up hashed runs, about.
OWNER_WORDS = 2_000_000
#: Runs of up to so many words are told apart before any phrase is sent.
SIFTED = 3
#: Lower-cases A-Z and makes everything that ends a piece a full stop.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")

SHARD = "shard long, lang string, text binary, words array<string>, counts array<int>"
SENT = pa.schema([("shard", pa.int64()), ("owner", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
COUNTED = "lang string, phrase string, count long"


@dataclass(frozen=True)
class Collocations:
    """Which phrases count: how long and frequent they are, and how many of each language are reported."""

    longest: int = 5
    least_count: int = 100
    top: int = 2000


class _Numbers(dict):
    """Numbers words in the order in which they come up; a full stop is a break."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's texts by language, as word numbers with the words they stand for.

    A batch can hold most of a task's texts, so they become Python objects one at a time.
    """
    open_: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    made = 0

    def close(lang: str) -> pa.RecordBatch:
        nonlocal made
        numbers, texts = open_.pop(lang)
        text = np.concatenate(texts)
        shard = (TaskContext.get().partitionId() << 32) + made
        made += 1
        counts = np.bincount(text, minlength=len(numbers))[1:]
        words = pa.array([w.decode() for w in numbers][1:], pa.string())
        return pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int64()), "lang": pa.array([lang], pa.string()),
            "text": pa.array([text.tobytes()], pa.binary()),
            "words": pa.ListArray.from_arrays([0, len(words)], words),
            "counts": pa.ListArray.from_arrays([0, len(counts)], pa.array(counts, pa.int32()))})

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            numbers, texts = open_.setdefault(lang, (_Numbers({b".": BREAK}), []))
            words = text.as_buffer().to_pybytes().translate(LETTERS).replace(b".", b" . ").split()
            texts.append(np.array([*map(numbers.__getitem__, words), BREAK], dtype=np.int32))
            if len(texts) % 64 == 0 and sum(map(len, texts)) > SHARD_WORDS:
                yield close(lang)
        del batch
    for lang in list(open_):
        yield close(lang)


def word_shards(docs: DataFrame) -> DataFrame:
    """The table of shards, written: ``text`` as word numbers, and each word with its count."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return materialise(texts.mapInArrow(_word_shards, SHARD), "word-shards")


class _Names:
    """Phrases of a shard as 64-bit hashes, which equal phrases of a language share in every shard.

    A hash adds up those of the words, each times a power of ``STEP`` for its place,
    so it can be made from that of the phrase without its first or last word.
    """

    STEP = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, lang: str, words: np.ndarray, owners: int):
        self.words = np.array([xxhash.xxh3_64_intdigest(f"{lang} {word}") for word in words], dtype=np.uint64)
        self._owners = np.uint64(owners)

    def grown(self, hashes: np.ndarray, word: np.ndarray, length: int, to_left: bool) -> np.ndarray:
        """Hashes of phrases that now have ``length`` words, one more than before."""
        if to_left:
            return self.words[word] + self.STEP * hashes
        return hashes + self.words[word] * np.prod(np.full(length - 1, self.STEP))

    def short(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The owner of each hash, and 32 bits of it."""
        return hashes % self._owners, (hashes >> np.uint64(32)).astype(np.uint32)

    def among(self, hashes: np.ndarray, known: pd.DataFrame) -> np.ndarray:
        """Whether each hash is one of those that owners sent back."""
        owner, short = self.short(hashes)
        sent = [np.frombuffer(keys, dtype=np.uint32).astype(np.uint64) * self._owners + np.uint64(owner)
                for owner, keys in zip(known["owner"], known["frequent"])]
        return np.isin(short * self._owners + owner, np.concatenate(sent))


def _sent_runs(owners: int) -> Callable[[pa.Table], pa.Table]:
    """For one shard and each owner: hashes of the shard's runs of words, 32 bits each, and how often they occur."""

    def runs(lang: str, text: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names, index = _Names(lang, words, owners), WordIndex(text, SIFTED)
        word, phrases = index.words()
        hashes, found = names.words[word], []
        for length in range(2, SIFTED + 1):
            parent, word, phrases = index.grow(phrases, to_left=True, last=length == SIFTED)
            hashes = names.grown(hashes[parent], word, length, to_left=True)
            found.append((*names.short(hashes), phrases.size.astype(np.int32)))
        owner, short, counts = map(np.concatenate, zip(*found))
        return owner, short, counts

    def send(table: pa.Table) -> pa.Table:
        shard, lang, text, words = (table[c][0] for c in ("shard", "lang", "text", "words"))
        owner, short, counts = runs(lang.as_py(), np.frombuffer(text.as_buffer(), dtype=np.int32),
                                    np.array(["", *words.as_py()], dtype=object))
        order = np.argsort(owner, kind="stable")
        cuts = np.searchsorted(owner[order], np.arange(owners + 1, dtype=np.uint64))
        short, counts = short[order], counts[order]
        rows = [{"shard": shard.as_py(), "owner": i, "keys": short[lo:hi].tobytes(), "counts": counts[lo:hi].tobytes()}
                for i, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if lo < hi]
        return pa.Table.from_pylist(rows, SENT)

    return send


def sent_runs(shards: DataFrame, owners: int) -> DataFrame:
    """The hashed runs of all shards, by shard and owner.

    Shards are grouped, so that a task hands them to Python one at a time and not all at once.
    """
    return shards.select("shard", "lang", "text", "words").groupBy("shard").applyInArrow(
        _sent_runs(owners), "shard long, owner long, keys binary, counts binary")


def _frequent_keys(least_count: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For each shard, its hashes at one owner that occur often enough over all shards."""

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, dtype=np.uint32) for k in sent["keys"]]
        counts = np.concatenate([np.frombuffer(c, dtype=np.int32) for c in sent["counts"]])
        every, which = np.unique(np.concatenate(keys), return_inverse=True)
        frequent = every[np.bincount(which, weights=counts) >= least_count]
        return sent[["shard", "owner"]].assign(frequent=[k[np.isin(k, frequent)].tobytes() for k in keys])

    return answer


def _phrases(owners: int, longest: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """All phrases of a shard that are made up of possibly frequent runs."""

    def find(shard: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or known.empty:
            return pd.DataFrame(columns=["lang", "phrase", "count"])
        lang, words = shard["lang"][0], np.array(["", *shard["words"][0]], dtype=object)
        text = np.frombuffer(shard["text"][0], dtype=np.int32)
        names, after = _Names(lang, words, owners), np.roll(text, -1)
        begins = names.among(names.grown(names.words[after], text, 2, to_left=True), known) & (text != BREAK) & (after != BREAK)
        ends = np.roll(begins, 1)
        # Each stretch of frequent pairs is followed by a break.
        keep = np.stack([ends | begins, ends & ~begins], axis=1).ravel()
        index = WordIndex(np.stack([text, np.full_like(text, BREAK)], axis=1).ravel()[keep], longest)
        word, phrases = index.words()
        hashes, written, found = names.words[word], words[word], []
        for length in range(2, longest + 1):
            to_left = length % 2 == 0
            parent, word, phrases = index.grow(phrases, to_left, last=length == longest)
            hashes = names.grown(hashes[parent], word, length, to_left)
            if length <= SIFTED:
                frequent = names.among(hashes, known)
                parent, word, hashes = parent[frequent], word[frequent], hashes[frequent]
                phrases = Phrases(*(x if x is None else x[frequent] for x in phrases))
            written = words[word] + " " + written[parent] if to_left else written[parent] + " " + words[word]
            found.append(pd.DataFrame({"phrase": written, "count": phrases.size}))
        return pd.concat(found).assign(lang=lang)

    return find


def frequent_phrases(shards: DataFrame, longest: int, least_count: int) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of every phrase of two words and more that occurs at least
    ``least_count`` times in its language, and of the words in them.

    Occurrences may overlap. Hashes only rule phrases out; all counts are exact.
    """
    size = shards.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = size // 4 // OWNER_WORDS + 1
    known = (sent_runs(shards, owners).groupBy("owner").applyInPandas(_frequent_keys(least_count), "shard long, owner long, frequent binary")
             .where(F.octet_length("frequent") > 0))
    # Grouped so that a task holds one shard at a time.
    found = shards.select("shard", "lang", "text", "words").groupBy("shard").cogroup(known.groupBy("shard")).applyInPandas(
        _phrases(owners, longest), COUNTED)
    phrases = materialise(found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
                          .where(F.col("count") >= least_count), "frequent-phrases")
    needed = phrases.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct()
    words = shards.select("lang", F.inline(F.arrays_zip(F.col("words").alias("phrase"), F.col("counts").alias("count"))))
    single = words.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).join(needed, ["lang", "phrase"], "left_semi")
    return phrases.union(materialise(single, "word-counts"))


def cut_score() -> Column:
    """Thousandths as often as by chance that parts seen ``l`` and ``r`` times among ``n`` words meet, having met ``a`` times."""
    # Decimals, as the products can outgrow 64 bits.
    return F.expr("(1000 * CAST(a AS DECIMAL(20, 0)) * n) DIV (CAST(l AS DECIMAL(19, 0)) * r)")


def collocations(docs: DataFrame, wanted: Collocations = Collocations()) -> DataFrame:
    """The phrases of each language whose words stand together most notably.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line breaks,
    pieces into words at spaces and tabs. A phrase of two words or more is cut in
    two wherever it can be; its score tells how many thousandths as often it
    occurs as two independent parts would, at the cut where that is least. A
    phrase that only ever occurs inside one longer phrase is left out.

    Returns per language ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (those of its parts), ``n`` (all words) and ``score``, the best ``top`` rows.
    A null text is empty, a null language is ``und``, repeated rows count
    repeatedly, an empty table gives no rows, and other columns are ignored.
    """
    shards = word_shards(docs)
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    counts = frequent_phrases(shards, wanted.longest, wanted.least_count)
    words = counts.withColumn("words", F.split("phrase", " "))
    phrases = words.where(F.size("words") > 1).withColumnRenamed("count", "a")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    inner = phrases.where(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "a")
    cuts = phrases.join(inner, ["lang", "phrase", "a"], "left_anti").select(
        "*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, size - F.col("k")).alias("right"))
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    scored = (cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(cut_score().alias("score"), "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= wanted.top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
