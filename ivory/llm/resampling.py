"""Draw the documents that look most like a target collection, by importance resampling.

Words are hashed into a fixed number of buckets. How much more often the target
uses a bucket than the corpus does tells what a word there is worth; a document's
weight is the mean over its words. Random noise on top turns picking the highest
scores into a weighted draw without replacement.
"""

from __future__ import annotations

import functools
import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivory.llm.radixsort import radix_ranks
from ivory.llm.tables import materialise

#: Lower-cases A-Z and makes every other ASCII character but digits and letters a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FEATURES = "doc_id long, n_words long, buckets binary"


@dataclass(frozen=True)
class Draw:
    """How texts are compared and how many documents are drawn."""

    #: Runs of up to so many words are features.
    longest: int = 1
    buckets: int = 10_000
    #: Shorter documents are never drawn.
    least_words: int = 20
    #: Share of the documents long enough that is drawn.
    percent: int = 10
    seed: int = 2024


def _runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of one to ``longest`` words."""
    return words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]


def hashed_features(texts: DataFrame, draw: Draw) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of each feature of each row's whole text."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket = functools.lru_cache(maxsize=1 << 18)(lambda feature: zlib.crc32(feature) % draw.buckets)
        for batch in batches:
            texts = [(text or "").encode().translate(LETTERS).split() for text in batch["text"]]
            features = [np.array([*map(bucket, _runs(words, draw.longest))], dtype=np.int32).tobytes() for words in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": list(map(len, texts)), "buckets": features})

    return texts.select("doc_id", "text").mapInPandas(hashed, FEATURES)


def bucket_counts(features: DataFrame, draw: Draw) -> np.ndarray:
    """How many features fall into each bucket. Tasks and the result hold one number per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(draw.buckets, dtype=np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                total += np.bincount(np.frombuffer(buckets, dtype=np.int32), minlength=draw.buckets)
        yield pd.DataFrame({"bucket": np.arange(draw.buckets), "n": total})

    rows = features.select("buckets").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(draw.buckets, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: Iterable[int], target: Iterable[int]) -> np.ndarray:
    """What a feature in each bucket is worth: a thousand times the log ratio of its smoothed shares."""
    corpus, target = [int(n) for n in corpus], [int(n) for n in target]
    s_all, t_all = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus, target)])


def scored(features: DataFrame, gains: np.ndarray, draw: Draw) -> DataFrame:
    """Each document's mean gain, and the same with noise that depends on its id alone."""

    def noise(doc_id: int) -> int:
        h = int(hashlib.sha256(f"{draw.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = [np.frombuffer(b, dtype=np.int32) for b in batch["buckets"]]
            weight = np.array([int(gains[b].sum()) // max(len(b), 1) for b in buckets], dtype=np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": batch["n_words"], "n_features": list(map(len, buckets)),
                                "weight": weight, "score": weight + [noise(i) for i in batch["doc_id"]]})

    return features.mapInPandas(score, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """Draw documents in proportion to how much their words look like those of ``target``.

    One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, from 1 for the highest score on; NULL for documents not drawn.
    Ties go to the smaller ``doc_id``. ``target`` needs only a ``text``.

    A null or empty text has no features and weighs 0. Repeated rows are drawn
    one by one. An empty ``docs`` gives no rows, an empty ``target`` makes all
    words of one count worth the same. Other columns are ignored.
    """
    features = materialise(hashed_features(docs, draw), "features")
    wanted = hashed_features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), draw)
    gains = bucket_gains(bucket_counts(features, draw), bucket_counts(wanted, draw))
    rows = materialise(scored(features, gains, draw), "scores")
    long_enough = F.col("n_words") >= draw.least_words
    ranked = radix_ranks(rows.where(long_enough), {"score": True, "doc_id": False})
    drawn = rows.where(long_enough).count() * draw.percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = rows.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
