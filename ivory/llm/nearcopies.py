"""Find documents that are near copies of each other, by MinHash.

Each document gets a signature of ``COORDINATES`` minimum hashes over its word
shingles. Two documents agree in a coordinate with a chance equal to the
similarity of their shingle sets, so links agree in at least a known number of
coordinates. Documents are posted under their coordinate values, but only under
the rarest ones: two signatures with that many agreements must meet there. Very
common passages therefore bring few documents together. Whatever meets is
compared on signatures, and what agrees often enough on full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivory.llm.components import connected_components
from ivory.llm.shingles import shingle_sets
from ivory.llm.tables import materialise

COORDINATES = 32
#: Chance that two documents of exactly the least similarity agree too rarely to be compared.
MISS = 1e-5
#: Texts, and signatures, compared in one go, about. Larger groups are split
#: into blocks of this size, and every two blocks are compared.
BLOCK_TEXTS = 500
BLOCK_SIGNATURES = 2_000


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if their sets of ``words``-word shingles overlap by ``percent`` of their union."""

    words: int = 5
    percent: int = 80

    def agreements(self) -> int:
        """The most agreements that all but a share ``MISS`` of links reach."""
        p, missed, least = self.percent / 100, 0.0, 0
        while True:
            missed += math.comb(COORDINATES, least) * p**least * (1 - p) ** (COORDINATES - least)
            if missed > MISS:
                return least
            least += 1


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (of the shingle set) and ``signature`` of each row."""
    factors = np.random.default_rng(7).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(shingles: np.ndarray) -> tuple[int, bytes, np.ndarray]:
        least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint64)
        for i in range(0, len(shingles), 4096):
            hashes = (factors[:, None] * shingles[i:i + 4096]) >> np.uint64(32)
            least = np.minimum(least, hashes.min(axis=1))
        return len(shingles), xxhash.xxh128_digest(shingles.tobytes()), least.astype(np.uint32).view(np.int32)

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [sketch(s) for s in shingle_sets(batch["text"], words)]
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"]).assign(
                doc_id=batch["doc_id"].to_numpy())

    return docs.select("doc_id", "text").mapInPandas(
        sketches, "doc_id long, n_shingles long, digest binary, signature array<int>")


def postings(distinct: DataFrame, agreements: int) -> DataFrame:
    """``doc_id`` under every coordinate ``value`` by which it may meet a linked one, with the value's count ``n``.

    Coordinate values are ordered from rare to common. A document is posted
    under its first ``COORDINATES - agreements + 1`` values; two that agree in
    ``agreements`` coordinates share one of those. The values that no other
    document has come first and need no posting.
    """
    posted = COORDINATES - agreements + 1
    values = distinct.select("doc_id", F.posexplode("signature")).select(
        "doc_id", F.xxhash64("pos", "col").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    ranked = F.sort_array(F.collect_list(F.struct("n", "value")))
    rarest = F.slice("ranked", F.lit(1), F.greatest(posted - COORDINATES + F.size("ranked"), F.lit(0)))
    return values.join(shared.hint("merge"), "value").groupBy("doc_id").agg(ranked.alias("ranked")).select(
        "doc_id", F.inline(rarest))


def in_blocks(members: DataFrame, group: str, limit: int) -> DataFrame:
    """Deal ``doc_id`` to tasks so that every two members of a ``group`` (of ``n``) meet in one.

    Small groups share tasks. One of more than ``limit`` members is dealt by
    hash into blocks, and each pair of blocks gets a task.
    """
    blocks = F.ceil(F.col("n") / limit)
    block = F.pmod(F.xxhash64("doc_id"), blocks)
    others = F.when(blocks == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), blocks - 1), block))
    placed = materialise(members.withColumn("other", F.explode(others)).select("doc_id", F.xxhash64(
        group, F.least(block, "other"), F.greatest(block, "other")).alias("place")), "places")
    tasks = max(1, math.ceil(placed.count() / limit))
    return placed.select("doc_id", F.pmod("place", F.lit(tasks)).alias("task")).distinct()


def spanning_links(ids: np.ndarray, sets: list[np.ndarray],
                   linked: Callable[[np.ndarray, int], np.ndarray]) -> pd.DataFrame:
    """Enough links ``a``, ``b`` to connect all documents that links connect.

    Goes from document to document along links. One look-up of the elements of
    a document's set counts its overlap with all others at once; ``linked``
    tells from these counts which others it is linked with.
    """
    sizes = np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(element, kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(element))])
    own = np.split(element, np.cumsum(sizes)[:-1])
    found, unseen = [], np.ones(len(sets), dtype=bool)
    for start in range(len(sets)):
        if not unseen[start]:
            continue
        unseen[start], queue = False, [start]
        while queue:
            x = queue.pop()
            overlap = np.bincount(np.concatenate([holders[bounds[e]:bounds[e + 1]] for e in own[x]]),
                                  minlength=len(sets))
            near = np.flatnonzero(unseen & linked(overlap, x))
            unseen[near] = False
            queue.extend(near.tolist())
            found.extend((int(ids[x]), int(ids[y])) for y in near)
    return pd.DataFrame(found, columns=["a", "b"])


def agreeing(distinct: DataFrame, like: Similarity) -> DataFrame:
    """Components of documents whose signatures agree often enough, and whose set sizes allow a link."""
    agreements = like.agreements()
    coordinate = np.arange(COORDINATES, dtype=np.int64) << 32

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["n_shingles"].to_numpy()

        def linked(overlap: np.ndarray, x: int) -> np.ndarray:
            smaller, larger = np.minimum(sizes, sizes[x]), np.maximum(sizes, sizes[x])
            return (overlap >= agreements) & (100 * smaller >= like.percent * larger)

        sets = [coordinate + np.asarray(signature).view(np.uint32) for signature in group["signature"]]
        return spanning_links(group["doc_id"].to_numpy(), sets, linked)

    places = in_blocks(postings(distinct, agreements), "value", BLOCK_SIGNATURES)
    # Signatures take far more room in memory than on disk, so their size is no ground for sending them to every task.
    return connected_components(places.join(distinct.hint("merge"), "doc_id")
                                .select("task", "doc_id", "n_shingles", "signature")
                                .groupBy("task").applyInPandas(compare, "a long, b long"))


def confirmed(docs: DataFrame, candidates: DataFrame, like: Similarity) -> DataFrame:
    """Components of documents linked by their full shingle sets, within the components of ``candidates``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id")
        sets = list(shingle_sets(group["text"], like.words))
        sizes = np.array([len(s) for s in sets])
        return spanning_links(group["doc_id"].to_numpy(), sets, lambda overlap, x: (
            100 * overlap >= like.percent * (sizes + sizes[x] - overlap)))

    sizes = candidates.groupBy("component").agg(F.count("*").alias("n"))
    members = candidates.withColumnRenamed("node", "doc_id").join(sizes.hint("merge"), "component")
    places = in_blocks(members, "component", BLOCK_TEXTS)
    # Places grow with the corpus, so they are never sent whole to every task.
    return connected_components(docs.select("doc_id", "text").join(places.hint("merge"), "doc_id")
                                .select("task", "doc_id", "text").groupBy("task").applyInPandas(compare, "a long, b long"))


def find_near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs``: the component of linked documents it belongs to.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links, its own included) and ``kept`` (whether
    that is its own). Documents without words, or with a null text, have no
    links. Documents with equal shingle sets are compared as one.
    """
    prints = materialise(signatures(docs, like.words), "signatures")
    distinct = materialise(prints.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "distinct")
    linked = confirmed(docs, agreeing(distinct, like), like)
    classes = distinct.select("digest", F.col("doc_id").alias("node")).join(linked.hint("merge"), "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return prints.drop("signature").join(classes.hint("merge"), "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``."""
    dropped = find_near_copies(docs, like).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)
