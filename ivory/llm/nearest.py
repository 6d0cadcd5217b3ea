"""Exact search for the vectors with the highest inner products.

The vectors are dealt into M-trees, and each tree is stored as pages: a page
covers its vectors with a ball around a centre, and every entry keeps its
distance to that centre. A search opens pages by their least possible distance
and uses the stored distances to skip what the triangle inequality rules out.

Trees need a metric, and the inner product isn't one. An added component gives
all vectors of a tree the same norm; the nearest vectors are then those with
the highest inner products.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivory.llm.tables import materialise

#: Vectors in a tree, about, and in a page at most, and pages that an inner page leads to.
TREE_VECTORS = 20_000
PAGE_VECTORS = 256
PAGE_CHILDREN = 16
#: Queries that one task puts to one tree, about.
BLOCK_QUERIES = 1_000
#: Distances are floating-point; bounds give way by so much, so that rounding drops nothing.
SLACK = 1e-6

PAGES = ("tree long, page int, parent int, square double, radius double, to_parent double, centre array<double>, "
         "ids array<long>, flat array<long>, to_centre array<double>")


def quantised(embedding: Column, levels: int = 256) -> Column:
    """Each component times ``levels``, rounded down; null for a vector with a null or non-finite one."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * levels)))


def _pages(tree: int, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple]:
    """The pages of one tree, every page after the one that leads to it."""
    norms = (vectors * vectors).sum(axis=1).astype(float)
    square = norms.max()
    points = np.column_stack([vectors, np.sqrt(square - norms)])
    waiting = [(np.arange(len(ids)), -1, 0.0, points.mean(axis=0))]
    made = 0
    while waiting:
        rows, parent, to_parent, centre = waiting.pop()
        away = np.linalg.norm(points[rows] - centre, axis=1)
        page, made = made, made + 1
        # Seeds are spread over the distances from the centre, so equal vectors get one seed.
        seeds = np.unique(points[rows[np.argsort(away, kind="stable")[
            np.linspace(0, len(rows) - 1, PAGE_CHILDREN).astype(int)]]], axis=0)
        if len(rows) <= PAGE_VECTORS or len(seeds) == 1:
            yield (tree, page, parent, square, away.max(), to_parent, centre, ids[rows], vectors[rows].ravel(), away)
            continue
        yield tree, page, parent, square, away.max(), to_parent, centre, [], [], []
        nearest = ((seeds * seeds).sum(axis=1) - 2 * points[rows] @ seeds.T).argmin(axis=1)
        for i in np.unique(nearest):
            waiting.append((rows[nearest == i], page, float(np.linalg.norm(seeds[i] - centre)), seeds[i]))


def build_trees(vectors: DataFrame, trees: int) -> DataFrame:
    """M-tree pages of ``vectors`` (``vec_id``, ``vector``: integers, all of one length), a written table."""

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        return pd.DataFrame(_pages(key[0], group["vec_id"].to_numpy(), np.stack(group["vector"])),
                            columns=[column.split()[0] for column in PAGES.split(", ")])

    return materialise(vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)))
                       .groupBy("tree").applyInPandas(build, PAGES), "trees")


class _Tree:
    """The pages of one tree, ready for searching."""

    def __init__(self, pages: pd.DataFrame):
        pages = pages.sort_values("page")
        self.square = pages["square"].iloc[0]
        self.centres = np.stack(pages["centre"])
        self.radius, self.to_parent = pages["radius"].to_numpy(), pages["to_parent"].to_numpy()
        self.ids, self.to_centre = pages["ids"].tolist(), pages["to_centre"].tolist()
        self.vectors = [np.asarray(flat).reshape(len(ids), -1) if len(ids) else None
                        for flat, ids in zip(pages["flat"], self.ids)]
        parent = pages["parent"].to_numpy()
        self.children = [np.flatnonzero(parent == page) for page in range(len(parent))]

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` vectors with the highest inner products, the query's own left out."""
        point = np.append(query, 0.0)
        both = float(query @ query) + self.square
        ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        reach = math.inf
        start = float(np.linalg.norm(point - self.centres[0]))
        waiting = [(max(0.0, start - self.radius[0]), 0, start)]
        while waiting and waiting[0][0] <= reach:
            _, page, away = heapq.heappop(waiting)
            if self.vectors[page] is None:
                below = self.children[page]
                below = below[np.abs(away - self.to_parent[below]) - self.radius[below] <= reach]
                distances = np.linalg.norm(self.centres[below] - point, axis=1)
                for child, distance in zip(below.tolist(), distances.tolist()):
                    if distance - self.radius[child] <= reach:
                        heapq.heappush(waiting, (max(0.0, distance - self.radius[child]), child, distance))
                continue
            near = np.abs(away - self.to_centre[page]) <= reach
            near &= self.ids[page] != own
            ids = np.concatenate([ids, self.ids[page][near]])
            scores = np.concatenate([scores, self.vectors[page][near] @ query])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                reach = math.sqrt(max(0.0, both - 2 * float(scores[-1]))) * (1 + SLACK) + SLACK
        return ids, scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, by rank from 1.

    Both tables have ``vec_id`` and ``vector`` (integers); rows with a null or
    empty vector take no part, and only vectors as long as the query are
    compared with it. A query is not compared with rows of its own ``vec_id``.
    Ties go to the smaller ``vec_id``. A query that is repeated is answered once,
    a repeated vector is found as often as it is there, and an empty table on
    either side gives no rows. Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score``; fewer than ``k`` rows where there are no more.
    """
    usable = F.size("vector") > 0
    vectors, queries = vectors.where(usable), queries.where(usable).select("vec_id", "vector").distinct()
    lengths = sorted(row[0] for row in vectors.select(F.size("vector")).distinct().collect())
    found = [_search(vectors.where(F.size("vector") == n), queries.where(F.size("vector") == n), k) for n in lengths]
    result = found[0] if found else _search(vectors, queries, k)
    for more in found[1:]:
        result = result.union(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every tree for each query: blocks of queries are put to each tree."""
    trees = max(1, math.ceil(vectors.count() / TREE_VECTORS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    pages = build_trees(vectors.select("vec_id", "vector"), trees)
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector").withColumns({
        "tree": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))),
        "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")})

    def search(pages: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(pages) and len(asked):
            tree = _Tree(pages)
            for query, vector in zip(asked["query_id"].tolist(), asked["vector"]):
                rows.extend((query, *hit) for hit in zip(*(x.tolist() for x in tree.search(vector, query, k))))
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return (pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("tree", "block")
            .cogroup(asked.groupBy("tree", "block")).applyInPandas(search, "query_id long, vec_id long, score long"))
