"""Mix the sources of a corpus to target weights by repeating or dropping documents.

The mix stays as close as it can, in relative entropy, to taking every document
once, subject to each source's target number of words and to a bound on
repeats. The solution of that convex problem is an exponential tilt: a
document of ``x`` words is taken ``repeats / (1 + exp(-tilt * x / mean))``
times, with one ``tilt`` for each source. Newton steps on the dual problem find
the tilts; each step is one aggregation over the corpus. Rates are then rounded
to whole copies.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivory.llm.tables import materialise

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are split by hash into so many cells, each
#: of which gets one number of copies. It bounds the rows that rounding sees
#: for a source by its distinct document sizes times this number.
CELLS = 256
#: Cells of a source that are rounded together, about. Larger sources are dealt
#: into parts, each of which may miss its share of the target by one light document.
PART_CELLS = 2_000
#: Newton steps end when every source's expected words are this near its target.
TOLERANCE = 1e-6
MAX_STEPS = 60


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, repeats: int) -> DataFrame:
    """Target words of each source from ``sizes`` (``source_key``, ``source_size``).

    Sources take ``weights`` in turn, in order of ``source_key``, and share
    ``total_share`` of all words. No target exceeds ``repeats`` times its
    source's size: sources are filled in the order in which a rising common
    level reaches that cap, and what they cannot take goes to the rest.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("fills_at", "source_key")
    filled_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * float(repeats))
            .withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("words", F.sum("source_size").over(everything) * total_share)
            .withColumn("level", (F.col("words") - filled_before) / weight_left)
            .withColumn("level", F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level")))
                        .over(everything)["level"])
            .select("source_key", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _rate(tilt: Column, size: Column, mean: Column, repeats: int) -> Column:
    return F.lit(float(repeats)) / (1 + F.exp(-tilt * size / mean))


def balance(cells: DataFrame, targets: DataFrame, repeats: int) -> DataFrame:
    """The tilt of each source that makes its expected words meet its target.

    Newton's method starts from no tilt. The expected words are concave in the
    tilt above 0 and convex below, so the steps approach the solution from one
    side and need no safeguard. A source whose target is 0 or its cap has an
    infinite tilt.
    """
    limit = F.when(F.col("target") >= F.col("source_size") * repeats, float("inf")).when(
        F.col("target") <= 0, float("-inf"))
    state = materialise(
        targets.join(cells.groupBy("source_key").agg(
            (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"), F.count("*").alias("cells")), "source_key")
        .where("source_size > 0").withColumn("tilt", F.coalesce(limit, F.lit(0.0))), "tilts")
    keys = ["source_key", "source_size", "target", "mean", "cells", "tilt"]
    rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), repeats)
    words = F.col("n") * F.col("size")
    for _ in range(MAX_STEPS):
        step = cells.where("size > 0").join(state, "source_key").groupBy(*keys).agg(
            F.sum(words * rate).alias("expected"),
            F.sum(words * F.col("size") / F.col("mean") * rate * (1 - rate / repeats)).alias("slope"))
        gap = F.col("target") - F.col("expected")
        fixed = F.abs("tilt") == float("inf")
        state = materialise(step.select(
            *keys[:-1], F.when(fixed | (F.abs(gap) <= TOLERANCE * F.col("target")), F.col("tilt"))
            .otherwise(F.col("tilt") + gap / F.col("slope")).alias("tilt"),
            (~fixed & (F.abs(gap) > TOLERANCE * F.col("target"))).alias("moved")), "tilts")
        if not state.where("moved").take(1):
            break
        state = state.drop("moved")
    else:
        warnings.warn(f"sources are not yet at their targets after {MAX_STEPS} steps")
    return state.select(*keys)


def round_to_copies(cells: DataFrame, tilts: DataFrame, repeats: int) -> DataFrame:
    """Whole copies for each cell, so that every source's words come to its target.

    Cells are taken from the heaviest to the lightest. Each gets its rate
    rounded up or down, whichever leaves the smaller running difference to the
    expected words, so what remains in the end is about one light document.
    """

    def rounded(cells: pd.DataFrame) -> pd.DataFrame:
        words = cells["n"] * cells["size"]
        cells = cells.assign(words=words).sort_values(["words", "size", "cell"], ascending=[False, True, True])
        rate, words = cells["rate"].to_numpy(), cells["words"].to_numpy()
        owed = 0.0
        copies = np.floor(rate)
        spare = (rate - copies) * words
        for i, (up, weight) in enumerate(zip((np.ceil(rate) > copies).tolist(), words.tolist())):
            owed += spare[i]
            if up and abs(owed - weight) < abs(owed):
                copies[i] += 1
                owed -= weight
        return cells[["source_key", "size", "cell"]].assign(copies=copies.astype(int))

    rated = cells.where("size > 0").join(tilts, "source_key").withColumn(
        "rate", _rate(F.col("tilt"), F.col("size"), F.col("mean"), repeats))
    part = F.pmod(F.xxhash64("size", "cell"), F.ceil(F.col("cells") / PART_CELLS))
    return (rated.select("source_key", "size", "cell", "n", "rate", part.alias("part")).groupBy("source_key", "part")
            .applyInPandas(rounded, "source_key string, size long, cell int, copies int"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                repeats: int = 2) -> DataFrame:
    """Decide how often the mix takes each document of ``docs``.

    Needs ``doc_id``, ``text`` and ``source``; only these and the columns named
    here count, others pass through. Adds ``size`` (words), ``source_size`` and
    ``target`` (words of its source, and how many of them the mix wants) and
    ``copies`` (0 to ``repeats``). Existing columns of these names are replaced.
    A null source is a source of its own, after all others. Documents without
    words get one copy: they add nothing to any target. Copies depend only on
    source, size and ``doc_id``, so repeated rows fare alike and reruns agree.
    """
    aside = {name: f"own {name}" for name in docs.columns if name.lower() in ("source_key", "cell")}
    keyed = docs.drop("size", "source_size", "target", "copies").withColumnsRenamed(aside).withColumns({
        "size": word_count(F.col("text")),
        "source_key": F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")),
        "cell": F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int"),
    })
    cells = materialise(keyed.groupBy("source_key", "size", "cell").agg(F.count("*").alias("n")), "cells")
    sizes = cells.groupBy("source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = materialise(source_targets(sizes, weights, total_share, repeats), "targets")
    copies = materialise(round_to_copies(cells, balance(cells, targets, repeats), repeats), "copies")
    return (keyed.join(targets, "source_key").join(copies, ["source_key", "size", "cell"], "left")
            .withColumn("copies", F.coalesce("copies", F.lit(1))).drop("source_key", "cell")
            .withColumnsRenamed({own: name for name, own in aside.items()}))
