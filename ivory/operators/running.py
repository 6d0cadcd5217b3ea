"""Running aggregates over ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(rows: DataFrame, keys: list[str], block: Column, order: list[str], how: str, values: dict[str, str]) -> DataFrame:
    """Add to each row the aggregate of a column over its group up to and including the row.

    ``how`` is ``sum`` or ``max``; ``values`` names each new column and what it
    aggregates. ``block`` must never fall as ``order`` rises within a group: each
    block is aggregated on its own, and then takes over the result of those before
    it. So a task holds one block, not a whole group, and only blocks are ranked
    group by group. Rows equal in ``order`` share their result,
    and keys and blocks must not be NULL.
    """
    aggregate, joined = {"sum": (F.sum, lambda a, b: a + b), "max": (F.max, F.greatest)}[how]
    rows = rows.withColumn("_block", block)
    whole = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "_block").agg(*[aggregate(c).alias(f"_{name}") for name, c in values.items()])
    blocks = blocks.select(*keys, "_block", *[aggregate(f"_{name}").over(whole).alias(f"_{name}") for name in values])
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    inner = rows.withColumns({f"_in_{name}": aggregate(c).over(within) for name, c in values.items()})
    carried = inner.join(blocks, [*keys, "_block"])
    return carried.select(*[c for c in rows.columns if c != "_block"], *[
        F.coalesce(joined(F.col(f"_{name}"), F.col(f"_in_{name}")), f"_in_{name}", f"_{name}").alias(name) for name in values])
