"""Option-chain depth rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAIN_KEYS = ("underlying", "TRADE_DT", "DTE", "TYPE")
MIN_CHAIN_ROWS = 40


def deep_chains(df: DataFrame, keys=CHAIN_KEYS, min_rows: int = MIN_CHAIN_ROWS) -> DataFrame:
    """Keys of the chains holding at least ``min_rows`` rows with a DTE.

    A grouped count, partially aggregated in every task before the shuffle,
    so even a chain holding a large share of all rows costs one row per task.
    """
    counts = df.groupBy(*keys).agg(F.count("DTE").alias("_chain_n"))
    return counts.where(F.col("_chain_n") >= min_rows).drop("_chain_n")


def chain_depth_filter(df: DataFrame, keys=CHAIN_KEYS, min_rows: int = MIN_CHAIN_ROWS) -> DataFrame:
    """Keep rows whose chain holds at least ``min_rows`` rows with a DTE.

    Rows are counted, not distinct strikes, so copies and doubled rate dates
    count. NULL keys form chains of their own (the join is null-safe); a NULL
    DTE is never counted. The rows are semi-joined with the deep chains'
    keys: adaptive execution broadcasts the keys when they are small, and
    otherwise splits any chain too large for one task (skew join), so no
    chain is ever sorted or held whole in one task.
    """
    deep = deep_chains(df, keys, min_rows).select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(deep[f"_k_{k}"]) for k in keys])
    return df.join(deep, cond, "left_semi")
