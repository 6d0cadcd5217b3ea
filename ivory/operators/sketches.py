"""Approximate per-underlying statistics with mergeable sketches.

Both aggregates are partial: each task builds a small sketch (a quantile
summary, a HyperLogLog++ register set) and only sketches are shuffled, so
an underlying holding a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation.
DISTINCT_RSD = 0.01


def approx_iv_quantiles(valued: DataFrame, probs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate IV quantiles of ok quotes per underlying (rank error n/accuracy)."""
    ok = valued.where(F.col("IV_STATUS") == "ok")
    agg = ok.groupBy("underlying").agg(
        F.percentile_approx("IV", list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("iv_q"))
    return agg.select("underlying", F.explode(pairs).alias("_z")).select("underlying", "_z.p", "_z.iv_q")


def approx_distinct_contracts(prepared: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct (expiry, type, strike) contracts per underlying."""
    contract = F.struct("EXP_DT", "TYPE", "STRIKE")
    return prepared.groupBy("underlying").agg(
        F.approx_count_distinct(contract, rsd).cast("bigint").alias("n_contracts"))
