"""Volatility research over valued quotes: a 30-day volatility index, the few
movements that explain a surface's changes, and a straddle backtest.

Windows here hold one expiry's strikes, one day's strikes, one contract's dates
or one underlying's dates. None grows with the number of quotes per contract.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXPIRY = ("underlying", "TRADE_DT", "EXP_DT")
DAY = ("underlying", "TRADE_DT")
MONTH = 30
#: Strikes whose distances from the spot differ by no more than this are equally near.
TIE = 1e-9

SURFACE_POINTS = 9
LEAST_CHANGES = 10
FACTORS = 3


def _ok(valued: DataFrame) -> DataFrame:
    return valued.where(F.col("IV_STATUS") == "ok")


def _mean_of(kind: str, value: Column) -> Column:
    return F.avg(F.when(F.col("TYPE") == kind, value))


def total_variances(valued: DataFrame, forwards: DataFrame) -> DataFrame:
    """Total variance to each expiry, from the prices of its out-of-the-money options.

    ``forwards`` has a ``forward`` for each expiry. Puts count below the highest
    strike not above it, calls beyond, and their mean at that strike. An expiry
    needs two such prices.
    """
    per_strike = _ok(valued).groupBy(*EXPIRY, "STRIKE").agg(
        _mean_of("C", F.col("MID")).alias("call"), _mean_of("P", F.col("MID")).alias("put"),
        F.sum("RF_RATE").alias("rates"), F.count("RF_RATE").alias("n"), F.first("DTE").alias("DTE"))
    chain = Window.partitionBy(*EXPIRY)
    strike, middle = F.col("STRIKE"), F.col("middle")
    both = F.coalesce((F.col("call") + F.col("put")) / 2, "call", "put")
    strip = (per_strike.join(forwards.select(*EXPIRY, "forward"), list(EXPIRY))
             .withColumns({"middle": F.max(F.when(strike <= F.col("forward"), strike)).over(chain),
                           "rate": F.sum("rates").over(chain) / F.sum("n").over(chain)})
             .withColumn("price", F.when(strike < middle, F.col("put")).when(strike > middle, F.col("call"))
                         .when(strike == middle, both))
             .where(F.col("price").isNotNull()))
    by_strike = chain.orderBy("STRIKE")
    below, above = F.lag("STRIKE").over(by_strike), F.lead("STRIKE").over(by_strike)
    width = F.coalesce((above - below) / 2, above - strike, strike - below)
    sums = strip.withColumn("width", width).groupBy(*EXPIRY, "DTE", "forward", "middle", "rate").agg(
        F.sum(F.col("price") * F.col("width") / (strike * strike)).alias("sum"), F.count("*").alias("n_strikes"))
    variance = (2 * F.exp(F.col("rate") * F.col("DTE") / 365) * F.col("sum")
                - F.pow(F.col("forward") / middle - 1, F.lit(2)))
    return sums.where("n_strikes > 1").select(*EXPIRY, "DTE", variance.alias("variance"))


def variance_index_30d(valued: DataFrame, forwards: DataFrame) -> DataFrame:
    """A volatility index in percent per underlying and trade date, between the expiries around 30 days."""
    point = F.struct("DTE", "variance")
    around = total_variances(valued, forwards).groupBy(*DAY).agg(
        F.max(F.when(F.col("DTE") <= MONTH, point)).alias("near"),
        F.min(F.when(F.col("DTE") >= MONTH, point)).alias("far")).where("near IS NOT NULL AND far IS NOT NULL")
    near, far = F.col("near.DTE"), F.col("far.DTE")
    weight = F.when(far > near, (MONTH - near) / (far - near)).otherwise(0.0)
    variance = F.col("near.variance") + weight * (F.col("far.variance") - F.col("near.variance"))
    return around.withColumn("variance", variance).select(
        *DAY, near.cast("int").alias("near_dte"), far.cast("int").alias("far_dte"),
        F.when(F.col("variance") >= 0, 100 * F.sqrt(F.col("variance") * 365 / MONTH)).alias("vol_index"))


def _factors(days: pd.DataFrame) -> pd.DataFrame:
    """The leading principal components of one underlying's daily changes."""
    days = days.sort_values("TRADE_DT")
    changes = np.diff(np.stack(days["ivs"]), axis=0)
    columns = ["underlying", "component", "tau", "m", "loading", "explained", "n_changes"]
    if len(changes) < LEAST_CHANGES or not changes.any():
        return pd.DataFrame(columns=columns)
    values, vectors = np.linalg.eigh(np.cov(changes, rowvar=False))
    rows = []
    for component in range(1, FACTORS + 1):
        vector = vectors[:, -component]
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        rows += [(days["underlying"].iloc[0], component, tau, m, loading, values[-component] / values.sum(), len(changes))
                 for tau, m, loading in zip(days["taus"].iloc[0], days["ms"].iloc[0], vector)]
    return pd.DataFrame(rows, columns=columns)


def iv_surface_factors(surface: DataFrame) -> DataFrame:
    """The three movements that explain most of each underlying's daily surface changes.

    ``surface`` has an ``iv`` for each ``tau`` and ``m``. Days that lack any
    point are left out. Each underlying comes as one row a day.
    """
    points = F.sort_array(F.collect_list(F.when(F.col("iv").isNotNull(), F.struct("tau", "m", "iv"))))
    days = surface.groupBy(*DAY).agg(points.alias("points")).where(F.size("points") == SURFACE_POINTS).select(
        *DAY, F.col("points.tau").alias("taus"), F.col("points.m").alias("ms"), F.col("points.iv").alias("ivs"))
    return days.groupBy("underlying").applyInPandas(
        _factors, "underlying string, component int, tau int, m double, loading double, explained double, n_changes int")


def straddle_backtest(valued: DataFrame) -> DataFrame:
    """Sell a delta-hedged one-month straddle on each trade date and close it on the next.

    The straddle is the call and put of the expiry nearest 30 days and the strike
    nearest the spot. Its results are NULL where either can't be closed on the
    underlying's next date. ``cum_pnl`` adds up both results to date.
    """
    unit_delta = F.col("DELTA") / (F.col("POS_SIZE") * F.col("MULTIPLIER"))
    pairs = _ok(valued).groupBy(*EXPIRY, "STRIKE").agg(
        _mean_of("C", F.col("MID")).alias("call"), _mean_of("P", F.col("MID")).alias("put"),
        _mean_of("C", F.col("UNDLY_PRICE")).alias("spot"),
        (_mean_of("C", unit_delta) + _mean_of("P", unit_delta)).alias("delta"), F.first("DTE").alias("DTE"))
    dates = Window.partitionBy("underlying", "EXP_DT", "STRIKE").orderBy("TRADE_DT")
    pairs = pairs.withColumn("later", F.lead(F.struct("TRADE_DT", "call", "put", "spot")).over(dates))

    day = Window.partitionBy(*DAY)
    expiry = F.struct(F.abs(F.col("DTE") - MONTH).alias("off"), "DTE")
    distance = F.abs(F.col("STRIKE") - F.col("spot"))
    is_pair = F.col("call").isNotNull() & F.col("put").isNotNull()
    chosen = pairs.withColumn("in_month", is_pair & (expiry == F.min(F.when(is_pair, expiry)).over(day)))
    nearest = F.min(F.when(F.col("in_month"), distance)).over(day)
    chosen = chosen.withColumn("at_spot", F.col("in_month") & (distance <= nearest + TIE))
    # Dates without a straddle stay until the next date is known.
    daily = chosen.groupBy(*DAY).agg(F.min(F.when(
        F.col("at_spot"), F.struct("STRIKE", "EXP_DT", "call", "put", "spot", "delta", "later"))).alias("s"))

    history = Window.partitionBy("underlying").orderBy("TRADE_DT")
    closes = F.col("s.later.TRADE_DT") == F.col("d1")
    sold, bought = F.col("s.call") + F.col("s.put"), F.col("s.later.call") + F.col("s.later.put")
    results = daily.withColumn("d1", F.lead("TRADE_DT").over(history)).withColumn(
        "option_pnl", F.when(closes, sold - bought)).withColumn(
        "hedge_pnl", F.when(F.col("option_pnl").isNotNull(), F.col("s.delta") * (F.col("s.later.spot") - F.col("s.spot"))))
    total = F.sum(F.coalesce(F.col("option_pnl") + F.col("hedge_pnl"), F.lit(0.0))).over(
        history.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return results.withColumn("cum_pnl", total).where(F.col("s").isNotNull()).select(
        "underlying", F.col("TRADE_DT").alias("d0"), "d1", "s.EXP_DT", "s.STRIKE", "option_pnl", "hedge_pnl", "cum_pnl")
