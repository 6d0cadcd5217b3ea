"""Curves that make noisy inputs consistent: arbitrage-free option prices with the
probabilities they imply, and a smooth rate for every maturity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ivory.functions import sqlref as _s
from ivory.functions.projection import closest_chain_prices
from ivory.operators.market import risk_free_rate

CHAIN = ("underlying", "TRADE_DT", "EXP_DT", "TYPE")


def arbitrage_free_prices(valued: DataFrame) -> DataFrame:
    """Each chain's mids, corrected as little as possible to leave no free money.

    One row per contract of soundly solved quotes, with its mean ``mid``, the
    corrected ``price`` and the chain's ``discount`` factor. Within a chain no
    price is negative, prices move the right way with the strike and by no more
    than the discounted difference, and none lies above the line between its
    neighbours. Among all such prices these have the least sum of squared
    corrections. A chain reaches its task as one row, and many are solved at once.
    """
    strikes = valued.where(F.col("IV_STATUS") == "ok").groupBy(*CHAIN, "STRIKE").agg(
        F.avg("MID").alias("mid"), F.sum("RF_RATE").alias("rates"), F.count("RF_RATE").alias("n"),
        F.first("DTE").alias("DTE"))
    chains = strikes.groupBy(*CHAIN).agg(
        F.sort_array(F.collect_list(F.struct("STRIKE", "mid"))).alias("quoted"), F.sum("rates").alias("rates"),
        F.sum("n").alias("n"), F.first("DTE").alias("DTE"))

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            discount = np.exp(-batch["rates"] / batch["n"] * batch["DTE"] / 365)
            prices = closest_chain_prices(list(batch["STRIKE"]), list(batch["mid"]), list(discount), list(batch["TYPE"] == "C"))
            yield batch[[*CHAIN, "STRIKE", "mid"]].assign(price=prices, discount=discount)

    solved = chains.select(*CHAIN, "quoted.STRIKE", "quoted.mid", "rates", "n", "DTE").mapInPandas(
        correct, "underlying string, TRADE_DT date, EXP_DT date, TYPE string, STRIKE array<double>, mid array<double>, "
                 "price array<double>, discount double")
    return solved.select(*CHAIN, F.inline(F.arrays_zip("STRIKE", "mid", "price")), "discount")


def implied_probabilities(prices: DataFrame) -> DataFrame:
    """How likely the underlying ends above the levels between two neighbouring strikes.

    ``prices`` are arbitrage-free, with ``discount``. The probability is the
    risk-neutral one, averaged over the levels from ``k_low`` to ``k_high``. It is
    the slope of the prices without the discount, so calls and puts each give one.
    """
    by_strike = Window.partitionBy(*CHAIN).orderBy("STRIKE")
    pairs = prices.withColumns({"k_high": F.lead("STRIKE").over(by_strike), "next": F.lead("price").over(by_strike)})
    slope = (F.col("next") - F.col("price")) / (F.col("k_high") - F.col("STRIKE")) / F.col("discount")
    return pairs.where("k_high IS NOT NULL").select(
        *CHAIN, F.col("STRIKE").alias("k_low"), "k_high",
        F.when(F.col("TYPE") == "C", -slope).otherwise(1 - slope).alias("prob_above"))


# ---------------------------------------------------------------- rates

#: Days to maturity of the published tenors.
TENOR_DAYS = {"r_on": 1, "r_1w": 7, "r_1m": 30, "r_2m": 60, "r_3m": 90, "r_6m": 180, "r_12m": 360}


def curve_segments(curve: DataFrame) -> DataFrame:
    """Per ``Date``, the cubic between each tenor and the next, and straight lines beyond both ends.

    Slopes at inner tenors are weighted harmonic means of those on either side,
    or 0 at a peak or trough, so the curve never overshoots its tenors. A tenor
    without a value is left out. ``since`` and ``until`` bound a segment's days.
    """
    means = curve.groupBy("Date").agg(*[F.avg(t).alias(t) for t in TENOR_DAYS])
    node = F.array(*[F.struct(F.lit(float(days)).alias("x"), F.col(t).alias("y")) for t, days in TENOR_DAYS.items()])
    nodes = means.select("Date", F.inline(F.filter(node, lambda n: n["y"].isNotNull())))
    day = Window.partitionBy("Date").orderBy("x")
    nodes = nodes.withColumns({"x1": F.lead("x").over(day), "y1": F.lead("y").over(day)})
    nodes = nodes.withColumns({"h2": F.col("x1") - F.col("x"), "s2": (F.col("y1") - F.col("y")) / (F.col("x1") - F.col("x"))})
    nodes = nodes.withColumns({"h1": F.lag("h2").over(day), "s1": F.lag("s2").over(day)})
    inner = F.expr("3 * (h1 + h2) / ((h1 + 2 * h2) / s1 + (2 * h1 + h2) / s2)")
    slope = (F.when(F.col("s1").isNull(), F.col("s2")).when(F.col("s2").isNull(), F.col("s1"))
             .when(F.col("s1") * F.col("s2") > 0, inner).otherwise(0.0))
    nodes = nodes.withColumn("m", slope).withColumn("m1", F.lead("m").over(day))
    inside = F.struct("x", "y", "m", "x1", "y1", "m1", F.col("x").alias("since"), F.col("x1").alias("until"))
    line = ("x", "y", "m", F.lit(None).cast("double").alias("x1"), F.lit(None).cast("double").alias("y1"),
            F.lit(None).cast("double").alias("m1"))
    before = F.struct(*line, F.lit(float("-inf")).alias("since"), F.col("x").alias("until"))
    beyond = F.struct(*line, F.col("x").alias("since"), F.lit(float("inf")).alias("until"))
    parts = F.array(F.when(F.col("s1").isNull(), before), F.when(F.col("x1").isNotNull(), inside).otherwise(beyond))
    return nodes.where("m IS NOT NULL").select("Date", F.inline(F.filter(parts, lambda p: p.isNotNull())))


def full_curve_rates(prepared: DataFrame, curve: DataFrame) -> DataFrame:
    """A rate for each quoted trade date and maturity, from all seven tenors and from two of them.

    ``curve_rate`` lies on the smooth curve of ``curve_segments``,
    ``two_tenor_rate`` on the line that pricing uses. Either is NULL where the
    date lacks the two tenors it takes.
    """
    wanted = prepared.where(F.col("DTE") > 0).select("TRADE_DT", "DTE").distinct()
    days = F.col("DTE").cast("double")
    at = (days - F.col("x")) / (F.col("x1") - F.col("x"))
    cubic = wanted.join(curve_segments(curve).withColumnRenamed("Date", "TRADE_DT"), "TRADE_DT").where(
        (days >= F.col("since")) & (days < F.col("until"))).withColumns({"t": at, "h": F.col("x1") - F.col("x")})
    value = F.when(F.col("x1").isNull(), F.col("y") + F.col("m") * (days - F.col("x"))).otherwise(F.expr(
        "(1 + 2 * t) * (1 - t) * (1 - t) * y + t * (1 - t) * (1 - t) * h * m + t * t * (3 - 2 * t) * y1 - t * t * (1 - t) * h * m1"))
    smooth = cubic.select("TRADE_DT", "DTE", (value / 100).alias("curve_rate"))
    tenors = curve.groupBy(F.col("Date").alias("TRADE_DT")).agg(F.avg("r_1m").alias("1M"), F.avg("r_12m").alias("12M"))
    plain = wanted.join(tenors, "TRADE_DT", "left").transform(risk_free_rate)
    return plain.join(smooth, ["TRADE_DT", "DTE"], "left").select(
        "TRADE_DT", "DTE", "curve_rate", F.col("RF_RATE").alias("two_tenor_rate"))


# ---------------------------------------------------------------- reference SQL

FULL_CURVE_RATES_SQL = f"""WITH {_s.prepared_ctes(False)},
wanted AS (SELECT DISTINCT TRADE_DT, DTE FROM prepared WHERE DTE > 0),
means AS (SELECT Date, {', '.join(f'avg({t}) AS {t}' for t in TENOR_DAYS)} FROM curve GROUP BY Date),
node AS (
  SELECT *, row_number() OVER (PARTITION BY Date ORDER BY x) AS i, count(*) OVER (PARTITION BY Date) AS n
  FROM ({' UNION ALL '.join(f'SELECT Date, {d}e0 AS x, {t} AS y FROM means' for t, d in TENOR_DAYS.items())}) u
  WHERE y IS NOT NULL
), sides AS (
  SELECT c.*, c.x - p.x AS h1, (c.y - p.y) / (c.x - p.x) AS s1, f.x - c.x AS h2, (f.y - c.y) / (f.x - c.x) AS s2
  FROM node c LEFT JOIN node p ON p.Date = c.Date AND p.i = c.i - 1 LEFT JOIN node f ON f.Date = c.Date AND f.i = c.i + 1
), sloped AS (
  SELECT *, CASE WHEN i = 1 THEN s2 WHEN i = n THEN s1 WHEN s1 * s2 > 0
                 THEN 3 * (h1 + h2) / ((h1 + 2 * h2) / s1 + (2 * h1 + h2) / s2) ELSE 0 END AS m
  FROM sides WHERE n > 1
), placed AS (
  SELECT w.*, coalesce((SELECT max(i) FROM sloped s WHERE s.Date = w.TRADE_DT AND s.x <= w.DTE), 0) AS at FROM wanted w
), found AS (
  SELECT w.TRADE_DT, w.DTE,
         CASE WHEN b.i IS NULL THEN a.y + a.m * (w.DTE - a.x)
              WHEN a.i IS NULL THEN b.y + b.m * (w.DTE - b.x)
              ELSE a.y + (w.DTE - a.x) * a.m
                   + pow(w.DTE - a.x, 2) * (3 * (b.y - a.y) / a.h2 - 2 * a.m - b.m) / a.h2
                   + pow(w.DTE - a.x, 3) * (a.m + b.m - 2 * (b.y - a.y) / a.h2) / (a.h2 * a.h2) END / 100 AS curve_rate
  FROM placed w LEFT JOIN sloped a ON a.Date = w.TRADE_DT AND a.i = w.at
  LEFT JOIN sloped b ON b.Date = w.TRADE_DT AND b.i = w.at + 1
)
SELECT f.TRADE_DT, f.DTE, f.curve_rate, {_s.rf_rate(False, 'm.r_1m', 'm.r_12m', 'f.DTE')} AS two_tenor_rate
FROM found f LEFT JOIN means m ON m.Date = f.TRADE_DT"""
