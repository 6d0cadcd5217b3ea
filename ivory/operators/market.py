"""Market data enrichment: the rate and dividend joins and the two rates
used in pricing.

Both lookups are dimension tables, one row per fixing date and one per year,
which Spark broadcasts to the quote scan while they are below its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ivory.functions import sqlref as _s
from ivory.operators.clean import LITERAL, STANDARD, check_convention


def join_rates(quotes: DataFrame, curve: DataFrame, tenors=("r_1m", "r_12m")) -> DataFrame:
    """Attach the curve row(s) dated TRADE_DT; quotes without a fixing drop.

    A doubled curve date gives two rows per quote, as an inner join does.
    The chosen tenors arrive named ``1M`` and ``12M``.
    """
    names = {"r_on": "ON", "r_1w": "1W", "r_1m": "1M", "r_2m": "2M",
             "r_3m": "3M", "r_6m": "6M", "r_12m": "12M"}
    lookup = curve.select(F.col("Date").alias("_rate_date"),
                          *[F.col(t).alias(names[t]) for t in tenors])
    return (quotes.join(lookup, quotes["TRADE_DT"] == lookup["_rate_date"], "inner")
            .drop("_rate_date"))


def join_dividends(quotes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Attach divValue of the quote's trade year; years without a row drop."""
    lookup = dividends.select(F.col("Year").alias("_div_year"), "divValue")
    return (quotes.join(lookup, quotes["dataYear"] == lookup["_div_year"], "inner")
            .drop("_div_year"))


def asof_join_rates(quotes: DataFrame, curve: DataFrame) -> DataFrame:
    """Attach the latest fixing on or before TRADE_DT instead of dropping quotes.

    The as-of date is resolved on the small set of distinct trade dates: the
    distinct dates are unioned with the curve dates and a running ``max``
    over that calendar gives each trade date its fixing date. The result is
    then an equi-join (broadcast when small), so no quote is compared with
    more than its own fixing. Quotes without an earlier fixing keep one row
    with NULL rate columns; a doubled fixing date gives two rows.
    """
    fixings = curve.select(F.col("Date").alias("_d")).where(F.col("_d").isNotNull()).distinct()
    trade_days = quotes.select(F.col("TRADE_DT").alias("_d")).where(F.col("_d").isNotNull()).distinct()
    cal = (trade_days.withColumn("_is_fix", F.lit(False))
           .unionByName(fixings.withColumn("_is_fix", F.lit(True))))
    w = Window.orderBy("_d", F.col("_is_fix").desc()).rowsBetween(Window.unboundedPreceding, 0)
    asof = (cal.withColumn("rate_date", F.max(F.when(F.col("_is_fix"), F.col("_d"))).over(w))
            .where(~F.col("_is_fix"))
            .select(F.col("_d").alias("_trade_dt"), "rate_date"))
    lookup = curve.select(F.col("Date").alias("_rd"), F.col("r_1m").alias("1M"), F.col("r_12m").alias("12M"))
    with_date = quotes.join(asof, quotes["TRADE_DT"] == asof["_trade_dt"], "left").drop("_trade_dt")
    return (with_date.join(lookup, with_date["rate_date"] == lookup["_rd"], "left")
            .drop("_rd"))


def risk_free_rate(quotes: DataFrame, convention: str = STANDARD) -> DataFrame:
    """Add RF_RATE, a fraction, from the ``1M`` and ``12M`` tenors in percent.

    ``standard``: straight line in DTE through 1M at 30 days and 12M at 360
    days, extrapolated beyond both. ``literal``: the legacy formula
    with its arguments swapped, ``(1M + (12M - 30)(DTE - 1M)/330)/100``.
    """
    check_convention(convention)
    m1, m12, dte = F.col("1M"), F.col("12M"), F.col("DTE")
    if convention == STANDARD:
        rate = (m1 + (dte - 30) * (m12 - m1) / 330.0) / 100.0
    else:
        rate = (m1 + (m12 - 30) * (dte - m1) / 330.0) / 100.0
    return quotes.withColumn("RF_RATE", rate.cast("double"))


def dividend_rate(quotes: DataFrame, convention: str = STANDARD) -> DataFrame:
    """Add DIV_RATE, the continuous yield used in pricing.

    ``standard``: the year's yield. ``literal``: the legacy
    ``(1 + divValue/UNDLY_PRICE)^(DTE/365) - 1``, NULL where undefined.
    """
    check_convention(convention)
    if convention == STANDARD:
        return quotes.withColumn("DIV_RATE", F.col("divValue").cast("double"))
    s = F.col("UNDLY_PRICE")
    base = F.lit(1.0) + F.try_divide(F.col("divValue"), s)
    raw = F.pow(base, F.col("DTE") / 365.0) - 1.0
    ok = (s != 0) & ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
    return quotes.withColumn("DIV_RATE", F.when(ok, raw))


__all__ = [
    "join_rates", "join_dividends",
    "asof_join_rates", "risk_free_rate", "dividend_rate", "LITERAL", "STANDARD",
]


# ---------------------------------------------------------------- reference SQL

JOIN_RATES_SQL = f"""
WITH {_s.typed_quotes_cte()}, {_s.curve_cte()}
SELECT q.quote_id, q.received_at, q.TRADE_DT, c.r_1m AS "1M", c.r_12m AS "12M"
FROM tq2 q JOIN curve c ON c.Date = q.TRADE_DT
WHERE q.MID IS NOT NULL AND q.MID <> 0"""

JOIN_DIVIDENDS_SQL = f"""
WITH {_s.typed_quotes_cte()}, {_s.dividends_cte()}
SELECT q.quote_id, q.received_at, q.TRADE_DT, d.divValue
FROM tq2 q JOIN divs d ON d.Year = q.dataYear
WHERE q.MID IS NOT NULL AND q.MID <> 0"""

ASOF_JOIN_RATES_SQL = f"""
WITH {_s.typed_quotes_cte()}, {_s.curve_cte()},
m AS (SELECT * FROM tq2 WHERE MID IS NOT NULL AND MID <> 0),
fix AS (SELECT m.quote_id, m.received_at, m.TRADE_DT,
               (SELECT max(c.Date) FROM curve c WHERE c.Date <= m.TRADE_DT) AS rate_date
        FROM m)
SELECT f.quote_id, f.received_at, f.TRADE_DT, f.rate_date, c.r_1m AS "1M", c.r_12m AS "12M"
FROM fix f LEFT JOIN curve c ON c.Date = f.rate_date"""


def _rf_sql(literal: bool) -> str:
    return f"""
WITH {_s.typed_quotes_cte()}, {_s.curve_cte(literal=literal)}
SELECT q.quote_id, q.received_at, q.DTE, {_s.rf_rate(literal, 'c.r_1m', 'c.r_12m', 'q.DTE')} AS RF_RATE
FROM tq2 q JOIN curve c ON c.Date = q.TRADE_DT"""


def _div_sql(literal: bool) -> str:
    return f"""
WITH {_s.typed_quotes_cte()}, {_s.dividends_cte()},
p AS (SELECT q.quote_id, q.received_at, q.UNDLY_PRICE, q.DTE, d.divValue
      FROM tq2 q JOIN divs d ON d.Year = q.dataYear)
SELECT quote_id, received_at, {_s.div_rate(literal)} AS DIV_RATE FROM p"""


RISK_FREE_RATE_SQL = _rf_sql(False)
RISK_FREE_RATE_LITERAL_SQL = _rf_sql(True)
DIVIDEND_RATE_SQL = _div_sql(False)
DIVIDEND_RATE_LITERAL_SQL = _div_sql(True)
