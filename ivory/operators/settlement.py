"""A settlement price for every listed contract on every trade date.

A contract's own quotes come first. Where they can't be trusted, its price is read
off the volatility smile of its expiry; where there is no smile either, its
unchecked quotes have to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivory.functions import sqlref as _s
from ivory.functions.parse import is_finite
from ivory.operators.clean import clean_quotes
from ivory.operators.portfolio import price_sql
from ivory.operators.surface import POINTS_SQL, SMILE_FIT_SQL, VALUED, smile_quadratic_fit
from ivory.operators.timeseries import SPOT_SQL, daily_spot
from ivory.operators.valuation import FLOOR_IV, with_measures

EXPIRY = ("underlying", "TRADE_DT", "EXP_DT")
CONTRACT = (*EXPIRY, "TYPE", "STRIKE")


def listed_contracts(quotes: DataFrame) -> DataFrame:
    """Each contract that any quote record of a trade date names, with the mean of its positive mids."""
    typed = clean_quotes(quotes).where(
        F.col("TYPE").isin("C", "P") & (F.col("STRIKE") > 0) & (F.col("EXP_DT") > F.col("TRADE_DT")))
    return typed.groupBy(*CONTRACT).agg(F.first("DTE").alias("DTE"),
                                        F.avg(F.when(F.col("MID") > 0, F.col("MID"))).alias("unchecked"))


def expiry_models(valued: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per expiry with a fitted smile: the smile, the day's spot and the mean rates."""
    rates = valued.groupBy(*EXPIRY).agg(F.avg("RF_RATE").alias("RF_RATE"), F.avg("DIV_RATE").alias("DIV_RATE"))
    smiles = smile_quadratic_fit(valued).select(*EXPIRY, "a", "b", "c")
    spots = daily_spot(quotes).withColumnRenamed("spot", "UNDLY_PRICE")
    return smiles.join(rates, list(EXPIRY)).join(spots, ["underlying", "TRADE_DT"])


def settlement_prices(quotes: DataFrame, valued: DataFrame) -> DataFrame:
    """One row per listed contract and trade date: ``source``, ``price`` and ``iv``.

    ``source`` tells where the price comes from, the first of these that gives one:

    - ``quoted``: the mean mid and volatility of its soundly solved quotes;
    - ``model``: the model price at its expiry's smile and the day's spot;
    - ``unchecked``: the mean of its positive mids, whatever they are worth;
    - ``none``: no price.

    ``valued`` is read several times, so pass a written table where solving the
    quotes again would cost much.
    """
    quoted = valued.where(F.col("IV_STATUS") == "ok").groupBy(*CONTRACT).agg(
        F.avg("MID").alias("quoted"), F.avg("IV").alias("quoted_iv"))
    x = F.log(F.col("STRIKE") / F.col("UNDLY_PRICE"))
    smile = F.greatest(F.col("a") + F.col("b") * x + F.col("c") * x * x, F.lit(FLOOR_IV))
    one = F.lit(1).alias
    modelled = (listed_contracts(quotes).join(quoted, list(CONTRACT), "left")
                .join(expiry_models(valued, quotes), list(EXPIRY), "left")
                .select("*", smile.alias("IV"), one("POS_SIZE"), one("MULTIPLIER"))
                .transform(with_measures, ("FAIRVALUE",)))
    source = (F.when(F.col("quoted").isNotNull(), "quoted").when(is_finite("FAIRVALUE"), "model")
              .when(F.col("unchecked").isNotNull(), "unchecked").otherwise("none"))
    is_model = F.col("source") == "model"
    return modelled.withColumn("source", source).select(
        *CONTRACT, "source",
        F.when(is_model, F.col("FAIRVALUE")).otherwise(F.coalesce("quoted", "unchecked")).alias("price"),
        F.when(is_model, F.col("IV")).otherwise(F.col("quoted_iv")).alias("iv"))


# ---------------------------------------------------------------- reference SQL

SETTLEMENT_PRICES_SQL = f"""{VALUED}, {POINTS_SQL}, {SMILE_FIT_SQL}, {SPOT_SQL},
listed AS (
  SELECT underlying, TRADE_DT, EXP_DT, TYPE, STRIKE, min(DTE) / 365e0 AS T,
         avg(CASE WHEN MID > 0 THEN MID END) AS plain
  FROM tq2 WHERE TYPE IN ('C', 'P') AND STRIKE > 0 AND EXP_DT > TRADE_DT GROUP BY ALL
), sound AS (
  SELECT underlying, TRADE_DT, EXP_DT, TYPE, STRIKE, avg(MID) AS mid, avg(IV) AS iv
  FROM valued WHERE IV_STATUS = 'ok' GROUP BY ALL
), rates AS (
  SELECT underlying, TRADE_DT, EXP_DT, avg(RF_RATE) AS r, avg(DIV_RATE) AS q FROM valued GROUP BY ALL
), cases AS (
  SELECT l.*, s.mid, s.iv, r.r, r.q, p.spot AS S, CASE WHEN l.TYPE = 'C' THEN 1e0 ELSE -1e0 END AS w,
         greatest(f.a + f.b * ln(l.STRIKE / p.spot) + f.c * ln(l.STRIKE / p.spot) * ln(l.STRIKE / p.spot), 1e-4) AS sm
  FROM listed l LEFT JOIN sound s USING (underlying, TRADE_DT, EXP_DT, TYPE, STRIKE)
  LEFT JOIN fitted f USING (underlying, TRADE_DT, EXP_DT)
  LEFT JOIN rates r USING (underlying, TRADE_DT, EXP_DT)
  LEFT JOIN spot p ON f.a IS NOT NULL AND p.underlying = l.underlying AND p.TRADE_DT = l.TRADE_DT
), priced AS (SELECT * FROM {price_sql('cases', 'S', 'sm', 'model')} x)
SELECT underlying, TRADE_DT, EXP_DT, TYPE, STRIKE,
       CASE WHEN mid IS NOT NULL THEN 'quoted' WHEN S IS NOT NULL THEN 'model'
            WHEN plain IS NOT NULL THEN 'unchecked' ELSE 'none' END AS source,
       CASE WHEN mid IS NOT NULL THEN mid WHEN S IS NOT NULL THEN model ELSE plain END AS price,
       CASE WHEN mid IS NOT NULL THEN iv WHEN S IS NOT NULL THEN sm END AS iv
FROM priced"""
