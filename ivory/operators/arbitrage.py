"""Static no-arbitrage checks on quoted prices and implied volatilities.

Quotes are first reduced to one row per contract (partial aggregation before
the shuffle); the checks then compare neighbours with ``lead`` over windows
that hold one chain (strikes of one expiry) or one strike's expiries, groups
bounded by the contract grid rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ivory.functions import sqlref as _s

CHAIN = ("underlying", "TRADE_DT", "EXP_DT", "TYPE")
PRICE_TOL = 1e-9
VARIANCE_TOL = 1e-12


def contract_mids(prepared: DataFrame) -> DataFrame:
    """Mean MID per contract, calls and puts with a known strike only."""
    cp = prepared.where(F.col("TYPE").isin("C", "P") & F.col("STRIKE").isNotNull())
    return cp.groupBy(*CHAIN, "STRIKE").agg(F.avg("MID").alias("mid"))


def vertical_spread_arbitrage(prepared: DataFrame, tol: float = PRICE_TOL) -> DataFrame:
    """Adjacent strikes whose mids break monotonicity in strike."""
    w = Window.partitionBy(*CHAIN).orderBy("STRIKE")
    pairs = (contract_mids(prepared)
             .withColumns({"k_high": F.lead("STRIKE").over(w), "mid_high": F.lead("mid").over(w)})
             .withColumnsRenamed({"STRIKE": "k_low", "mid": "mid_low"})
             .where(F.col("k_high").isNotNull()))
    bad = F.when(F.col("TYPE") == "C", F.col("mid_high") > F.col("mid_low") + tol) \
        .otherwise(F.col("mid_high") < F.col("mid_low") - tol)
    return pairs.where(bad).select(*CHAIN, "k_low", "k_high", "mid_low", "mid_high")


def butterfly_arbitrage(prepared: DataFrame, tol: float = PRICE_TOL) -> DataFrame:
    """Adjacent strike triples whose middle mid lies above the chord of its neighbours."""
    w = Window.partitionBy(*CHAIN).orderBy("STRIKE")
    t = (contract_mids(prepared)
         .withColumns({"k_mid": F.lead("STRIKE", 1).over(w), "m_mid": F.lead("mid", 1).over(w),
                       "k_high": F.lead("STRIKE", 2).over(w), "m_high": F.lead("mid", 2).over(w)})
         .withColumnsRenamed({"STRIKE": "k_low", "mid": "m_low"})
         .where(F.col("k_high").isNotNull()))
    line = ((F.col("k_high") - F.col("k_mid")) * F.col("m_low")
            + (F.col("k_mid") - F.col("k_low")) * F.col("m_high")) / (F.col("k_high") - F.col("k_low"))
    t = t.withColumn("excess", F.col("m_mid") - line)
    return t.where(F.col("excess") > tol).select(*CHAIN, "k_low", "k_mid", "k_high", "excess")


def calendar_arbitrage(valued: DataFrame, tol: float = VARIANCE_TOL) -> DataFrame:
    """Strikes whose total implied variance falls from one expiry to the next."""
    ok = valued.where(F.col("IV_STATUS") == "ok")
    per = ok.groupBy(*CHAIN, "STRIKE").agg(F.avg("IV").alias("_iv"), F.first("DTE").alias("_dte"))
    per = per.withColumn("_w", F.col("_iv") * F.col("_iv") * F.col("_dte") / 365.0)
    w = Window.partitionBy("underlying", "TRADE_DT", "TYPE", "STRIKE").orderBy("EXP_DT")
    pairs = per.select("underlying", "TRADE_DT", "TYPE", "STRIKE",
                       F.col("EXP_DT").alias("exp_near"), F.col("_w").alias("w_near"),
                       F.lead("EXP_DT").over(w).alias("exp_far"), F.lead("_w").over(w).alias("w_far"))
    return (pairs.where(F.col("exp_far").isNotNull() & (F.col("w_far") < F.col("w_near") - tol))
            .select("underlying", "TRADE_DT", "TYPE", "STRIKE", "exp_near", "exp_far", "w_near", "w_far"))


def call_put_pairs(prepared: DataFrame) -> DataFrame:
    """One row per strike quoted as both call and put, with contract means.

    A single conditional aggregation per (underlying, date, expiry, strike)
    replaces a self-join of calls with puts.
    """
    cp = prepared.where(F.col("TYPE").isin("C", "P") & F.col("STRIKE").isNotNull())
    is_c, is_p = F.col("TYPE") == "C", F.col("TYPE") == "P"
    g = cp.groupBy("underlying", "TRADE_DT", "EXP_DT", "STRIKE").agg(
        F.avg(F.when(is_c, F.col("MID"))).alias("call_mid"),
        F.avg(F.when(is_p, F.col("MID"))).alias("put_mid"),
        F.avg(F.when(is_c, F.col("RF_RATE"))).alias("_r"),
        F.avg(F.when(is_c, F.col("DIV_RATE"))).alias("_q"),
        F.avg(F.when(is_c, F.col("UNDLY_PRICE"))).alias("_S"),
        F.first("DTE").alias("_dte"),
        F.count(F.when(is_c, 1)).alias("_nc"), F.count(F.when(is_p, 1)).alias("_np"))
    return g.where((F.col("_nc") > 0) & (F.col("_np") > 0)).withColumn("_T", F.col("_dte") / 365.0)


def put_call_parity_gap(prepared: DataFrame) -> DataFrame:
    """(call − put) − (S·e^(−qT) − K·e^(−rT)) for every call/put strike pair."""
    p = call_put_pairs(prepared)
    gap = (F.col("call_mid") - F.col("put_mid")) - (
        F.col("_S") * F.exp(-F.col("_q") * F.col("_T")) - F.col("STRIKE") * F.exp(-F.col("_r") * F.col("_T")))
    return p.select("underlying", "TRADE_DT", "EXP_DT", "STRIKE", "call_mid", "put_mid", gap.alias("gap"))


def implied_forward(prepared: DataFrame) -> DataFrame:
    """Forward price per expiry from parity at the strike where call and put are closest."""
    p = call_put_pairs(prepared).withColumn("_diff", F.abs(F.col("call_mid") - F.col("put_mid")))
    best = p.groupBy("underlying", "TRADE_DT", "EXP_DT").agg(
        F.min(F.struct("_diff", "STRIKE", "call_mid", "put_mid", "_r", "_q", "_S", "_T")).alias("b"))
    b = best.select("underlying", "TRADE_DT", "EXP_DT", "b.*")
    fwd = F.col("STRIKE") + (F.col("call_mid") - F.col("put_mid")) * F.exp(F.col("_r") * F.col("_T"))
    model = F.col("_S") * F.exp((F.col("_r") - F.col("_q")) * F.col("_T"))
    return b.select("underlying", "TRADE_DT", "EXP_DT", F.col("STRIKE").alias("parity_strike"),
                    fwd.alias("forward"), model.alias("model_forward"))


# ---------------------------------------------------------------- reference SQL

_CONTRACT_MIDS = """contracts AS (
  SELECT underlying, TRADE_DT, EXP_DT, TYPE, STRIKE, avg(MID) AS mid
  FROM prepared WHERE TYPE IN ('C', 'P') AND STRIKE IS NOT NULL GROUP BY ALL
)"""

VERTICAL_SPREAD_ARBITRAGE_SQL = f"""
WITH {_s.prepared_ctes(False)}, {_CONTRACT_MIDS},
pairs AS (
  SELECT underlying, TRADE_DT, EXP_DT, TYPE, STRIKE AS k_low, mid AS mid_low,
         lead(STRIKE) OVER w AS k_high, lead(mid) OVER w AS mid_high
  FROM contracts WINDOW w AS (PARTITION BY underlying, TRADE_DT, EXP_DT, TYPE ORDER BY STRIKE)
)
SELECT * FROM pairs
WHERE k_high IS NOT NULL AND ((TYPE = 'C' AND mid_high > mid_low + 1e-9) OR (TYPE = 'P' AND mid_high < mid_low - 1e-9))"""

BUTTERFLY_ARBITRAGE_SQL = f"""
WITH {_s.prepared_ctes(False)}, {_CONTRACT_MIDS},
t AS (
  SELECT underlying, TRADE_DT, EXP_DT, TYPE, STRIKE AS k_low, mid AS m_low,
         lead(STRIKE, 1) OVER w AS k_mid, lead(mid, 1) OVER w AS m_mid,
         lead(STRIKE, 2) OVER w AS k_high, lead(mid, 2) OVER w AS m_high
  FROM contracts WINDOW w AS (PARTITION BY underlying, TRADE_DT, EXP_DT, TYPE ORDER BY STRIKE)
), e AS (
  SELECT *, m_mid - ((k_high - k_mid) * m_low + (k_mid - k_low) * m_high) / (k_high - k_low) AS excess
  FROM t WHERE k_high IS NOT NULL
)
SELECT underlying, TRADE_DT, EXP_DT, TYPE, k_low, k_mid, k_high, excess FROM e WHERE excess > 1e-9"""

CALENDAR_ARBITRAGE_SQL = f"""
WITH RECURSIVE {_s.valued_ctes(False)},
per AS (
  SELECT underlying, TRADE_DT, EXP_DT, TYPE, STRIKE, avg(IV) * avg(IV) * min(DTE) / 365e0 AS w
  FROM valued WHERE IV_STATUS = 'ok' GROUP BY ALL
), pairs AS (
  SELECT underlying, TRADE_DT, TYPE, STRIKE, EXP_DT AS exp_near, w AS w_near,
         lead(EXP_DT) OVER x AS exp_far, lead(w) OVER x AS w_far
  FROM per WINDOW x AS (PARTITION BY underlying, TRADE_DT, TYPE, STRIKE ORDER BY EXP_DT)
)
SELECT * FROM pairs WHERE exp_far IS NOT NULL AND w_far < w_near - 1e-12"""

_PAIRS = """pairs AS (
  SELECT underlying, TRADE_DT, EXP_DT, STRIKE,
         avg(CASE WHEN TYPE = 'C' THEN MID END) AS call_mid, avg(CASE WHEN TYPE = 'P' THEN MID END) AS put_mid,
         avg(CASE WHEN TYPE = 'C' THEN RF_RATE END) AS r, avg(CASE WHEN TYPE = 'C' THEN DIV_RATE END) AS q,
         avg(CASE WHEN TYPE = 'C' THEN UNDLY_PRICE END) AS S, min(DTE) / 365e0 AS T
  FROM prepared WHERE TYPE IN ('C', 'P') AND STRIKE IS NOT NULL
  GROUP BY ALL
  HAVING count(CASE WHEN TYPE = 'C' THEN 1 END) > 0 AND count(CASE WHEN TYPE = 'P' THEN 1 END) > 0
)"""

PUT_CALL_PARITY_GAP_SQL = f"""
WITH {_s.prepared_ctes(False)}, {_PAIRS}
SELECT underlying, TRADE_DT, EXP_DT, STRIKE, call_mid, put_mid,
       (call_mid - put_mid) - (S * exp(-q * T) - STRIKE * exp(-r * T)) AS gap
FROM pairs"""

IMPLIED_FORWARD_SQL = f"""
WITH {_s.prepared_ctes(False)}, {_PAIRS},
best AS (
  SELECT *, row_number() OVER (PARTITION BY underlying, TRADE_DT, EXP_DT
                               ORDER BY abs(call_mid - put_mid), STRIKE) AS rn_
  FROM pairs
)
SELECT underlying, TRADE_DT, EXP_DT, STRIKE AS parity_strike,
       STRIKE + (call_mid - put_mid) * exp(r * T) AS forward, S * exp((r - q) * T) AS model_forward
FROM best WHERE rn_ = 1"""
