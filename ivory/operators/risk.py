"""Value at risk of option accounts by full revaluation under past market moves.

A position is repriced under each of the latest daily moves of its underlying.
The repriced rows are added up per account and scenario in the task that makes
them, so what is shuffled is one row per account, date, underlying and scenario,
not one per position and scenario.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ivory.operators.portfolio import VALUED_MATCH, match_positions, price_sql
from ivory.operators.timeseries import SPOT_SQL, daily_spot
from ivory.operators.valuation import with_measures

SCENARIOS = 250
#: One scenario in so many is in the tail that the value at risk cuts off.
TAIL = 100
TERMS = ("underlying", "TYPE", "STRIKE", "DTE", "UNDLY_PRICE", "RF_RATE", "DIV_RATE", "IV")
ACCOUNT_DAY = ("account_id", "TRADE_DT")


def past_moves(quotes: DataFrame, scenarios: int = SCENARIOS) -> DataFrame:
    """Per underlying and trade date, its latest ``scenarios`` daily returns up to that date.

    ``moves`` is an array of ``(scenario_dt, ret)``. A return compares a date's
    spot with that of the underlying's previous date, so the first has none.
    """
    history = Window.partitionBy("underlying").orderBy("TRADE_DT")
    returns = daily_spot(quotes).withColumn("ret", F.col("spot") / F.lag("spot").over(history) - 1)
    move = F.when(F.col("ret").isNotNull(), F.struct(F.col("TRADE_DT").alias("scenario_dt"), "ret"))
    latest = history.rowsBetween(-(scenarios - 1), Window.currentRow)
    return returns.select("underlying", "TRADE_DT", F.collect_list(move).over(latest).alias("moves"))


def scenario_results(positions: DataFrame, valued: DataFrame, moves: DataFrame) -> DataFrame:
    """Each account's profit or loss per trade date if the moves of an earlier date came again.

    An underlying without a move on the scenario's date stands still. Contracts
    that an account holds more than once are repriced once.
    """
    held = (match_positions(positions, valued.where(F.col("IV_STATUS") == "ok"))
            .groupBy(*ACCOUNT_DAY, *TERMS).agg(F.sum("qty").alias("qty")))
    one = F.lit(1).alias
    base = held.select("*", one("POS_SIZE"), one("MULTIPLIER")).transform(with_measures, ("FAIRVALUE",))
    moved = (base.withColumnRenamed("FAIRVALUE", "value").join(moves, ["underlying", "TRADE_DT"])
             .select("*", F.inline("moves")).drop("moves")
             .withColumn("UNDLY_PRICE", F.col("UNDLY_PRICE") * (1 + F.col("ret"))))
    repriced = with_measures(moved, ("FAIRVALUE",))
    return repriced.groupBy(*ACCOUNT_DAY, "scenario_dt").agg(
        F.sum((F.col("FAIRVALUE") - F.col("value")) * F.col("qty")).alias("pnl"))


def portfolio_value_at_risk(positions: DataFrame, valued: DataFrame, quotes: DataFrame,
                            scenarios: int = SCENARIOS, tail: int = TAIL) -> DataFrame:
    """One-day value at risk and expected shortfall per account and trade date.

    An account's scenarios are the latest ``scenarios`` dates on which any of its
    underlyings moved. ``var_99`` is the loss in the mildest of the worst
    ``1/tail`` of them (rounded up), ``es_99`` the mean loss over these. Windows
    hold one row per scenario, and only the worst are kept to the end.
    """
    results = scenario_results(positions, valued, past_moves(quotes, scenarios))
    account_day = Window.partitionBy(*ACCOUNT_DAY)
    recent = (results.withColumn("age", F.row_number().over(account_day.orderBy(F.desc("scenario_dt"))))
              .where(F.col("age") <= scenarios))
    worst = (recent.withColumns({"n_scenarios": F.count("*").over(account_day).cast("int"),
                                 "place": F.row_number().over(account_day.orderBy("pnl"))})
             .where(F.col("place") <= F.ceil(F.col("n_scenarios") / tail)))
    return worst.groupBy(*ACCOUNT_DAY, "n_scenarios").agg(
        (-F.max("pnl")).alias("var_99"), (-F.avg("pnl")).alias("es_99"))


# ---------------------------------------------------------------- reference SQL

PORTFOLIO_VALUE_AT_RISK_SQL = VALUED_MATCH + f""", {SPOT_SQL},
moves AS (
  SELECT underlying, TRADE_DT AS sd, spot / lag(spot) OVER (PARTITION BY underlying ORDER BY TRADE_DT) - 1 AS ret
  FROM spot
), dates AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, TRADE_DT ORDER BY sd DESC) AS age
    FROM (SELECT DISTINCT m.account_id, m.TRADE_DT, v.sd FROM matched m
          JOIN moves v ON v.underlying = m.underlying AND v.sd <= m.TRADE_DT AND v.ret IS NOT NULL) a) b
  WHERE age <= 250
), cases AS (
  SELECT m.account_id, m.TRADE_DT, d.sd, m.STRIKE, m.S, m.r, m.q, m.IV, m.qty, m.DTE / 365e0 AS T,
         CASE WHEN m.TYPE = 'C' THEN 1e0 ELSE -1e0 END AS w, m.S * (1 + coalesce(v.ret, 0)) AS S1
  FROM matched m JOIN dates d USING (account_id, TRADE_DT)
  LEFT JOIN moves v ON v.underlying = m.underlying AND v.sd = d.sd
), p0 AS (SELECT * EXCLUDE (d1_, wd1_, wd2_) FROM {price_sql('cases', 'S', 'IV', 'v0')} x
), p1 AS (SELECT * FROM {price_sql('p0', 'S1', 'IV', 'v1')} y
), pnls AS (
  SELECT account_id, TRADE_DT, sd, sum((v1 - v0) * qty) AS pnl FROM p1 GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, TRADE_DT ORDER BY pnl) AS k,
         count(*) OVER (PARTITION BY account_id, TRADE_DT) AS n
  FROM pnls
)
SELECT account_id, TRADE_DT, CAST(n AS INTEGER) AS n_scenarios, -max(pnl) AS var_99, -avg(pnl) AS es_99
FROM ranked WHERE k <= ceil(n / 100e0) GROUP BY ALL"""
