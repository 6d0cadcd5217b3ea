"""Data-quality reports: validation, quarantine, loss audit, lateness, gaps
and stale prices.

All are grouped aggregations with map-side partial aggregation, or windows
over keys whose groups are bounded by the calendar (one row per date per
contract or underlying), so a hot file, underlying or contract never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ivory.functions import sqlref as _s
from ivory.functions.parse import is_finite, parse_day_month_year, parse_decimal, parse_yyyymmdd, utc_date
from ivory.operators.chains import CHAIN_KEYS, MIN_CHAIN_ROWS
from ivory.operators.clean import (
    QUOTE_COLUMNS,
    STANDARD,
    clean_quotes,
    clean_rate_curve,
    normalize_dividends,
)
from ivory.operators.records import latest_quote_revision
from ivory.sources.workspace import materialise

# Validation rules in the order they are checked; a record's reason is the
# first rule it breaks.
RULES = ("trade_dt", "exp_dt", "opt_type", "undly_price", "strike", "mid", "dte")
VALID = "valid"


def validation_reason(quotes: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed rule, or NULL for a valid record."""
    td, ed = parse_yyyymmdd("trade_dt"), parse_yyyymmdd("exp_dt")
    spot, strike, mid = parse_decimal("undly_price"), parse_decimal("strike"), parse_decimal("mid")
    checks = [
        ("trade_dt", td.isNull()),
        ("exp_dt", ed.isNull()),
        ("opt_type", ~F.coalesce(F.col("opt_type").isin("C", "P"), F.lit(False))),
        ("undly_price", ~F.coalesce(is_finite(spot) & (spot > 0), F.lit(False))),
        ("strike", ~F.coalesce(is_finite(strike) & (strike > 0), F.lit(False))),
        ("mid", ~F.coalesce(is_finite(mid), F.lit(False))),
        ("dte", ~F.coalesce(ed > td, F.lit(False))),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return quotes.withColumn("reason", reason)


def quarantine_bad_quotes(quotes: DataFrame):
    """Split raw records into (quarantined, valid).

    ``quarantined`` holds quote_id, received_at, src_file and reason for every
    failing record, copies included; ``valid`` holds the passing records
    unchanged. ``write_quarantine`` stores both.
    """
    flagged = validation_reason(quotes)
    bad = flagged.where(F.col("reason").isNotNull()).select("quote_id", "received_at", "src_file", "reason")
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def write_quarantine(quotes: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write all records with their ``reason``, partitioned by ``valid``, and read the table back.

    The reasons are found once and stored; then each partition is a write of
    its own. A single write would sort whole file splits by ``valid`` first.
    """
    flagged = materialise(validation_reason(quotes), "validated")
    for valid, part in (("true", F.col("reason").isNull()), ("false", F.col("reason").isNotNull())):
        flagged.where(part).write.mode(mode).parquet(f"{path}/valid={valid}")
    return quotes.sparkSession.read.schema(flagged.withColumn("valid", F.lit(True)).schema).parquet(path)


def quote_file_quality(quotes: DataFrame) -> DataFrame:
    """Records per delivered file and reason (``valid`` for passing records)."""
    flagged = validation_reason(quotes).withColumn("reason", F.coalesce("reason", F.lit(VALID)))
    return flagged.groupBy("src_file", "reason").agg(F.count(F.lit(1)).alias("n_records"))


STAGES = ("read", "mid", "rates", "dividends", "chains")


def drop_reason_audit(quotes: DataFrame, rates: DataFrame, dividends: DataFrame,
                      min_chain: int = MIN_CHAIN_ROWS, convention: str = STANDARD) -> DataFrame:
    """Rows left per underlying after each preparation stage.

    One scan of the quotes: the rate join is inner (it defines the rates
    stage), the dividend join is a left join flagged per row, and the chain
    rule counts only rows that passed the dividend join. The later stages
    are conditional counts per chain, then per underlying, all partially
    aggregated before their shuffles.
    """
    typed = clean_quotes(quotes)
    read = typed.groupBy("underlying").agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(F.col("MID").isNotNull() & (F.col("MID") != 0), 1)).alias("mid"))
    curve = clean_rate_curve(rates, convention).select(F.col("Date").alias("_rd"))
    divs = normalize_dividends(dividends).select(F.col("Year").alias("_dy"), F.lit(True).alias("_has_div"))
    passed = typed.where(F.col("MID").isNotNull() & (F.col("MID") != 0))
    j = passed.join(curve, passed["TRADE_DT"] == F.col("_rd"), "inner")
    j = j.join(divs, j["dataYear"] == F.col("_dy"), "left")
    has_div = F.coalesce(F.col("_has_div"), F.lit(False))
    j = j.withColumn("_has_div", has_div)
    # Rows per chain among rows that passed the dividend join, aggregated
    # per chain (partial aggregation), then summed per underlying.
    per_chain = j.groupBy(*CHAIN_KEYS).agg(
        F.count(F.lit(1)).alias("_rates"),
        F.count(F.when(F.col("_has_div"), 1)).alias("_divs"),
        F.count(F.when(F.col("_has_div"), F.col("DTE"))).alias("_chain_n"))
    later = per_chain.groupBy("underlying").agg(
        F.sum("_rates").alias("rates"), F.sum("_divs").alias("dividends"),
        F.sum(F.when(F.col("_chain_n") >= min_chain, F.col("_divs")).otherwise(0)).alias("chains"))
    counts = read.join(later, "underlying", "left")
    stacked = counts.select("underlying", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(s).alias("stage"),
                 F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows"))
        for i, s in enumerate(STAGES)])).alias("_s"))
    return stacked.select("underlying", "_s.stage", "_s.rows")


def late_quote_report(quotes: DataFrame) -> DataFrame:
    """Per underlying and trade date: records, late records and the longest delay."""
    q = quotes.select("underlying", parse_yyyymmdd("trade_dt").alias("TRADE_DT"),
                      utc_date("received_at").alias("_recv"))
    q = q.where(F.col("TRADE_DT").isNotNull()).withColumn("_delay", F.datediff("_recv", "TRADE_DT"))
    return q.groupBy("underlying", "TRADE_DT").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("_delay") >= 1, 1)).alias("n_late"),
        F.max("_delay").cast("int").alias("max_delay_days"))


def rate_curve_gaps(rates: DataFrame) -> DataFrame:
    """Weekdays between the first and last fixing that have no fixing row.

    The calendar is generated from the curve's own date range, so its size
    is the number of days covered, independent of any quote volume.
    """
    fixings = (rates.select(parse_day_month_year("rate_date").alias("_d"))
               .where(F.col("_d").isNotNull()).distinct())
    span = fixings.agg(F.min("_d").alias("_lo"), F.max("_d").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_d"))
    weekdays = days.where(F.weekday("_d") < 5)
    gaps = weekdays.join(fixings, "_d", "left_anti")
    cal = (gaps.withColumn("_is_fix", F.lit(False))
           .unionByName(fixings.withColumn("_is_fix", F.lit(True))))
    before = Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("_d").rowsBetween(1, Window.unboundedFollowing)
    fix_d = F.when(F.col("_is_fix"), F.col("_d"))
    out = cal.withColumns({"prev_date": F.max(fix_d).over(before),
                           "next_date": F.min(fix_d).over(after)})
    return out.where(~F.col("_is_fix")).select(F.col("_d").alias("gap_date"), "prev_date", "next_date")


def bid_ask_quality(quotes: DataFrame) -> DataFrame:
    """Per underlying and trade date: crossed, locked and out-of-range quotes.

    A record is priced when bid, ask and mid all read as numbers. Among
    priced records: crossed means bid > ask, locked bid = ask, mid outside
    means mid < bid or mid > ask. ``mean_rel_spread`` averages (ask − bid)/mid
    over priced records with a positive mid. Records without a readable trade
    date are left out. One partial aggregation.
    """
    q = quotes.select("underlying", parse_yyyymmdd("trade_dt").alias("TRADE_DT"),
                      parse_decimal("bid").alias("_b"), parse_decimal("ask").alias("_a"),
                      parse_decimal("mid").alias("_m")).where(F.col("TRADE_DT").isNotNull())
    b, a, m = F.col("_b"), F.col("_a"), F.col("_m")
    priced = b.isNotNull() & a.isNotNull() & m.isNotNull()
    return q.groupBy("underlying", "TRADE_DT").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(priced, 1)).alias("n_priced"),
        F.count(F.when(priced & (b > a), 1)).alias("n_crossed"),
        F.count(F.when(priced & (b == a), 1)).alias("n_locked"),
        F.count(F.when(priced & ((m < b) | (m > a)), 1)).alias("n_mid_outside"),
        F.avg(F.when(priced & (m > 0), (a - b) / m)).alias("mean_rel_spread"))


CONTRACT = ("underlying", "EXP_DT", "opt_type", "STRIKE")


def stale_mid_detection(quotes: DataFrame, min_dates: int = 3) -> DataFrame:
    """Runs of at least ``min_dates`` consecutive quoted dates with an unchanged mid.

    Per contract and date the latest revisions' mean mid is taken; a run is a
    maximal stretch of the contract's quoted dates with equal mids, found
    with a lag and a running sum (gaps and islands). Each contract's window
    holds one row per quoted date.
    """
    latest = latest_quote_revision(quotes.select("quote_id", "received_at", "underlying", *QUOTE_COLUMNS))
    typed = clean_quotes(latest)
    ok = typed.where(F.col("TRADE_DT").isNotNull() & F.col("EXP_DT").isNotNull()
                     & F.col("STRIKE").isNotNull() & F.col("MID").isNotNull() & (F.col("MID") != 0))
    daily = ok.groupBy(*CONTRACT, "TRADE_DT").agg(F.avg("MID").alias("mid"))
    w = Window.partitionBy(*CONTRACT).orderBy("TRADE_DT")
    runs = (daily.withColumn("_new", F.when(F.lag("mid").over(w) == F.col("mid"), 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    grouped = runs.groupBy(*CONTRACT, "_run").agg(
        F.min("TRADE_DT").alias("first_dt"), F.max("TRADE_DT").alias("last_dt"),
        F.first("mid").alias("mid"), F.count(F.lit(1)).cast("int").alias("n_dates"))
    return grouped.where(F.col("n_dates") >= min_dates).drop("_run")


__all__ = ["bid_ask_quality", "validation_reason", "quarantine_bad_quotes", "write_quarantine", "quote_file_quality",
           "drop_reason_audit", "late_quote_report", "rate_curve_gaps", "stale_mid_detection"]


# ---------------------------------------------------------------- reference SQL

def _reason_sql() -> str:
    td, ed = _s.ymd("trade_dt"), _s.ymd("exp_dt")
    sp, kk, md = _s.dec("undly_price"), _s.dec("strike"), _s.dec("mid")
    return f"""CASE
      WHEN {td} IS NULL THEN 'trade_dt'
      WHEN {ed} IS NULL THEN 'exp_dt'
      WHEN opt_type IS NULL OR opt_type NOT IN ('C', 'P') THEN 'opt_type'
      WHEN NOT coalesce({sp} > 0, false) THEN 'undly_price'
      WHEN NOT coalesce({kk} > 0, false) THEN 'strike'
      WHEN {md} IS NULL THEN 'mid'
      WHEN NOT coalesce({ed} > {td}, false) THEN 'dte'
    END"""


QUARANTINE_BAD_QUOTES_SQL = f"""
SELECT quote_id, received_at, src_file, reason FROM (
  SELECT *, {_reason_sql()} AS reason FROM option_quotes) t
WHERE reason IS NOT NULL"""

QUOTE_FILE_QUALITY_SQL = f"""
SELECT src_file, coalesce(reason, 'valid') AS reason, count(*) AS n_records FROM (
  SELECT src_file, {_reason_sql()} AS reason FROM option_quotes) t
GROUP BY 1, 2"""

DROP_REASON_AUDIT_SQL = f"""
WITH {_s.joined_ctes(False).replace('  JOIN divs d ON d.Year = q.dataYear', '  LEFT JOIN divs d ON d.Year = q.dataYear')},
chained AS (
  SELECT *, count(CASE WHEN has_div THEN DTE END) OVER (PARTITION BY underlying, TRADE_DT, DTE, TYPE) AS chain_n
  FROM (SELECT *, dyear IS NOT NULL AS has_div FROM joined) j
), und AS (SELECT DISTINCT underlying FROM option_quotes),
stages AS (
  SELECT underlying, 'read' AS stage, count(*) AS n FROM tq2 GROUP BY 1
  UNION ALL SELECT underlying, 'mid', count(*) FROM tq2 WHERE MID IS NOT NULL AND MID <> 0 GROUP BY 1
  UNION ALL SELECT underlying, 'rates', count(*) FROM chained GROUP BY 1
  UNION ALL SELECT underlying, 'dividends', count(*) FROM chained WHERE has_div GROUP BY 1
  UNION ALL SELECT underlying, 'chains', count(*) FROM chained WHERE has_div AND chain_n >= 40 GROUP BY 1
), grid AS (
  SELECT u.underlying, s.stage FROM und u,
    (VALUES ('read'), ('mid'), ('rates'), ('dividends'), ('chains')) s(stage)
)
SELECT g.underlying, g.stage, CAST(coalesce(st.n, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN stages st ON st.underlying IS NOT DISTINCT FROM g.underlying AND st.stage = g.stage"""

LATE_QUOTE_REPORT_SQL = f"""
SELECT underlying, TRADE_DT, count(*) AS n_records, count(CASE WHEN delay >= 1 THEN 1 END) AS n_late,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT underlying, {_s.ymd('trade_dt')} AS TRADE_DT,
             date_diff('day', {_s.ymd('trade_dt')}, {_s.utc_date('received_at')}) AS delay
      FROM option_quotes) t
WHERE TRADE_DT IS NOT NULL
GROUP BY 1, 2"""

RATE_CURVE_GAPS_SQL = f"""
WITH fix AS (SELECT DISTINCT {_s.dmy('rate_date')} AS d FROM rate_curves),
fx AS (SELECT d FROM fix WHERE d IS NOT NULL),
fx_span AS (SELECT min(d) AS lo, max(d) AS hi FROM fx),
days AS (SELECT CAST(g AS DATE) AS d FROM fx_span, generate_series(lo, hi, INTERVAL 1 DAY) t(g))
SELECT days.d AS gap_date,
       (SELECT max(f.d) FROM fx f WHERE f.d < days.d) AS prev_date,
       (SELECT min(f.d) FROM fx f WHERE f.d > days.d) AS next_date
FROM days
WHERE isodow(days.d) <= 5 AND days.d NOT IN (SELECT d FROM fx)"""

STALE_MID_DETECTION_SQL = f"""
WITH latest AS ({'SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY received_at DESC) AS rn_ FROM option_quotes) t WHERE rn_ = 1'}),
typed AS (
  SELECT underlying, opt_type, {_s.ymd('trade_dt')} AS TRADE_DT, {_s.ymd('exp_dt')} AS EXP_DT,
         {_s.dec('strike')} AS STRIKE, {_s.dec('mid')} AS MID
  FROM latest
), daily AS (
  SELECT underlying, EXP_DT, opt_type, STRIKE, TRADE_DT, avg(MID) AS mid
  FROM typed
  WHERE TRADE_DT IS NOT NULL AND EXP_DT IS NOT NULL AND STRIKE IS NOT NULL AND MID IS NOT NULL AND MID <> 0
  GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN lag(mid) OVER w = mid THEN 0 ELSE 1 END AS new_
  FROM daily WINDOW w AS (PARTITION BY underlying, EXP_DT, opt_type, STRIKE ORDER BY TRADE_DT)
), runs AS (
  SELECT *, sum(new_) OVER (PARTITION BY underlying, EXP_DT, opt_type, STRIKE ORDER BY TRADE_DT
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_
  FROM flagged
)
SELECT underlying, EXP_DT, opt_type, STRIKE, min(TRADE_DT) AS first_dt, max(TRADE_DT) AS last_dt,
       min(mid) AS mid, CAST(count(*) AS INTEGER) AS n_dates
FROM runs GROUP BY underlying, EXP_DT, opt_type, STRIKE, run_
HAVING count(*) >= 3"""

BID_ASK_QUALITY_SQL = f"""
WITH t AS (
  SELECT underlying, {_s.ymd('trade_dt')} AS TRADE_DT, {_s.dec('bid')} AS b, {_s.dec('ask')} AS a,
         {_s.dec('mid')} AS m
  FROM option_quotes
), p AS (SELECT *, b IS NOT NULL AND a IS NOT NULL AND m IS NOT NULL AS priced FROM t WHERE TRADE_DT IS NOT NULL)
SELECT underlying, TRADE_DT, count(*) AS n_records, count(CASE WHEN priced THEN 1 END) AS n_priced,
       count(CASE WHEN priced AND b > a THEN 1 END) AS n_crossed,
       count(CASE WHEN priced AND b = a THEN 1 END) AS n_locked,
       count(CASE WHEN priced AND (m < b OR m > a) THEN 1 END) AS n_mid_outside,
       avg(CASE WHEN priced AND m > 0 THEN (a - b) / m END) AS mean_rel_spread
FROM p GROUP BY underlying, TRADE_DT"""
