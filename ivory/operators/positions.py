"""Reports on the life of option positions: days they could not be valued, what can be
closed against each other, and cash settlement at expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ivory.functions import sqlref as _s
from ivory.functions.parse import parse_yyyymmdd, utc_date
from ivory.operators.portfolio import DEFAULT_MULTIPLIER, PREPARED_MATCH
from ivory.operators.running import running
from ivory.operators.timeseries import SPOT_SQL, daily_spot

CONTRACT = ("underlying", "opt_type", "strike", "exp_dt")
#: Starts of matched stretches that one task handles together, about.
BLOCK_ROWS = 10_000


def _units():
    return F.col("pos_size").cast("long") * F.coalesce(F.col("multiplier"), F.lit(DEFAULT_MULTIPLIER))


# ---------------------------------------------------------------- days without a value

def _calendar(market: DataFrame, days: DataFrame) -> DataFrame:
    """For each day of either table, the market dates next to it.

    ``before`` is the latest market date up to the day, ``after`` the earliest
    from it on, both as ``(at, day)`` with its number among the market dates. The
    window holds one row per calendar day, whatever the number of quotes.
    """
    known = (market.select(F.col("TRADE_DT").alias("day"), F.lit(True).alias("open"))
             .union(days.select("day", F.lit(False))).groupBy("day").agg(F.max("open").alias("open")))
    order = Window.orderBy("day")
    counted = known.withColumn("at", F.count_if("open").over(order))
    date = F.when(F.col("open"), F.struct("at", "day"))
    return counted.select("day", F.max(date).over(order).alias("before"),
                          F.min(date).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("after"))


def position_valuation_gaps(positions: DataFrame, market_values: DataFrame, market: DataFrame) -> DataFrame:
    """The longest stretches of market dates on which an open position had no value.

    ``market_values`` has a row for each position and date valued, ``market`` the
    dates (``TRADE_DT``) on which anything was quoted. A position's life runs from
    its opening to the day before it closes, to its expiry at the latest. Gaps are
    found between neighbouring valued dates, so no row is made for the days
    within them. ``last_valued_dt`` is NULL for a gap at the start.
    """
    closing = F.date_sub(utc_date("closed_at"), 1)
    lives = positions.select("position_id", "account_id", utc_date("opened_at").alias("from"),
                             F.least(F.col("exp_dt"), closing).alias("to"))
    days = lives.select(F.explode(F.array("from", "to")).alias("day"))
    calendar = _calendar(market.distinct(), days)
    lives = (lives.join(calendar.select(F.col("day").alias("from"), F.col("after").alias("first")), "from")
             .join(calendar.select(F.col("day").alias("to"), F.col("before").alias("last")), "to")
             .where("first.at <= last.at"))
    # Each row ends the gap before it and begins the one after it; a life's ends count as valued.
    nothing = F.lit(None).cast("date")
    ends = lives.select("position_id", F.inline(F.array(
        F.struct((F.col("first.at") - 1).alias("at"), nothing.alias("valued"), nothing.alias("previous"),
                 F.col("first.day").alias("next")),
        F.struct((F.col("last.at") + 1).alias("at"), nothing.alias("valued"), F.col("last.day").alias("previous"),
                 nothing.alias("next")))))
    order = Window.orderBy("day")
    market_days = calendar.where("before.day = day").select(
        "day", F.col("before.at").alias("at"), F.lag("day").over(order).alias("previous"), F.lead("day").over(order).alias("next"))
    expiries = positions.select("position_id", "exp_dt")
    valued = (market_values.select("position_id", F.col("TRADE_DT").alias("day")).join(expiries, "position_id")
              .where("day <= exp_dt").join(market_days, "day")
              .select("position_id", "at", F.col("day").alias("valued"), "previous", "next"))
    life = Window.partitionBy("position_id").orderBy("at")
    gaps = ends.union(valued).select(
        "position_id", F.lag("next").over(life).alias("first_dt"), F.col("previous").alias("last_dt"),
        (F.col("at") - F.lag("at").over(life) - 1).cast("int").alias("n_dates"), F.lag("valued").over(life).alias("last_valued_dt"))
    return gaps.where("n_dates > 0").join(lives.select("position_id", "account_id"), "position_id").select(
        "position_id", "account_id", "first_dt", "last_dt", "n_dates", "last_valued_dt")


# ---------------------------------------------------------------- opposite positions

def offsetting_positions(positions: DataFrame) -> DataFrame:
    """Which open long positions can be closed against which short ones, oldest first.

    Within a contract, the units of either side are laid end to end in the order
    of ``opened_at`` and ``position_id``. Where a long and a short position lie
    beside each other, they are matched for as many units as they share. Every
    such stretch begins where some position does, so the rows to look at are as
    many as the positions. Contracts that many positions share are handled in
    blocks.
    """
    contract = list(CONTRACT)
    queued = (positions.where("closed_at IS NULL").withColumn("signed", _units()).where("signed != 0")
              .select(*contract, "opened_at", "position_id", "account_id", (F.col("signed") > 0).alias("is_long"),
                      F.abs("signed").alias("units")))
    queued = running(queued, [*contract, "is_long"], utc_date("opened_at"), ["opened_at", "position_id"], "sum",
                     {"end": "units"})
    place = F.struct((F.col("end") - F.col("units")).alias("start"), "end", "position_id", "account_id")
    starts = queued.groupBy(*contract, (F.col("end") - F.col("units")).alias("start")).agg(
        F.max(F.when(F.col("is_long"), place)).alias("long"), F.max(F.when(~F.col("is_long"), place)).alias("short"))
    width = starts.groupBy(*contract).agg(
        F.ceil((F.max("start") + 1) / F.ceil(F.count("*") / BLOCK_ROWS)).alias("width"))
    beside = running(starts.join(width, contract), contract, F.floor(F.col("start") / F.col("width")), ["start"], "max",
                     {"longs": "long", "shorts": "short"})
    return beside.withColumn("units", F.least("longs.end", "shorts.end") - F.col("start")).where(
        "units > 0 AND longs IS NOT NULL AND shorts IS NOT NULL").select(
        F.col("longs.position_id").alias("long_position_id"), F.col("shorts.position_id").alias("short_position_id"),
        F.col("longs.account_id").alias("long_account_id"), F.col("shorts.account_id").alias("short_account_id"),
        *contract, "units")


# ---------------------------------------------------------------- expiry

def expiry_settlement(positions: DataFrame, quotes: DataFrame) -> DataFrame:
    """The cash that each position held to expiry receives (positive) or owes (negative).

    Settled at the underlying's spot on the expiry date itself. ``amount`` is NULL
    where that date has no spot or the option is neither a call nor a put.
    Expiries after the latest quoted trade date are still to come.
    """
    latest = quotes.agg(F.max(parse_yyyymmdd("trade_dt")).alias("latest"))
    expiry = F.col("exp_dt")
    held = positions.where((utc_date("opened_at") <= expiry)
                           & (F.col("closed_at").isNull() | (utc_date("closed_at") > expiry)))
    spots = daily_spot(quotes).withColumnRenamed("TRADE_DT", "exp_dt")
    due = held.join(latest, F.col("exp_dt") <= F.col("latest")).join(spots, ["underlying", "exp_dt"], "left")
    gain = (F.when(F.col("opt_type") == "C", F.col("spot") - F.col("strike"))
            .when(F.col("opt_type") == "P", F.col("strike") - F.col("spot")))
    amount = F.when(gain.isNotNull(), F.greatest(gain, F.lit(0.0)) * _units())
    return due.select("position_id", "account_id", "exp_dt", "spot", amount.alias("amount"))


# ---------------------------------------------------------------- reference SQL

POSITION_VALUATION_GAPS_SQL = PREPARED_MATCH + f""",
market AS (SELECT DISTINCT TRADE_DT AS d FROM prepared), numbered AS (SELECT d, row_number() OVER (ORDER BY d) AS i FROM market),
life AS (
  SELECT p.position_id, p.account_id, n.d, n.i, m.position_id IS NOT NULL AS valued
  FROM pos p JOIN numbered n ON n.d >= p.od AND (p.cd IS NULL OR n.d < p.cd) AND n.d <= p.EXP_DT
  LEFT JOIN matched m ON m.position_id = p.position_id AND m.TRADE_DT = n.d
), runs AS (
  SELECT *, i - row_number() OVER (PARTITION BY position_id, valued ORDER BY i) AS run,
         max(CASE WHEN valued THEN d END) OVER (PARTITION BY position_id ORDER BY i) AS last_valued
  FROM life
)
SELECT position_id, account_id, min(d) AS first_dt, max(d) AS last_dt, CAST(count(*) AS INTEGER) AS n_dates,
       max(last_valued) AS last_valued_dt
FROM runs WHERE NOT valued GROUP BY position_id, account_id, run"""

OFFSETTING_POSITIONS_SQL = """
WITH queued AS (
  SELECT *, abs(u) AS n, sum(abs(u)) OVER (PARTITION BY underlying, opt_type, strike, exp_dt, u > 0
                                           ORDER BY opened_at, position_id) AS upto
  FROM (SELECT *, CAST(pos_size AS BIGINT) * coalesce(multiplier, 100) AS u FROM option_positions WHERE closed_at IS NULL) p
  WHERE u <> 0
)
SELECT a.position_id AS long_position_id, b.position_id AS short_position_id, a.account_id AS long_account_id,
       b.account_id AS short_account_id, a.underlying, a.opt_type, a.strike, a.exp_dt,
       CAST(least(a.upto, b.upto) - greatest(a.upto - a.n, b.upto - b.n) AS BIGINT) AS units
FROM queued a JOIN queued b USING (underlying, opt_type, strike, exp_dt)
WHERE a.u > 0 AND b.u < 0 AND least(a.upto, b.upto) > greatest(a.upto - a.n, b.upto - b.n)"""

EXPIRY_SETTLEMENT_SQL = f"""WITH {SPOT_SQL}
SELECT p.position_id, p.account_id, p.exp_dt, s.spot,
       CASE WHEN s.spot IS NOT NULL AND p.opt_type IN ('C', 'P')
            THEN greatest(CASE WHEN p.opt_type = 'C' THEN s.spot - p.strike ELSE p.strike - s.spot END, 0)
                 * p.pos_size * coalesce(p.multiplier, 100) END AS amount
FROM option_positions p LEFT JOIN spot s ON s.underlying = p.underlying AND s.TRADE_DT = p.exp_dt
WHERE {_s.utc_date('opened_at')} <= p.exp_dt AND (closed_at IS NULL OR {_s.utc_date('closed_at')} > p.exp_dt)
  AND p.exp_dt <= (SELECT max({_s.ymd('trade_dt')}) FROM option_quotes)"""
