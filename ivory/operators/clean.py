"""Typing and cleaning of the three raw inputs: quotes, rate curve, dividends.

Every step keeps one output row per input row (except the explicit zero-mid
filter), parses text strictly (see ``ivory.functions.parse``) and leaves
columns it does not know untouched, so vendor extras pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivory.functions import sqlref as _s
from ivory.functions.parse import (
    parse_day_month_year,
    parse_decimal,
    parse_month_day_year,
    parse_yyyymmdd,
)

QUOTE_COLUMNS = ("trade_dt", "exp_dt", "opt_type", "undly_price", "strike", "mid")
RATE_COLUMNS = ("rate_date", "r_1m", "r_12m")
DIVIDEND_COLUMNS = ("div_date", "div_value")
TENORS = ("r_on", "r_1w", "r_1m", "r_2m", "r_3m", "r_6m", "r_12m")
# Tenors the legacy convention carries forward; it never fills 1M or 12M.
LITERAL_FILLED_TENORS = ("r_on", "r_1w", "r_2m")
WEEKDAY_LABELS = ("Mo", "Tu", "We", "Th", "Fr", "Sa", "Su")

STANDARD = "standard"
LITERAL = "literal"


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail fast, before any write, when an input lacks a required column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def check_convention(convention: str) -> str:
    if convention not in (STANDARD, LITERAL):
        raise ValueError(f"convention must be '{STANDARD}' or '{LITERAL}', not {convention!r}")
    return convention


# ---------------------------------------------------------------- quotes

def cast_quote_prices(quotes: DataFrame) -> DataFrame:
    """Add UNDLY_PRICE, STRIKE and MID as doubles parsed from the price text."""
    return quotes.withColumns({
        "UNDLY_PRICE": parse_decimal("undly_price"),
        "STRIKE": parse_decimal("strike"),
        "MID": parse_decimal("mid"),
    })


def parse_quote_dates(quotes: DataFrame) -> DataFrame:
    """Add TRADE_DT and EXP_DT parsed from ``yyyyMMdd`` text."""
    return quotes.withColumns({
        "TRADE_DT": parse_yyyymmdd("trade_dt"),
        "EXP_DT": parse_yyyymmdd("exp_dt"),
    })


def position_defaults(quotes: DataFrame, size: int = 1, multiplier: int = 100) -> DataFrame:
    """Give every record a position size and contract multiplier."""
    return quotes.withColumns({
        "POS_SIZE": F.lit(int(size)).cast("int"),
        "MULTIPLIER": F.lit(int(multiplier)).cast("int"),
    })


def days_to_expiry(quotes: DataFrame) -> DataFrame:
    """Add DTE, calendar days from TRADE_DT to EXP_DT (negative if expiry is earlier)."""
    return quotes.withColumn("DTE", F.datediff("EXP_DT", "TRADE_DT").cast("int"))


def trade_year(quotes: DataFrame) -> DataFrame:
    """Add dataYear, the calendar year of TRADE_DT, the dividend join key."""
    return quotes.withColumn("dataYear", F.year("TRADE_DT"))


def drop_zero_mid(quotes: DataFrame) -> DataFrame:
    """Keep records whose MID is readable and not zero; negative mids stay."""
    return quotes.where(F.col("MID").isNotNull() & (F.col("MID") != 0))


def clean_quotes(quotes: DataFrame, size: int = 1, multiplier: int = 100) -> DataFrame:
    """Typed quotes: prices, dates, TYPE, position defaults, DTE, trade year."""
    require_columns(quotes, QUOTE_COLUMNS, "quotes")
    if "quote_id" in quotes.columns and dict(quotes.dtypes)["quote_id"] == "string":
        # Quote ids read from text files: digits only, else NULL.
        qid = F.trim(F.col("quote_id"))
        quotes = quotes.withColumn("quote_id", F.when(qid.rlike("^[0-9]+$"), qid.try_cast("bigint")))
    typed = (
        quotes.transform(cast_quote_prices)
        .transform(parse_quote_dates)
        .withColumn("TYPE", F.col("opt_type"))
        .transform(position_defaults, size, multiplier)
        .transform(days_to_expiry)
        .transform(trade_year)
    )
    return typed


# ---------------------------------------------------------------- rates

def cast_rate_tenors(rates: DataFrame) -> DataFrame:
    """Tenor text to doubles, still in percent; unreadable values NULL."""
    return rates.withColumns({t: parse_decimal(t) for t in TENORS if t in rates.columns})


def parse_rate_dates(rates: DataFrame) -> DataFrame:
    """Add Date parsed from ``d.M.yyyy`` (leading zeros optional)."""
    return rates.withColumn("Date", parse_day_month_year("rate_date"))


def weekday_label(rates: DataFrame, date_col: str = "Date") -> DataFrame:
    """Add WeekDay, the true two-letter weekday of the date (Mo..Su)."""
    # weekday(): 0 = Monday .. 6 = Sunday
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return rates.withColumn("WeekDay", F.element_at(labels, F.weekday(date_col) + 1))


def forward_fill(rates: DataFrame, columns, order_by: str = "Date",
                 partition_by: list[str] | None = None) -> DataFrame:
    """Fill each NULL with the column's value on the latest strictly earlier date.

    A range frame ending one day before the row means a fixing never borrows
    from another row of its own date, and a row's own non-NULL values never
    change. When the latest earlier date is published twice with different
    values, the larger one is taken, so reruns are deterministic. Rows
    without a date are left as they are. The curve has one row per fixing
    date, so the ordered window is bounded by the calendar, not by data
    volume; ``partition_by`` splits it for curves holding several currencies
    or curve names.
    """
    parts = ", ".join([f"`{k}`" for k in (partition_by or [])] + [f"`{order_by}` IS NULL"])
    frame = (f"OVER (PARTITION BY {parts} ORDER BY unix_date(`{order_by}`) "
             f"RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")

    def filled(c: str):
        prior = (f"max(CASE WHEN `{c}` IS NOT NULL THEN named_struct('d', unix_date(`{order_by}`), "
                 f"'v', `{c}`) END) {frame}.v")
        return F.expr(f"CASE WHEN `{order_by}` IS NULL THEN `{c}` ELSE coalesce(`{c}`, {prior}) END")

    return rates.withColumns({c: filled(c) for c in columns})


def clean_rate_curve(rates: DataFrame, convention: str = STANDARD, tenors=TENORS) -> DataFrame:
    """Typed daily curve with missing tenors carried forward from earlier fixings.

    One row per input row. ``standard`` fills every tenor; ``literal`` fills
    only ON, 1W and 2M, as the legacy convention does, so its 1M and 12M stay as
    published. ``tenors`` limits the output to the tenors a caller needs.
    """
    check_convention(convention)
    require_columns(rates, RATE_COLUMNS, "rate curve")
    keep = [t for t in TENORS if t in tenors and t in rates.columns]
    typed = (rates.select("rate_date", *keep).transform(parse_rate_dates)
             .transform(cast_rate_tenors).transform(weekday_label))
    fill = TENORS if convention == STANDARD else LITERAL_FILLED_TENORS
    filled = typed.transform(forward_fill, [t for t in keep if t in fill])
    return filled.select("Date", "WeekDay", *keep)


# ---------------------------------------------------------------- dividends

def normalize_dividends(dividends: DataFrame) -> DataFrame:
    """Raw dividend rows to (Year, divValue), one annual yield per year."""
    require_columns(dividends, DIVIDEND_COLUMNS, "dividend yields")
    return dividends.select(
        F.year(parse_month_day_year("div_date")).alias("Year"),
        parse_decimal("div_value").alias("divValue"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB restatements of the jobs above, over tables named as in the data
# folder; tests compare each job with its query.


CAST_QUOTE_PRICES_SQL = f"""
SELECT quote_id, received_at, {_s.dec('undly_price')} AS UNDLY_PRICE,
       {_s.dec('strike')} AS STRIKE, {_s.dec('mid')} AS MID
FROM option_quotes"""

PARSE_QUOTE_DATES_SQL = f"""
SELECT quote_id, received_at, {_s.ymd('trade_dt')} AS TRADE_DT, {_s.ymd('exp_dt')} AS EXP_DT
FROM option_quotes"""

POSITION_DEFAULTS_SQL = """
SELECT quote_id, received_at, CAST(1 AS INTEGER) AS POS_SIZE, CAST(100 AS INTEGER) AS MULTIPLIER
FROM option_quotes"""

DAYS_TO_EXPIRY_SQL = f"""
WITH {_s.typed_quotes_cte()}
SELECT quote_id, received_at, DTE FROM tq2"""

TRADE_YEAR_SQL = f"""
WITH {_s.typed_quotes_cte()}
SELECT quote_id, received_at, dataYear FROM tq2"""

DROP_ZERO_MID_SQL = f"""
WITH {_s.typed_quotes_cte()}
SELECT quote_id, received_at, MID FROM tq2 WHERE MID IS NOT NULL AND MID <> 0"""

CAST_RATE_TENORS_SQL = "SELECT rate_date, " + ", ".join(
    f"{_s.dec(t)} AS {t}" for t in TENORS) + " FROM rate_curves"

PARSE_RATE_DATES_SQL = f"SELECT rate_date, {_s.dmy('rate_date')} AS Date FROM rate_curves"

WEEKDAY_LABEL_SQL = f"""
WITH {_s.curve_cte()}
SELECT rate_date, Date, WeekDay FROM curve"""

NORMALIZE_DIVIDENDS_SQL = f"""
WITH {_s.dividends_cte()}
SELECT Year, divValue FROM divs"""

CLEAN_RATE_CURVE_SQL = f"""
WITH {_s.curve_cte()}
SELECT Date, WeekDay, {', '.join(TENORS)} FROM curve"""
