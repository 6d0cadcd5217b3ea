"""Vendor record hygiene: re-sent copies and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivory.functions.parse import parse_yyyymmdd, utc_date

RECORD_KEY = ("quote_id", "received_at")


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """Each distinct record once; NULLs compare equal, text compares exactly.

    Aggregates with a map-side partial distinct before the shuffle, so a file
    that was re-sent many times costs one row per task, not one per copy.
    """
    return quotes.distinct()


def latest_quote_revision(quotes: DataFrame, key: str = "quote_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the record with the greatest ``order`` value.

    A ``max`` over a struct led by ``order``: it combines in every task
    before the shuffle, so an id re-sent any number of times costs one row
    per task, and ties (identical copies) resolve the same way on every run.
    """
    others = [c for c in quotes.columns if c not in (key, order)]
    best = quotes.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_latest"))
    return best.select(key, *[F.col(f"_latest.{c}").alias(c) for c in (order, *others)]).select(*quotes.columns)


def known_on_trade_date(quotes: DataFrame) -> DataFrame:
    """The records that had arrived by the end (UTC) of the trade date they are for."""
    return quotes.where(utc_date("received_at") <= parse_yyyymmdd("trade_dt"))


# ---------------------------------------------------------------- reference SQL

DEDUP_QUOTES_SQL = "SELECT DISTINCT * FROM option_quotes"

LATEST_QUOTE_REVISION_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY received_at DESC) AS rn_
  FROM option_quotes) t
WHERE rn_ = 1"""
