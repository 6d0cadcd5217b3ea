"""Typing, cleaning and market-data jobs against their reference SQL."""

import os

import pytest

from ivory import jobs
from ivory.functions.parse import parse_decimal, parse_yyyymmdd
from ivory.operators import clean, market
from ivory.plans import pipeline
from tests.compare import assert_same_rows, duck

CASES = [
    ("cast_quote_prices", clean.CAST_QUOTE_PRICES_SQL),
    ("parse_quote_dates", clean.PARSE_QUOTE_DATES_SQL),
    ("position_defaults", clean.POSITION_DEFAULTS_SQL),
    ("days_to_expiry", clean.DAYS_TO_EXPIRY_SQL),
    ("trade_year", clean.TRADE_YEAR_SQL),
    ("drop_zero_mid", clean.DROP_ZERO_MID_SQL),
    ("cast_rate_tenors", clean.CAST_RATE_TENORS_SQL),
    ("parse_rate_dates", clean.PARSE_RATE_DATES_SQL),
    ("weekday_label", clean.WEEKDAY_LABEL_SQL),
    ("normalize_dividends", clean.NORMALIZE_DIVIDENDS_SQL),
    ("clean_rate_curve", clean.CLEAN_RATE_CURVE_SQL),
    ("join_rates", market.JOIN_RATES_SQL),
    ("join_dividends", market.JOIN_DIVIDENDS_SQL),
    ("asof_join_rates", market.ASOF_JOIN_RATES_SQL),
    ("risk_free_rate", market.RISK_FREE_RATE_SQL),
    ("risk_free_rate_literal", market.RISK_FREE_RATE_LITERAL_SQL),
    ("dividend_rate", market.DIVIDEND_RATE_SQL),
    ("dividend_rate_literal", market.DIVIDEND_RATE_LITERAL_SQL),
    ("chain_depth_filter", pipeline.CHAIN_DEPTH_FILTER_SQL),
    ("prepare_quotes", pipeline.PREPARED_QUOTES_SQL),
    ("prepare_quotes_literal", pipeline.PREPARED_QUOTES_LITERAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_root, folder, name, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, path), sql, duck(path))


def test_prepared_counts(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    assert jobs.prepare_quotes(spark, path).count() > 0


def test_text_is_parsed_strictly_and_without_a_date_format(spark):
    # Made-up texts, most of them malformed on purpose.
    dates = {"20170112": "2017-01-12", "20160229": "2016-02-29", "20170229": None, "20171301": None, "2017011": None,
             "20170112\n": None, "2017-1-1": None, " 2017011": None, "": None}
    numbers = {"1.5": 1.5, " +.5\t": 0.5, "-3.\n": -3.0, "1.5d": None, "NaN": None, "1e5": None, "1 2": None, " ": None}
    d = spark.createDataFrame(list(dates.items()), "t string, expected string").withColumn("got", parse_yyyymmdd("t"))
    n = spark.createDataFrame(list(numbers.items()), "t string, expected double").withColumn("got", parse_decimal("t"))
    assert [(r.t, r.got and r.got.isoformat()) for r in d.collect()] == list(dates.items())
    assert [(r.t, r.got) for r in n.collect()] == list(numbers.items())
    assert "yyyyMMdd" not in d._jdf.queryExecution().optimizedPlan().toString()
