"""Value at risk, settlement prices and the comparison of conventions."""

import math
import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ivory import jobs
from ivory.operators import risk, settlement
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("portfolio_value_at_risk", risk.PORTFOLIO_VALUE_AT_RISK_SQL),
                                      ("settlement_prices", settlement.SETTLEMENT_PRICES_SQL)])
def test_matches_reference(spark, data_root, folder, name, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, path), sql, duck(path), rtol=1e-6, atol=1e-6)


DAYS = [date(2020, 1, 1) + timedelta(i) for i in range(160)]
EXPIRY = DAYS[-1] + timedelta(30)
#: Deep in the money and without rates, a call is worth the spot less the strike, so results can be worked out by hand.
STRIKE = 1.0


def spots(day: int) -> float:
    return 100.0 + (-1) ** day * (day % 50)


@pytest.fixture(scope="module")
def market(spark):
    """Made-up quotes of two underlyings; the second is first quoted 100 days after the first."""
    rows = [(name, day.strftime("%Y%m%d"), str(spots(i))) for i, day in enumerate(DAYS) for name in ("AAA", "BBB")
            if name == "AAA" or i >= 100]
    return spark.createDataFrame(rows, "underlying string, trade_dt string, undly_price string")


def calls(spark, days):
    return spark.createDataFrame(
        [(name, DAYS[i], EXPIRY, "C", STRIKE, spots(i) - STRIKE, spots(i), 0.0, 0.0, (EXPIRY - DAYS[i]).days, 0.05, "ok")
         for i in days for name in ("AAA", "BBB")],
        "underlying string, TRADE_DT date, EXP_DT date, TYPE string, STRIKE double, MID double, UNDLY_PRICE double, "
        "RF_RATE double, DIV_RATE double, DTE int, IV double, IV_STATUS string")


def held(spark, *rows):
    """Made-up positions: account, underlying and size."""
    return spark.createDataFrame(
        [(i, account, name, "C", STRIKE, EXPIRY, size, None, datetime(2020, 1, 1), None)
         for i, (account, name, size) in enumerate(rows)],
        "position_id long, account_id string, underlying string, opt_type string, strike double, exp_dt date, "
        "pos_size int, multiplier int, opened_at timestamp, closed_at timestamp")


def test_value_at_risk_by_hand(spark, market):
    positions = held(spark, ("one", "AAA", 1), ("one", "AAA", 1), ("both", "AAA", 1), ("both", "BBB", -1))
    rows = risk.portfolio_value_at_risk(positions, calls(spark, [0, 150]), market).collect()
    found = {r.account_id: r for r in rows}
    assert len(rows) == 2  # no underlying has moved by the first day
    moves = [spots(i) / spots(i - 1) - 1 for i in range(1, 151)]
    worst = sorted(moves)[:2]
    one = found["one"]
    assert one.n_scenarios == 150
    assert one.var_99 == pytest.approx(-worst[1] * spots(150) * 200)
    assert one.es_99 == pytest.approx(-sum(worst) / 2 * spots(150) * 200)
    # After day 100 the two underlyings move alike and cancel out.
    worst = sorted([*moves[:100], *[0.0] * 50])[:2]
    assert found["both"].var_99 == pytest.approx(-worst[1] * spots(150) * 100)


def test_only_the_latest_scenarios_count(spark, market):
    found, = risk.portfolio_value_at_risk(held(spark, ("one", "AAA", 1)), calls(spark, [150]), market, scenarios=20).collect()
    assert found.n_scenarios == 20
    assert found.var_99 == found.es_99 == pytest.approx(
        -min(spots(i) / spots(i - 1) - 1 for i in range(131, 151)) * spots(150) * 100)


def test_each_settlement_source(spark):
    def record(kind, strike, mid):
        return 1, datetime(2020, 1, 2, 20), "ABC", "20200102", "20200401", kind, "100", strike, mid, "f"

    quotes = spark.createDataFrame(
        [record("C", "100", "5"), record("C", "105", "0"), record("C", "105", "0"), record("c", "90", "1"), record("P", "0", "1")],
        "quote_id long, received_at timestamp, underlying string, trade_dt string, exp_dt string, opt_type string, "
        "undly_price string, strike string, mid string, src_file string")
    other = quotes.withColumn("underlying", F.lit("XYZ"))
    valued = spark.createDataFrame(
        [("ABC", date(2020, 1, 2), date(2020, 4, 1), "C", strike, 90, 100.0, 5.0, 0.0, 0.0, 0.2, "ok")
         for strike in (95.0, 100.0, 110.0)],
        "underlying string, TRADE_DT date, EXP_DT date, TYPE string, STRIKE double, DTE int, UNDLY_PRICE double, "
        "MID double, RF_RATE double, DIV_RATE double, IV double, IV_STATUS string")
    rows = settlement.settlement_prices(quotes.union(other), valued).collect()
    found = {(r.underlying, r.STRIKE): r for r in rows}
    assert len(rows) == 4  # one for each contract, however often it was sent
    assert {key: r.source for key, r in found.items()} == {
        ("ABC", 100.0): "quoted", ("ABC", 105.0): "model", ("XYZ", 100.0): "unchecked", ("XYZ", 105.0): "none"}
    width = 0.2 * math.sqrt(90 / 365)
    d = math.log(100 / 105) / width + width / 2
    call = (100 * math.erfc(-d / math.sqrt(2)) - 105 * math.erfc((width - d) / math.sqrt(2))) / 2
    assert (found["ABC", 105.0].price, found["ABC", 105.0].iv) == pytest.approx((call, 0.2))
    assert (found["XYZ", 100.0].price, found["XYZ", 100.0].iv) == (5.0, None)
