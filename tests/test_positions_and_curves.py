"""Position reports, corrected prices and smooth rates, against their SQL and worked out by hand."""

import math
import os
from datetime import date, datetime

import numpy as np
import pytest

from ivory import jobs
from ivory.functions.projection import closest_chain_prices, closest_prices, price_rules
from ivory.operators import positions, smoothing
HELD = ("position_id long, account_id string, underlying string, opt_type string, strike double, exp_dt date, "
        "pos_size int, multiplier int, opened_at timestamp, closed_at timestamp")


def test_closest_prices_by_hand():
    strikes = np.array([90.0, 100.0, 110.0])
    # The middle call is 1.5 dearer than the line between its neighbours, so it falls by 1 and they rise by 0.5.
    assert closest_prices(strikes, np.array([12.0, 9.0, 3.0]), 1.0, is_call=True) == pytest.approx([12.5, 8.0, 3.5])
    # A put that loses value as its strike rises meets its neighbour half-way.
    assert closest_prices(strikes[:2], np.array([4.0, 3.0]), 1.0, is_call=False) == pytest.approx([3.5, 3.5])
    kept = np.array([12.0, 5.0, 1.0])
    assert (closest_prices(strikes, kept, 1.0, is_call=True) == kept).all()
    assert closest_prices(strikes[:1], kept[:1], 1.0, is_call=True) == kept[:1]


@pytest.mark.parametrize("is_call", [True, False])
def test_no_closer_prices_keep_the_rules(is_call):
    """At the closest point, what pulls towards the mids is held back by rules that are only just kept."""
    draw = np.random.default_rng(6)
    for n in (2, 7, 40, 150):
        strikes = np.sort(draw.choice(np.arange(1, 900), n, replace=False)) / 2
        mids = np.abs(draw.normal(0, 5, n) + np.maximum((200 - strikes) * (1 if is_call else -1), 0)) + 0.01
        prices = closest_prices(strikes, mids, 0.97, is_call)
        a, b = price_rules(strikes, 0.97, is_call)
        room = a @ prices - b
        assert room.min() > -1e-9
        tight = a[room < 1e-6 * mids.max()]
        pull = np.linalg.lstsq(tight.T, prices - mids, rcond=None)[0]
        assert tight.T @ pull == pytest.approx(prices - mids, abs=1e-6 * mids.max())
        assert pull.min(initial=0) > -1e-6 * mids.max()


def test_chains_solved_together_fare_as_if_alone():
    draw = np.random.default_rng(8)
    strikes = [np.arange(1.0, n + 1) for n in (1, 2, 3, 9, 30, 2000)]
    mids = [np.abs(draw.normal(5, 3, len(k))) for k in strikes]
    mids[2] = np.array([1.5, 1.0, 0.6])
    calls = [True, False, True, False, True, True]
    together = closest_chain_prices(strikes, mids, [0.97] * 6, calls)
    for k, mid, is_call, prices in zip(strikes, mids, calls, together):
        assert prices == pytest.approx(closest_prices(k, mid, 0.97, is_call), abs=1e-6)
        a, b = price_rules(k, 0.97, is_call)
        assert (a @ prices - b).min() > -1e-7
    assert together[2] is mids[2]


def test_chain_prices_and_probabilities(spark):
    day, expiry = date(2020, 1, 2), date(2020, 4, 1)
    rows = [("ABC", day, expiry, kind, strike, mid, 0.04, 90, status) for kind, strike, mid, status in [
        ("C", 90.0, 11.0, "ok"), ("C", 90.0, 13.0, "ok"), ("C", 100.0, 9.0, "ok"), ("C", 110.0, 3.0, "ok"),
        ("C", 120.0, 99.0, "above_max"), ("P", 100.0, 5.0, "ok")]]
    valued = spark.createDataFrame(rows, "underlying string, TRADE_DT date, EXP_DT date, TYPE string, STRIKE double, "
                                         "MID double, RF_RATE double, DTE int, IV_STATUS string")
    prices = smoothing.arbitrage_free_prices(valued)
    found = {(r.TYPE, r.STRIKE): (r.mid, r.price) for r in prices.collect()}
    assert set(found) == {("C", 90.0), ("C", 100.0), ("C", 110.0), ("P", 100.0)}
    assert found["C", 90.0] == pytest.approx((12.0, 12.5)) and found["P", 100.0] == (5.0, 5.0)
    chances = smoothing.implied_probabilities(prices).collect()
    assert [(r.k_low, r.k_high) for r in sorted(chances, key=lambda r: r.k_low)] == [(90.0, 100.0), (100.0, 110.0)]
    assert [r.prob_above for r in chances] == pytest.approx([0.45 * math.exp(0.04 * 90 / 365)] * 2)


def test_prices_of_whole_tables_keep_the_rules(spark, data_root):
    chances = jobs.implied_probabilities(spark, os.path.join(data_root, "odd")).toPandas()
    assert len(chances) and chances["prob_above"].between(-1e-3, 1 + 1e-3).all()
    chains = chances.sort_values("k_low").groupby(["underlying", "TRADE_DT", "EXP_DT", "TYPE"])
    assert (chains["prob_above"].diff().dropna() < 1e-3).all()


def test_smooth_curve_by_hand(spark):
    names = "Date date, r_on double, r_1w double, r_1m double, r_2m double, r_3m double, r_6m double, r_12m double"
    full, sparse, single = date(2020, 1, 2), date(2020, 1, 3), date(2020, 1, 6)
    curve = spark.createDataFrame([(full, 1.0, 1.06, 1.2, 1.3, 1.36, 1.6, 2.0), (sparse, None, 1.0, None, None, None, None, 2.0),
                                   (single, None, None, 1.0, None, None, None, None)], names)
    wanted = [(full, 120), (full, 540), (full, 360), (full, 360), (full, 0), (sparse, 7), (sparse, 360), (sparse, 713), (single, 9)]
    found = {(r.TRADE_DT, r.DTE): r for r in smoothing.full_curve_rates(
        spark.createDataFrame(wanted, "TRADE_DT date, DTE int"), curve).collect()}
    assert set(found) == set(wanted) - {(full, 0)}
    assert found[full, 120].curve_rate == pytest.approx(0.0143566313, abs=1e-10)
    assert [found[full, d].curve_rate for d in (360, 540)] == pytest.approx([0.02, 0.024])
    assert found[full, 360].two_tenor_rate == pytest.approx(0.02)
    assert [found[sparse, d].curve_rate for d in (7, 360, 713)] == pytest.approx([0.01, 0.02, 0.03])
    assert found[sparse, 7].two_tenor_rate is None and found[single, 9].curve_rate is None


def held(id_, size, opened, closed=None, multiplier=1, account="A", strike=100.0, kind="C", expiry=date(2020, 1, 10)):
    """A made-up position."""
    return id_, account, "ABC", kind, strike, expiry, size, multiplier, datetime(2020, 1, *opened), closed and datetime(2020, 1, closed)


def test_gaps_lie_between_valued_dates(spark):
    rows = spark.createDataFrame([held(1, 1, (1,)), held(2, 1, (3,), 7), held(3, 1, (4,), 6), held(4, 1, (5,), 5), held(5, 1, (20,))], HELD)
    # Quoted on the 2nd, 3rd, 6th, 7th, 8th and 13th.
    market = spark.createDataFrame([(date(2020, 1, d),) for d in (2, 3, 3, 6, 7, 8, 13)], "TRADE_DT date")
    values = spark.createDataFrame([(1, date(2020, 1, 3)), (1, date(2020, 1, 8)), (1, date(2020, 1, 13)), (2, date(2020, 1, 3))],
                                   "position_id long, TRADE_DT date")
    found = positions.position_valuation_gaps(rows, values, market).collect()
    assert {(r.position_id, r.first_dt.day, r.last_dt.day, r.n_dates, r.last_valued_dt and r.last_valued_dt.day) for r in found} == {
        (1, 2, 2, 1, None), (1, 6, 7, 2, 3), (2, 6, 6, 1, 3)}


def test_opposite_positions_are_matched_in_blocks(spark, monkeypatch):
    rows = [held(1, 5, (1,)), held(2, 3, (2,)), held(3, -4, (1,)), held(4, -1, (1,), account="B"), held(5, -2, (3,), multiplier=None),
            held(6, -9, (1,), 2), held(7, 0, (1,)), held(8, 1, (1,), strike=90.0)]
    # A contract whose many short positions of one unit meet a single long one.
    rows += [held(100, 40, (2, 5), strike=80.0)] + [held(200 + i, -1, (1 + i % 9, i % 5), strike=80.0) for i in range(60)]
    expected = {(1, 3): 4, (1, 4): 1, (2, 5): 3}
    queue = sorted((i for i in range(60)), key=lambda i: (1 + i % 9, i % 5, i))
    expected |= {(100, 200 + i): 1 for i in queue[:40]}
    for size in (positions.BLOCK_ROWS, 4):
        monkeypatch.setattr(positions, "BLOCK_ROWS", size)
        found = positions.offsetting_positions(spark.createDataFrame(rows, HELD)).collect()
        assert {(r.long_position_id, r.short_position_id): r.units for r in found} == expected and len(found) == len(expected)


def test_expiry_settles_at_the_days_own_spot(spark):
    quotes = spark.createDataFrame([("ABC", "20200110", "104"), ("ABC", "20200109", "200"), ("XYZ", "20200117", "1")],
                                   "underlying string, trade_dt string, undly_price string")
    rows = spark.createDataFrame([
        held(1, -2, (1,), multiplier=None), held(2, 3, (1,), kind="P"), held(3, 1, (1,), 10), held(4, 1, (1,), 11),
        held(5, 1, (1,), kind="X"), held(6, 1, (1,), expiry=date(2020, 1, 14)), held(7, 1, (1,), expiry=date(2020, 1, 20))], HELD)
    found = {r.position_id: (r.spot, r.amount) for r in positions.expiry_settlement(rows, quotes).collect()}
    assert found == {1: (104.0, -800.0), 2: (104.0, 0.0), 4: (104.0, 4.0), 5: (104.0, None), 6: (None, None)}


def test_restated_values_read_only_the_columns_they_need(spark, tmp_path, capsys):
    tables = {
        "option_quotes": "quote_id long, underlying string, trade_dt string, exp_dt string, opt_type string, undly_price string, "
                         "strike string, bid string, mid string, received_at timestamp, src_file string",
        "rate_curves": "rate_date string, r_1m string, r_12m string",
        "dividend_yields": "div_date string, div_value string",
        "option_positions": HELD,
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs.restated_account_values(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert "received_at" in plan and "src_file" not in plan and "bid" not in plan
