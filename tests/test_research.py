"""Volatility index, surface factors and straddle backtest on made-up quotes with known results."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from ivory.operators import arbitrage, research

QUOTE = ("underlying string, TRADE_DT date, EXP_DT date, TYPE string, STRIKE double, MID double, UNDLY_PRICE double, "
         "DELTA double, DTE int, RF_RATE double, DIV_RATE double, POS_SIZE int, MULTIPLIER int, IV_STATUS string")


def quote(day: date, dte: int, kind: str, strike: float, mid: float, spot: float, delta: float = 0.0) -> tuple:
    return ("ABC", day, day + timedelta(dte), kind, strike, mid, spot, delta, dte, 0.0, 0.0, 1, 100, "ok")


def test_index_gives_back_the_volatility_of_the_prices(spark):
    day, spot, sigma = date(2020, 1, 2), 100.0, 0.2

    def price(kind: str, strike: float, dte: int) -> float:
        width = sigma * math.sqrt(dte / 365)
        d = math.log(spot / strike) / width + width / 2
        call = (spot * math.erfc(-d / math.sqrt(2)) - strike * math.erfc((width - d) / math.sqrt(2))) / 2
        return call if kind == "C" else call - spot + strike

    rows = [quote(day, dte, kind, strike / 2, price(kind, strike / 2, dte), spot)
            for dte in (20, 44) for kind in "CP" for strike in range(120, 320)]
    quotes = spark.createDataFrame(rows, QUOTE)
    found, = research.variance_index_30d(quotes, arbitrage.implied_forward(quotes)).collect()
    assert (found.near_dte, found.far_dte) == (20, 44)
    assert found.vol_index == pytest.approx(20.0, abs=0.1)


def test_straddles_close_on_the_next_date_only(spark):
    days = [date(2020, 1, d) for d in (2, 3, 6)]
    rows = [
        # Strikes 100 and 101 are equally near, so the lower is sold; the shorter expiry is farther from a month.
        quote(days[0], 30, "C", 100.0, 5.0, 100.5, 50.0), quote(days[0], 30, "P", 100.0, 4.0, 100.5, -40.0),
        quote(days[0], 30, "C", 101.0, 4.0, 100.5, 45.0), quote(days[0], 30, "P", 101.0, 5.0, 100.5, -45.0),
        quote(days[0], 9, "C", 100.5, 2.0, 100.5, 50.0), quote(days[0], 9, "P", 100.5, 2.0, 100.5, -50.0),
        quote(days[1], 29, "C", 100.0, 6.0, 102.5, 60.0), quote(days[1], 29, "P", 100.0, 2.0, 102.5, -30.0),
        quote(days[2], 26, "C", 100.0, 6.0, 102.5, 60.0)]
    found = {r.d0: r for r in research.straddle_backtest(spark.createDataFrame(rows, QUOTE)).collect()}
    assert set(found) == set(days[:2])
    first, second = found[days[0]], found[days[1]]
    assert (first.d1, first.STRIKE, first.option_pnl) == (days[1], 100.0, 1.0)
    assert (first.hedge_pnl, first.cum_pnl) == pytest.approx((0.2, 1.2))
    assert (second.d1, second.option_pnl, second.hedge_pnl) == (days[2], None, None)
    assert second.cum_pnl == pytest.approx(1.2)


def test_a_single_movement_is_found(spark):
    points = [(tau, m) for tau in (30, 91, 182) for m in (0.9, 1.0, 1.1)]
    movement = np.arange(1.0, 10.0)
    levels = np.random.default_rng(3).normal(size=14)
    rows = [("ABC", date(2020, 1, 1) + timedelta(i), tau, m, float(0.5 + level * size / 100))
            for i, level in enumerate(levels) for (tau, m), size in zip(points, movement)]
    rows[30] = (*rows[30][:4], None)
    rows += [("FEW", *row[1:]) for row in rows[:36]]
    table = spark.createDataFrame(rows, "underlying string, TRADE_DT date, tau int, m double, iv double")
    found = research.iv_surface_factors(table).collect()
    assert len(found) == 27 and {(r.underlying, r.n_changes) for r in found} == {("ABC", 12)}
    first = {(r.tau, r.m): r for r in found if r.component == 1}
    assert [first[p].loading for p in points] == pytest.approx(movement / np.linalg.norm(movement))
    assert first[30, 1.0].explained == pytest.approx(1.0)
