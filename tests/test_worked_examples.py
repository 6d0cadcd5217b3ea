"""Position and arbitrage reports on a few made-up quotes, with results worked out by hand."""

from datetime import date, datetime

import pytest

from ivory.operators import arbitrage, market

QUOTE = ("underlying string, TRADE_DT date, EXP_DT date, TYPE string, STRIKE double, MID double, UNDLY_PRICE double, "
         "RF_RATE double, DIV_RATE double, DTE int, IV double, IV_STATUS string, DELTA double, GAMMA double, "
         "VEGA double, THETA double")
EXPIRY = date(2020, 3, 20)


def quote(day: int, kind: str, strike: float, mid: float, status: str = "ok") -> tuple:
    return ("ABC", date(2020, 1, day), EXPIRY, kind, strike, mid, 101.0, 0.0, 0.0, 78, 0.2, status, 50.0, 2.0, 10.0, -4.0)


@pytest.fixture(scope="module")
def quotes(spark):
    return spark.createDataFrame([
        quote(2, "C", 100.0, 4.0), quote(2, "C", 100.0, 6.0), quote(3, "C", 100.0, 7.0),
        quote(6, "C", 100.0, 8.0, "floored")], QUOTE)


@pytest.fixture(scope="module")
def positions(spark):
    """Two positions in the quoted contract, one of a size near the limit of an int, and two in others."""
    def held(id_, kind, strike, size, multiplier, opened, closed):
        return id_, f"AC-{id_ // 3}", "ABC", kind, strike, EXPIRY, size, multiplier, opened, closed

    return spark.createDataFrame([
        held(1, "C", 100.0, 2, None, datetime(2020, 1, 2, 23), datetime(2020, 1, 6, 1)),
        held(2, "C", 100.0, -1, 10, datetime(2020, 1, 3, 0), None),
        held(3, "C", 100.0, 2_000_000_000, 100, datetime(2020, 1, 6, 9), None),
        held(4, "C", 101.0, 5, 100, datetime(2020, 1, 1), None),
        held(5, "P", 100.0, 5, 100, datetime(2020, 1, 1), None),
    ], "position_id long, account_id string, underlying string, opt_type string, strike double, exp_dt date, "
       "pos_size int, multiplier int, opened_at timestamp, closed_at timestamp")


@pytest.fixture(scope="module")
def chain(spark):
    """Calls and puts at three strikes, some of them priced against each other."""
    mids = {"C": (5.0, 6.0, 1.0), "P": (3.0, 2.0, 2.0)}
    rows = [quote(2, kind, 100.0 + 5 * i, mid) for kind, prices in mids.items() for i, mid in enumerate(prices)]
    return spark.createDataFrame([*rows, quote(2, "C", None, 9.0), quote(2, "P", None, 9.0)], QUOTE)


def test_strikes_priced_the_wrong_way_round(chain):
    spreads = arbitrage.vertical_spread_arbitrage(chain).collect()
    assert {(r.TYPE, r.k_low, r.k_high, r.mid_low, r.mid_high) for r in spreads} == {
        ("C", 100.0, 105.0, 5.0, 6.0), ("P", 100.0, 105.0, 3.0, 2.0)}
    flies = arbitrage.butterfly_arbitrage(chain).collect()
    assert [(r.TYPE, r.k_low, r.k_mid, r.k_high, r.excess) for r in flies] == [("C", 100.0, 105.0, 110.0, 3.0)]


def test_parity_at_zero_rates(chain):
    gaps = {r.STRIKE: r.gap for r in arbitrage.put_call_parity_gap(chain).collect()}
    assert gaps == {100.0: 1.0, 105.0: 8.0, 110.0: 8.0}
    forward, = arbitrage.implied_forward(chain).collect()
    assert (forward.parity_strike, forward.forward, forward.model_forward) == (110.0, 109.0, 101.0)


def test_rate_conventions_by_hand(spark):
    rows = spark.createDataFrame([(2.0, 3.0, 195), (2.0, 3.0, 32), (None, 3.0, 32)], "`1M` double, `12M` double, DTE int")
    standard = [r.RF_RATE for r in market.risk_free_rate(rows).collect()]
    literal = [r.RF_RATE for r in market.risk_free_rate(rows, market.LITERAL).collect()]
    assert standard[0] == pytest.approx(0.025) and standard[2] is None  # half-way from 30 to 360 days
    assert literal[1] == pytest.approx((2 - 27 * 30 / 330) / 100) and literal[2] is None


def test_dividend_conventions_by_hand(spark):
    rows = spark.createDataFrame([(21.0, 100.0, 365), (21.0, 100.0, 730), (21.0, 100.0, 0), (21.0, 0.0, 365),
                                  (-300.0, 100.0, 100)], "divValue double, UNDLY_PRICE double, DTE int")
    assert [r.DIV_RATE for r in market.dividend_rate(rows).collect()] == [21.0, 21.0, 21.0, 21.0, -300.0]
    literal = [r.DIV_RATE for r in market.dividend_rate(rows, market.LITERAL).collect()]
    assert literal[:3] == pytest.approx([0.21, 0.4641, 0.0]) and literal[3:] == [None, None]
