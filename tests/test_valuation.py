"""Implied volatility, fair value and risk measures."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ivory import jobs
from ivory.operators import valuation
from ivory.plans import pipeline
from tests.compare import assert_same_rows, duck

SCHEMA = ("quote_id long, TYPE string, UNDLY_PRICE double, STRIKE double, RF_RATE double, "
          "DIV_RATE double, DTE int, MID double, POS_SIZE int, MULTIPLIER int, IV double")

# Textbook values for S = K = 100, r = 0.05, q = 0.02, one year, sigma 0.2, Q = 100.
KNOWN = {
    "FAIRVALUE": (9.2270055, 6.3300806),
    "DELTA": (58.685115, -39.334753),
    "VEGA": (37.901158, 37.901158),
    "THETA": (-1.3943339, -0.62837511),
    "GAMMA": (1.8950579, 1.8950579),
    "DUAL_DELTA": (-49.458109, 45.664833),
    "CHARM": (-3.5639424, -5.5243397),
    "COLOR": (-1.0446507, -1.0446507),
    "VOMMA": (2.3688223, 2.3688223),
    "VANNA": (-0.094752894, -0.094752894),
    "DECAY_RATE": (-0.0015111446, -0.00099268105),
    "ZOMMA": (-9.3568483, -9.3568483),
    "WTVEGA": (9.3050215, 9.3050215),
    "SPEED": (-0.042638802, -0.042638802),
}


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_known_values(spark):
    df = frame(spark, [(1, "C", 100.0, 100.0, 0.05, 0.02, 365, 0.0, 1, 100, 0.2),
                       (2, "P", 100.0, 100.0, 0.05, 0.02, 365, 0.0, 1, 100, 0.2)])
    out = {r.quote_id: r for r in valuation.with_measures(df).collect()}
    for name, (call, put) in KNOWN.items():
        assert out[1][name] == pytest.approx(call, rel=1e-6), name
        assert out[2][name] == pytest.approx(put, rel=1e-6), name


def test_round_trip_and_parity(spark):
    df = frame(spark, [(1, "C", 100.0, 100.0, 0.05, 0.02, 365, 0.0, 1, 100, 0.2),
                       (2, "P", 100.0, 100.0, 0.05, 0.02, 365, 0.0, 1, 100, 0.2)])
    priced = valuation.with_fair_value(df).withColumn("MID", F.col("FAIRVALUE")).drop("FAIRVALUE", "IV")
    solved = {r.quote_id: r for r in valuation.with_implied_vol(priced).collect()}
    assert solved[1].IV == pytest.approx(0.2, rel=1e-9)
    assert solved[2].IV == pytest.approx(0.2, rel=1e-9)
    assert solved[1].IV_STATUS == "ok"
    call, put = solved[1].MID, solved[2].MID
    assert call - put == pytest.approx(100 * math.exp(-0.02) - 100 * math.exp(-0.05), abs=1e-9)


def test_finite_differences(spark):
    base = (1, "P", 95.0, 100.0, 0.03, 0.01, 200, 0.0, 1, 100, 0.3)
    eps = 1e-4
    rows = []
    for i, (ds, dk, dsig, ddte) in enumerate([(0, 0, 0, 0), (eps, 0, 0, 0), (-eps, 0, 0, 0),
                                               (0, eps, 0, 0), (0, -eps, 0, 0),
                                               (0, 0, eps, 0), (0, 0, -eps, 0)]):
        r = list(base)
        r[0] = i
        r[2] += ds
        r[3] += dk
        r[10] += dsig
        rows.append(tuple(r))
    out = {r.quote_id: r for r in valuation.with_measures(frame(spark, rows)).collect()}
    q = 100.0
    assert out[0].DELTA == pytest.approx((out[1].FAIRVALUE - out[2].FAIRVALUE) / (2 * eps) * q, rel=1e-6)
    assert out[0].GAMMA == pytest.approx((out[1].DELTA - out[2].DELTA) / (2 * eps), rel=1e-5)
    assert out[0].DUAL_DELTA == pytest.approx((out[3].FAIRVALUE - out[4].FAIRVALUE) / (2 * eps) * q, rel=1e-6)
    assert out[0].VEGA == pytest.approx((out[5].FAIRVALUE - out[6].FAIRVALUE) / (2 * eps), rel=1e-6)
    assert out[0].VOMMA == pytest.approx((out[5].VEGA - out[6].VEGA) / (2 * eps), rel=1e-5)
    assert out[0].VANNA == pytest.approx((out[1].VEGA - out[2].VEGA) / (2 * eps), rel=1e-5)
    assert out[0].ZOMMA == pytest.approx((out[5].GAMMA - out[6].GAMMA) / (2 * eps), rel=1e-5)
    assert out[0].SPEED == pytest.approx((out[1].GAMMA - out[2].GAMMA) / (2 * eps), rel=1e-5)


def test_time_derivatives(spark):
    # THETA is per calendar day of passing time; CHARM and COLOR are per year of time to expiry.
    rows = [(0, "C", 95.0, 100.0, 0.03, 0.01, 200, 0.0, 1, 100, 0.3),
            (1, "C", 95.0, 100.0, 0.03, 0.01, 201, 0.0, 1, 100, 0.3),
            (2, "C", 95.0, 100.0, 0.03, 0.01, 199, 0.0, 1, 100, 0.3)]
    out = {r.quote_id: r for r in valuation.with_measures(frame(spark, rows)).collect()}
    dt = 2 / 365
    assert out[0].THETA == pytest.approx(-(out[1].FAIRVALUE - out[2].FAIRVALUE) / 2 * 100, rel=1e-4)
    assert out[0].CHARM == pytest.approx(-(out[1].DELTA - out[2].DELTA) / dt, rel=1e-3)
    assert out[0].COLOR == pytest.approx((out[1].GAMMA - out[2].GAMMA) / dt, rel=1e-3)


def test_edge_cases(spark):
    rows = [
        (1, "C", 110.0, 100.0, 0.0, 0.0, 30, 10.0, 1, 100, None),   # on the bound
        (2, "C", 110.0, 100.0, 0.0, 0.0, 30, 9.0, 1, 100, None),    # below it
        (3, "C", 110.0, 100.0, 0.0, 0.0, 30, 120.0, 1, 100, None),  # above max
        (4, "c", 100.0, 100.0, 0.01, 0.0, 30, 2.0, 1, 100, None),
        (5, "X", 100.0, 100.0, 0.01, 0.0, 30, 2.0, 1, 100, None),
        (6, None, 100.0, 100.0, 0.01, 0.0, 30, 2.0, 1, 100, None),
        (7, "C", 100.0, 100.0, 0.01, 0.0, 0, 2.0, 1, 100, None),
        (8, "C", 0.0, 100.0, 0.01, 0.0, 30, 2.0, 1, 100, None),
        (9, "C", float("nan"), 100.0, 0.01, 0.0, 30, 2.0, 1, 100, None),
        (10, "P", 100.0, 100.0, None, 0.0, 30, 2.0, 1, 100, None),
        (11, "P", 100.0, 100.0, 0.01, 0.0, 30, -1.0, 1, 100, None),
    ]
    df = frame(spark, rows).drop("IV").withColumns({
        "underlying": F.lit("QVX"), "TRADE_DT": F.to_date(F.lit("2020-01-02")),
        "EXP_DT": F.to_date(F.lit("2020-02-01"))})
    std = {r.quote_id: r for r in pipeline.value_quotes(df).collect()}
    assert (std[1].IV_STATUS, std[1].IV) == ("floored", 1e-4)
    assert std[2].IV_STATUS == "below_intrinsic" and std[2].IV is None
    assert std[3].IV_STATUS == "above_max" and std[3].IV is None
    for i in (4, 5, 6, 7, 8, 9, 10):
        assert std[i].IV_STATUS == "invalid_input", i
        assert std[i].IV is None and std[i].DELTA is None and std[i].FAIRVALUE is None
    assert std[11].IV_STATUS == "below_intrinsic"
    lit = {r.quote_id: r for r in pipeline.value_quotes(df, "literal").collect()}
    for i in (4, 5, 6):
        assert lit[i].IV_STATUS == "ok", i
        assert lit[i].DELTA < 0  # priced as a put


def test_position_scaling(spark):
    rows = [(1, "C", 100.0, 100.0, 0.05, 0.02, 365, 0.0, 1, 100, 0.2),
            (2, "C", 100.0, 100.0, 0.05, 0.02, 365, 0.0, -2, 100, 0.2)]
    out = {r.quote_id: r for r in valuation.with_measures(frame(spark, rows)).collect()}
    for name in ("DELTA", "VEGA", "THETA", "GAMMA", "CHARM", "COLOR", "VOMMA", "SPEED"):
        assert out[2][name] == pytest.approx(-2 * out[1][name], rel=1e-12), name
    assert out[2].DECAY_RATE == pytest.approx(out[1].DECAY_RATE, rel=1e-12)
    assert out[2].FAIRVALUE == pytest.approx(out[1].FAIRVALUE, rel=1e-12)


@pytest.mark.parametrize("name", ["value_quotes", "atm_vol_term_structure", "top_vega_quotes", "svi_smile_calibration",
                                  "portfolio_greeks", "scenario_pnl_grid"])
def test_volatility_is_solved_once_over_two_scans(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert sum("FileScan" in line and "trade_dt" in line for line in plan.splitlines()) == 2


IV_TOL = {"IV": (1e-6, 1e-9)}
MEASURE_CASES = [
    ("implied_vol", valuation.IMPLIED_VOL_SQL),
    ("iv_floor", valuation.IV_FLOOR_SQL),
    ("fair_value", valuation.FAIR_VALUE_SQL),
    ("delta", valuation.DELTA_SQL),
    ("vega", valuation.VEGA_SQL),
    ("theta", valuation.THETA_SQL),
    ("gamma", valuation.GAMMA_SQL),
    ("dual_delta", valuation.DUAL_DELTA_SQL),
    ("charm", valuation.CHARM_SQL),
    ("color", valuation.COLOR_SQL),
    ("vomma", valuation.VOMMA_SQL),
    ("vanna", valuation.VANNA_SQL),
    ("decay_rate", valuation.DECAY_RATE_SQL),
    ("zomma", valuation.ZOMMA_SQL),
    ("weighted_vega", valuation.WEIGHTED_VEGA_SQL),
    ("speed", valuation.SPEED_SQL),
    ("value_quotes", valuation.VALUED_QUOTES_SQL),
    ("value_quotes_literal", valuation.VALUED_QUOTES_LITERAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", MEASURE_CASES, ids=[c[0] for c in MEASURE_CASES])
def test_matches_reference(spark, data_root, folder, name, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, path), sql, duck(path), rtol=1e-6, atol=1e-9)


def test_normal_cdf_against_erfc(spark):
    from ivory.functions.normal import norm_cdf, norm_pdf
    xs = [i / 50.0 for i in range(-2000, 2001)] + [None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", norm_cdf("x").alias("n"), norm_pdf("x").alias("p")).collect()
    for r in rows:
        if r.x is None:
            assert r.n is None
            continue
        assert abs(r.n - 0.5 * math.erfc(-r.x / math.sqrt(2))) <= 1e-15
        if r.x < -5:
            # the tail keeps relative precision
            assert r.n == pytest.approx(0.5 * math.erfc(-r.x / math.sqrt(2)), rel=1e-8)
        assert r.p == pytest.approx(math.exp(-r.x * r.x / 2) / math.sqrt(2 * math.pi), rel=1e-14, abs=1e-300)


def test_solver_converges_everywhere(spark):
    import numpy as np
    from ivory.functions import solver
    rng = np.random.default_rng(7)
    n = 20000
    s = rng.uniform(5, 5000, n)
    k = s * np.exp(rng.normal(0, 0.5, n))
    r, q = rng.uniform(-0.01, 0.08, n), rng.uniform(0, 0.06, n)
    dte = rng.integers(1, 1000, n).astype(float)
    w = np.where(rng.random(n) < 0.5, 1.0, -1.0)
    sigma = rng.uniform(0.02, 4.0, n)
    price, _ = solver.price_and_vega(s, k, r, q, dte / 365.0, w, sigma)
    iv, status = solver.solve(s, k, r, q, dte, price, w, np.ones(n, dtype=bool))
    ok = status == "ok"
    assert ok.mean() > 0.9
    assert not (status == "not_converged").any()
    back, _ = solver.price_and_vega(s[ok], k[ok], r[ok], q[ok], dte[ok] / 365.0, w[ok], iv[ok])
    assert np.max(np.abs(back - price[ok]) / np.maximum(1.0, price[ok])) < 1e-9
