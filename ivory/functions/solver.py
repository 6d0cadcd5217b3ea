"""Vectorised implied-volatility solver, run on the executors as one Arrow
batch at a time through a pandas UDF.

Each quote is first classified: inputs that cannot be priced, mids below the
no-arbitrage lower bound, mids on that bound (a raw volatility of 0, which the pipeline floors to
0.0001), mids above the price at the highest volatility searched, and the rest,
which have exactly one root because the European price rises strictly with
volatility. The root is found with Newton steps on the true vega, kept inside
a shrinking bracket and replaced by bisection whenever a step would leave it,
so every quote converges even deep in or out of the money.

The module depends on NumPy and pandas only and is pickled by value, so the
workers do not need this package on their path.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd

SIGMA_START = 0.5
SIGMA_MAX = 5.0
MAX_ITER = 200
BOUND_TOL = 1e-10
FLOOR_IV = 1e-4

STATUS_OK = "ok"
STATUS_FLOORED = "floored"
STATUS_BELOW = "below_intrinsic"
STATUS_ABOVE = "above_max"
STATUS_INVALID = "invalid_input"
STATUS_NOT_CONVERGED = "not_converged"

# Hart (1968) / West (2005) normal CDF coefficients, highest power first; the
# same approximation the Spark expressions use.
_A = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165,
      33.912866078383, 112.079291497871, 221.213596169931, 220.206867912376)
_B = (8.83883476483184e-02, 1.75566716318264, 16.064177579207,
      86.7807322029461, 296.564248779674, 637.333633378831,
      793.826512519948, 440.413735824752)
_SWITCH = 7.07106781186547
_SQRT_2PI_TAIL = 2.506628274631
_INV_SQRT_2PI = 0.3989422804014327


def norm_cdf(x: np.ndarray) -> np.ndarray:
    a = np.abs(x)
    e = np.exp(-a * a / 2.0)
    num = np.full_like(a, _A[0])
    for c in _A[1:]:
        num = num * a + c
    den = np.full_like(a, _B[0])
    for c in _B[1:]:
        den = den * a + c
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        frac = a + 0.65
        for k in (4.0, 3.0, 2.0, 1.0):
            frac = a + k / frac
        tail = np.where(a < _SWITCH, e * num / den,
                        np.where(a <= 37.0, e / frac / _SQRT_2PI_TAIL, 0.0))
    return np.where(x > 0, 1.0 - tail, tail)


def norm_pdf(x: np.ndarray) -> np.ndarray:
    return np.exp(-x * x / 2.0) * _INV_SQRT_2PI


def price_and_vega(s, k, r, q, t, w, sigma):
    """European price per unit and its derivative in sigma."""
    sq = np.sqrt(t)
    v = sigma * sq
    with np.errstate(divide="ignore", invalid="ignore"):
        d1 = (np.log(s / k) + (r - q + sigma * sigma / 2.0) * t) / v
    d2 = d1 - v
    dq = np.exp(-q * t)
    dr = np.exp(-r * t)
    price = w * (s * dq * norm_cdf(w * d1) - k * dr * norm_cdf(w * d2))
    vega = s * dq * norm_pdf(d1) * sq
    return price, vega


def solve(s, k, r, q, dte, mid, w, valid):
    """Classify and solve arrays of quotes.

    ``w`` is +1 for a call and -1 for a put; ``valid`` marks rows whose inputs
    can be priced. Returns ``(iv, status)`` with NaN where there is no IV.
    """
    n = len(s)
    iv = np.full(n, np.nan)
    status = np.full(n, STATUS_INVALID, dtype=object)
    idx = np.flatnonzero(valid)
    if idx.size == 0:
        return iv, status
    s, k, r, q, mid, w = (a[idx] for a in (s, k, r, q, mid, w))
    t = dte[idx] / 365.0
    lower = np.maximum(w * (s * np.exp(-q * t) - k * np.exp(-r * t)), 0.0)
    top, _ = price_and_vega(s, k, r, q, t, w, np.full(idx.size, SIGMA_MAX))
    below = mid < lower - BOUND_TOL
    floored = ~below & (mid <= lower + BOUND_TOL)
    above = ~below & ~floored & (mid > top)
    ok = ~below & ~floored & ~above
    sub = np.full(idx.size, STATUS_OK, dtype=object)
    sub[below] = STATUS_BELOW
    sub[floored] = STATUS_FLOORED
    sub[above] = STATUS_ABOVE
    out = np.full(idx.size, np.nan)
    out[floored] = 0.0

    j = np.flatnonzero(ok)
    if j.size:
        ss, kk, rr, qq, tt, ww, mm = (a[j] for a in (s, k, r, q, t, w, mid))
        lo = np.zeros(j.size)
        hi = np.full(j.size, SIGMA_MAX)
        sigma = np.full(j.size, SIGMA_START)
        done = np.zeros(j.size, dtype=bool)
        tol = 1e-13 * np.maximum(1.0, np.abs(mm))
        for _ in range(MAX_ITER):
            a = np.flatnonzero(~done)
            if a.size == 0:
                break
            p, vg = price_and_vega(ss[a], kk[a], rr[a], qq[a], tt[a], ww[a], sigma[a])
            diff = p - mm[a]
            conv = np.abs(diff) <= tol[a]
            lo[a] = np.where(diff < 0, sigma[a], lo[a])
            hi[a] = np.where(diff > 0, sigma[a], hi[a])
            with np.errstate(divide="ignore", invalid="ignore"):
                newton = sigma[a] - diff / vg
            inside = np.isfinite(newton) & (newton > lo[a]) & (newton < hi[a])
            step = np.where(inside, newton, (lo[a] + hi[a]) / 2.0)
            narrow = (hi[a] - lo[a]) <= 4e-16 * np.maximum(hi[a], 1e-300)
            sigma[a] = np.where(conv, sigma[a], step)
            done[a] = conv | narrow
        out[j] = sigma
        sub[j[~done]] = STATUS_NOT_CONVERGED
        out[j[~done]] = np.nan
    iv[idx] = out
    status[idx] = sub
    return iv, status


def _is_finite(a: np.ndarray) -> np.ndarray:
    return np.isfinite(a)


def solve_frame(s, k, r, q, dte, mid, opt_type, literal: bool) -> pd.DataFrame:
    """Solve pandas Series inputs; NULLs arrive as NaN / None."""
    s, k, r, q, dte, mid = (
        pd.to_numeric(x, errors="coerce").to_numpy(dtype=float, na_value=np.nan)
        for x in (s, k, r, q, dte, mid)
    )
    typ = opt_type.to_numpy(dtype=object)
    is_call = typ == "C"
    if literal:
        w = np.where(is_call, 1.0, -1.0)
        type_ok = np.ones(len(typ), dtype=bool)
    else:
        w = np.where(is_call, 1.0, -1.0)
        type_ok = is_call | (typ == "P")
    finite = _is_finite(s) & _is_finite(k) & _is_finite(r) & _is_finite(q) \
        & _is_finite(dte) & _is_finite(mid)
    with np.errstate(invalid="ignore"):
        valid = finite & type_ok & (s > 0) & (k > 0) & (dte > 0)
    iv, status = solve(s, k, r, q, dte, mid, w, valid)
    return pd.DataFrame({"IV": iv, "IV_STATUS": status})


def implied_vol_udf(literal: bool = False):
    """Pandas UDF ``(S, K, r, q, DTE, MID, TYPE) -> struct<IV, IV_STATUS>``.

    ``literal`` prices anything but ``C`` as a put instead of rejecting it.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("IV double, IV_STATUS string")
    def solve_iv(s, k, r, q, dte, mid, opt_type):
        return solve_frame(s, k, r, q, dte, mid, opt_type, literal)

    # Spark may copy a deterministic function into a filter on its result and solve twice.
    return solve_iv.asNondeterministic()


def _register_by_value() -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_register_by_value()
