"""Implied volatility, fair value and risk measures for whole quote tables.

The solver is the only Python stage: one Arrow-batched pandas UDF per quote.
Every formula after it is a native Spark expression, computed in a few
staged projections so that ``d1``, ``d2`` and the normal terms are evaluated
once per row and stay inside whole-stage code generation. Nothing here
shuffles.

Two conventions are offered. ``standard`` is the textbook
Black-Scholes-Merton model with a continuous dividend yield. ``literal``
reproduces legacy measure formulas as written, for reconciliation (no-dividend
Greeks at carry ``b``, call charm for puts, ``S^2`` in color, ``N(d1)N(d2)``
in vomma, a fixed 100 in the decay rate), for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivory.functions import solver
from ivory.functions import sqlref as _s
from ivory.functions.normal import norm_cdf, norm_pdf
from ivory.operators.clean import LITERAL, STANDARD, check_convention

FLOOR_IV = 1e-4

MEASURES = ("FAIRVALUE", "DELTA", "VEGA", "THETA", "GAMMA", "DUAL_DELTA", "CHARM",
            "COLOR", "VOMMA", "VANNA", "DECAY_RATE", "ZOMMA", "WTVEGA", "SPEED")
# Measures computed from other measures, and what they need.
_DEPENDS = {"VOMMA": ("VEGA",), "VANNA": ("VEGA",), "WTVEGA": ("VEGA",),
            "ZOMMA": ("GAMMA",), "SPEED": ("GAMMA",),
            "DECAY_RATE": ("THETA", "FAIRVALUE")}

_HELPERS = ("_S", "_K", "_r", "_q", "_sig", "_T", "_w", "_qty", "_sqT", "_v", "_b",
            "_Dq", "_Dr", "_d1", "_d2", "_h", "_wd1", "_wd2", "_Nwd1", "_Nwd2",
            "_pd1", "_Nd1", "_Nd2", "_dte")


def iv_floor(df: DataFrame, col: str = "IV") -> DataFrame:
    """A solved volatility of exactly 0 (a mid on the lower bound) becomes 0.0001."""
    return df.withColumn(col, F.when(F.col(col) == 0, F.lit(FLOOR_IV)).otherwise(F.col(col)))


def with_raw_implied_vol(df: DataFrame, convention: str = STANDARD) -> DataFrame:
    """Add the solver's raw IV (0 on the lower bound) and IV_STATUS."""
    check_convention(convention)
    udf = solver.implied_vol_udf(literal=convention == LITERAL)
    solved = df.withColumn("_ivs", udf(
        F.col("UNDLY_PRICE").cast("double"), F.col("STRIKE").cast("double"),
        F.col("RF_RATE").cast("double"), F.col("DIV_RATE").cast("double"),
        F.col("DTE").cast("double"), F.col("MID").cast("double"), F.col("TYPE")))
    return (solved.withColumns({"IV": F.col("_ivs.IV"), "IV_STATUS": F.col("_ivs.IV_STATUS")})
            .drop("_ivs"))


def with_implied_vol(df: DataFrame, convention: str = STANDARD) -> DataFrame:
    """Add IV and IV_STATUS, with the 0.0001 floor applied."""
    return with_raw_implied_vol(df, convention).transform(iv_floor)


def _omega_sql(convention: str) -> str:
    if convention == STANDARD:
        return "CASE WHEN TYPE = 'C' THEN 1.0D WHEN TYPE = 'P' THEN -1.0D END"
    return "CASE WHEN TYPE = 'C' THEN 1.0D ELSE -1.0D END"


def _stage(df: DataFrame, exprs: dict) -> DataFrame:
    """Add columns from SQL text, one JVM call per expression."""
    return df.withColumns({k: F.expr(v) for k, v in exprs.items()})


def _with_terms(df: DataFrame, convention: str, iv_col: str) -> DataFrame:
    """Project the shared terms of every formula, in dependency levels.

    Inputs that cannot be priced become NULL here, once, so no later formula
    divides by zero or takes the log of a non-positive number. Each level is
    one projection, so ``d1``, ``d2`` and the normal terms are computed once
    per row.
    """
    w = _omega_sql(convention)
    valid = (f"(UNDLY_PRICE > 0 AND STRIKE > 0 AND DTE > 0 AND `{iv_col}` > 0 AND ({w}) IS NOT NULL "
             f"AND RF_RATE IS NOT NULL AND DIV_RATE IS NOT NULL)")

    def g(x):
        return f"CASE WHEN {valid} THEN {x} END"

    df = _stage(df, {
        "_S": g("CAST(UNDLY_PRICE AS DOUBLE)"), "_K": g("CAST(STRIKE AS DOUBLE)"),
        "_r": g("CAST(RF_RATE AS DOUBLE)"), "_q": g("CAST(DIV_RATE AS DOUBLE)"),
        "_sig": g(f"CAST(`{iv_col}` AS DOUBLE)"), "_T": g("DTE / 365.0D"), "_dte": g("CAST(DTE AS DOUBLE)"),
        "_w": g(w), "_qty": "CAST(POS_SIZE AS DOUBLE) * MULTIPLIER",
    })
    df = _stage(df, {"_sqT": "sqrt(_T)", "_b": "_r - _q", "_Dq": "exp(-_q * _T)", "_Dr": "exp(-_r * _T)",
                     "_v": "_sig * sqrt(_T)"})
    df = _stage(df, {"_d1": "(ln(_S / _K) + (_b + _sig * _sig / 2.0D) * _T) / _v"})
    df = _stage(df, {"_d2": "_d1 - _v"})
    df = _stage(df, {"_h": "(2.0D * _b * _T - _d2 * _v) / _v", "_wd1": "_w * _d1", "_wd2": "_w * _d2"})
    df = df.withColumns({
        "_Nwd1": norm_cdf("_wd1"),
        "_Nwd2": norm_cdf("_wd2"),
        "_pd1": norm_pdf("_d1"),
        "_Nd1": norm_cdf("_d1"),
        "_Nd2": norm_cdf("_d2"),
    })
    return df


def _first_level(convention: str) -> dict:
    fair = "_w * (_S * _Dq * _Nwd1 - _K * _Dr * _Nwd2)"
    dual = "-_w * _Dr * _Nwd2 * _qty"
    if convention == STANDARD:
        return {
            "FAIRVALUE": fair,
            "DELTA": "_w * _Dq * _Nwd1 * _qty",
            "VEGA": "_S * _Dq * _pd1 * _sqT / 100.0D * _qty",
            "THETA": ("(-_S * _Dq * _pd1 * _sig / (2.0D * _sqT) - _w * _r * _K * _Dr * _Nwd2"
                      " + _w * _q * _S * _Dq * _Nwd1) / 365.0D * _qty"),
            "GAMMA": "_Dq * _pd1 / (_S * _v) * _qty",
            "DUAL_DELTA": dual,
            "CHARM": "(_w * _q * _Dq * _Nwd1 - _Dq * _pd1 * _h / (2.0D * _T)) * _qty",
            "COLOR": "-_Dq * _pd1 / (2.0D * _S * _T * _v) * (2.0D * _q * _T + 1.0D + _d1 * _h) * _qty",
        }
    return {
        "FAIRVALUE": fair,
        "DELTA": "_w * _Nwd1 * _qty",
        "VEGA": "_S * _pd1 * _sqT / 100.0D * _qty",
        "THETA": "(-_S * _pd1 * _sig / (2.0D * _sqT) - _w * _b * _K * exp(-_b * _T) * _Nwd2) / 365.0D * _qty",
        "GAMMA": "_pd1 / (_S * _v) * _qty",
        "DUAL_DELTA": dual,
        "CHARM": "(_q * _Dq * _Nd1 - _Dq * _pd1 * _h / (2.0D * _T)) * _qty",
        "COLOR": "-_Dq * _pd1 / (_S * _S * _v) * (2.0D * _q * _T + 1.0D + _d1 * _h) * _qty",
    }


def _second_level(convention: str) -> dict:
    out = {
        "VANNA": "VEGA / _S * (1.0D - _d1 / _v)",
        "ZOMMA": "GAMMA * (_d1 * _d2 - 1.0D) / _sig",
        "WTVEGA": "sqrt(try_divide(22.0D, _dte)) * VEGA",
        "SPEED": "-GAMMA / _S * (1.0D + _d1 / _v)",
    }
    if convention == STANDARD:
        out["VOMMA"] = "VEGA * _d1 * _d2 / _sig"
        out["DECAY_RATE"] = "try_divide(try_divide(THETA, _qty), FAIRVALUE)"
    else:
        out["VOMMA"] = "VEGA * _Nd1 * _Nd2 / _sig"
        out["DECAY_RATE"] = "try_divide(THETA / 100.0D, FAIRVALUE)"
    return out


def with_measures(df: DataFrame, measures=MEASURES, convention: str = STANDARD,
                  iv_col: str = "IV") -> DataFrame:
    """Add the named measures (FAIRVALUE and the thirteen risk measures).

    Measures are NULL wherever ``iv_col`` is NULL or the inputs cannot be
    priced. Greeks are scaled by POS_SIZE*MULTIPLIER; FAIRVALUE is per unit.
    """
    check_convention(convention)
    wanted = list(measures)
    unknown = [m for m in wanted if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measure(s): {unknown}")
    need = set(wanted)
    for m in wanted:
        need.update(_DEPENDS.get(m, ()))
    had = set(df.columns)
    df = _with_terms(df, convention, iv_col)
    first = {k: v for k, v in _first_level(convention).items() if k in need}
    df = _stage(df, first)
    second = {k: v for k, v in _second_level(convention).items() if k in need}
    if second:
        df = _stage(df, second)
    drop = [c for c in _HELPERS] + [m for m in need if m not in wanted and m not in had]
    return df.drop(*drop)


def with_fair_value(df: DataFrame, convention: str = STANDARD, iv_col: str = "IV") -> DataFrame:
    return with_measures(df, ("FAIRVALUE",), convention, iv_col)


# ---------------------------------------------------------------- reference SQL

IMPLIED_VOL_SQL = f"WITH RECURSIVE {_s.implied_vol_ctes(False)} SELECT quote_id, RF_RATE, IV, IV_STATUS FROM ivq"
IV_FLOOR_SQL = f"WITH RECURSIVE {_s.implied_vol_ctes(False)} SELECT quote_id, RF_RATE, IV FROM ivq"


def _measure_sql(name: str) -> str:
    return (f"WITH RECURSIVE {_s.valued_ctes(False)} "
            f"SELECT quote_id, RF_RATE, IV, {name} FROM valued")


FAIR_VALUE_SQL = _measure_sql("FAIRVALUE")
DELTA_SQL = _measure_sql("DELTA")
VEGA_SQL = _measure_sql("VEGA")
THETA_SQL = _measure_sql("THETA")
GAMMA_SQL = _measure_sql("GAMMA")
DUAL_DELTA_SQL = _measure_sql("DUAL_DELTA")
CHARM_SQL = _measure_sql("CHARM")
COLOR_SQL = _measure_sql("COLOR")
VOMMA_SQL = _measure_sql("VOMMA")
VANNA_SQL = _measure_sql("VANNA")
DECAY_RATE_SQL = _measure_sql("DECAY_RATE")
ZOMMA_SQL = _measure_sql("ZOMMA")
WEIGHTED_VEGA_SQL = _measure_sql("WTVEGA")
SPEED_SQL = _measure_sql("SPEED")
VALUED_QUOTES_SQL = f"WITH RECURSIVE {_s.valued_ctes(False)} SELECT {_s.VALUED_COLS} FROM valued"
VALUED_QUOTES_LITERAL_SQL = f"WITH RECURSIVE {_s.valued_ctes(True)} SELECT {_s.VALUED_COLS} FROM valued"
