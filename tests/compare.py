"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import types as T

TABLES = ("option_quotes", "rate_curves", "dividend_yields", "option_positions")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(series: pd.Series, dtype, tz: str = "UTC") -> pd.Series:
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return pd.to_numeric(series, errors="coerce").astype(float)
    return pd.Series(list(_norm_values(series, dtype, tz)), index=series.index, dtype=object)


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _norm_values(series: pd.Series, dtype, tz: str):
    for v in series.astype(object):
        if _missing(v):
            yield None
        elif isinstance(dtype, T.DateType):
            yield str(pd.Timestamp(v).date())
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            t = pd.Timestamp(v)
            if t.tzinfo is None and isinstance(dtype, T.TimestampType):
                t = t.tz_localize(tz)  # Spark hands instants over as wall clock in the session zone
            if t.tzinfo is not None:
                t = t.tz_convert("UTC").tz_localize(None)
            yield t.value // 1000
        elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            yield int(v)
        elif isinstance(dtype, T.BooleanType):
            yield bool(v)
        else:
            yield str(v)


def _sort_key(df: pd.DataFrame, floats: list[str]) -> pd.DataFrame:
    key = pd.DataFrame(index=df.index)
    for c in df.columns:
        if c in floats:
            key[c] = df[c].map(lambda v: "~" if v is None or math.isnan(v) else f"{float(f'{v:.6g}'):+.6e}")
        else:
            key[c] = df[c].map(lambda v: "~" if v is None else repr(v))
    return key


def assert_same_rows(sdf, sql: str, con, rtol: float = 1e-9, atol: float = 1e-12,
                     tolerances: dict | None = None):
    """Multiset equality of rows, floats compared with tolerance."""
    schema = {f.name: f.dataType for f in sdf.schema.fields}
    cols = list(schema)
    got = sdf.toPandas()
    exp = con.sql(sql).df()
    assert sorted(map(str.lower, exp.columns)) == sorted(map(str.lower, cols)), (list(exp.columns), cols)
    exp.columns = [next(c for c in cols if c.lower() == e.lower()) for e in exp.columns]
    exp = exp[cols]
    assert len(got) == len(exp), f"row count {len(got)} != reference {len(exp)}"
    tz = sdf.sparkSession.conf.get("spark.sql.session.timeZone")
    for c in cols:
        got[c] = _norm(got[c], schema[c], tz)
        exp[c] = _norm(exp[c], schema[c])
    floats = [c for c in cols if isinstance(schema[c], (T.DoubleType, T.FloatType, T.DecimalType))]
    order_cols = [c for c in cols if c not in floats] + floats
    gk = _sort_key(got, floats)[order_cols]
    ek = _sort_key(exp, floats)[order_cols]
    got = got.loc[gk.sort_values(order_cols).index].reset_index(drop=True)
    exp = exp.loc[ek.sort_values(order_cols).index].reset_index(drop=True)
    for c in cols:
        if c in floats:
            tol = (tolerances or {}).get(c, (rtol, atol))
            a, b = got[c].to_numpy(float), exp[c].to_numpy(float)
            ok = np.isclose(a, b, rtol=tol[0], atol=tol[1], equal_nan=True)
            if not ok.all():
                i = int(np.flatnonzero(~ok)[0])
                raise AssertionError(f"column {c} differs at row {i}: {a[i]!r} vs {b[i]!r} "
                                     f"({int((~ok).sum())} rows)\n{got.iloc[i].to_dict()}\n{exp.iloc[i].to_dict()}")
        else:
            diff = [(x, y) for x, y in zip(got[c], exp[c]) if x != y]
            assert not diff, f"column {c} differs: {diff[:3]}"
