"""Volatility surface reports over valued quotes: chain summaries, the
at-the-money term structure, 25-delta skew, a moneyness/maturity grid, top
vega concentrations, quadratic and SVI smile fits, and surface points
interpolated in total variance.

Each is a grouped aggregation (partial aggregation before the shuffle) over
keys of one chain or one expiry; selections such as "strike nearest the
money" use ``min`` over a struct ordered by the selection key instead of a
sort of the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ivory.functions import sqlref as _s
from ivory.functions.svi import fit_smiles

OK = "ok"
EXPIRY = ("underlying", "TRADE_DT", "EXP_DT")


def _ok(valued: DataFrame) -> DataFrame:
    return valued.where(F.col("IV_STATUS") == OK)


def chain_summary(valued: DataFrame) -> DataFrame:
    """Size, strike range, volatility range and share of cleanly solved quotes per chain.

    Two partial aggregations, per (chain, strike) then per chain, count the
    distinct strikes without the row expansion a DISTINCT aggregate needs.
    """
    per_strike = valued.groupBy(*EXPIRY, "TYPE", "STRIKE").agg(
        F.count(F.lit(1)).alias("_n"), F.min("IV").alias("_lo"), F.max("IV").alias("_hi"),
        F.count(F.when(F.col("IV_STATUS") == OK, 1)).alias("_ok"))
    chains = per_strike.groupBy(*EXPIRY, "TYPE").agg(
        F.sum("_n").alias("n_quotes"), F.count("STRIKE").alias("n_strikes"),
        F.min("STRIKE").alias("min_strike"), F.max("STRIKE").alias("max_strike"),
        F.min("_lo").alias("min_iv"), F.max("_hi").alias("max_iv"), F.sum("_ok").alias("_ok"))
    return chains.withColumn("ok_share", F.col("_ok") / F.col("n_quotes")).drop("_ok")


def atm_vol_term_structure(valued: DataFrame) -> DataFrame:
    """At-the-money IV per expiry: mean IV at the strike nearest the spot (lower on a tie)."""
    per_strike = _ok(valued).groupBy(*EXPIRY, "STRIKE").agg(
        F.min(F.abs(F.col("STRIKE") - F.col("UNDLY_PRICE"))).alias("_dist"),
        F.avg("IV").alias("_iv"), F.first("DTE").alias("_dte"))
    best = per_strike.groupBy(*EXPIRY).agg(
        F.min(F.struct("_dist", "STRIKE", "_iv", "_dte")).alias("b"))
    return best.select(*EXPIRY, F.col("b._dte").cast("int").alias("DTE"),
                       F.col("b.STRIKE").alias("atm_strike"), F.col("b._iv").alias("atm_iv"))


def vol_skew_25_delta(valued: DataFrame, target: float = 0.25) -> DataFrame:
    """25-delta risk reversal per expiry: call IV minus put IV at a quarter delta."""
    per = _ok(valued).groupBy(*EXPIRY, "TYPE", "STRIKE").agg(
        F.avg("IV").alias("_iv"),
        F.avg(F.col("DELTA") / (F.col("POS_SIZE") * F.col("MULTIPLIER"))).alias("_ud"))
    is_c, is_p = F.col("TYPE") == "C", F.col("TYPE") == "P"
    best = per.groupBy(*EXPIRY).agg(
        F.min(F.when(is_c, F.struct(F.abs(F.col("_ud") - target).alias("d"),
                                    F.col("STRIKE").alias("k"), F.col("_iv").alias("iv")))).alias("c"),
        F.min(F.when(is_p, F.struct(F.abs(F.col("_ud") + target).alias("d"),
                                    F.col("STRIKE").alias("k"), F.col("_iv").alias("iv")))).alias("p"))
    return (best.where(F.col("c.k").isNotNull() & F.col("p.k").isNotNull())
            .select(*EXPIRY, F.col("c.k").alias("call_strike"), F.col("p.k").alias("put_strike"),
                    F.col("c.iv").alias("call_iv"), F.col("p.iv").alias("put_iv"),
                    (F.col("c.iv") - F.col("p.iv")).alias("risk_reversal")))


MONEYNESS_EDGES = (0.0, 0.8, 0.9, 0.97, 1.03, 1.1, 1.2)
DTE_EDGES = (0, 8, 31, 91, 181, 366)


def _bucket(x, edges):
    out = F.lit(None)
    for e in edges:
        out = F.when(x >= F.lit(e), F.lit(e)).otherwise(out)
    return out


def moneyness_dte_grid(valued: DataFrame) -> DataFrame:
    """Quote counts and mean ok IV on a moneyness x time-to-expiry grid."""
    v = valued.where((F.col("UNDLY_PRICE") > 0) & (F.col("DTE") >= 0))
    m = F.col("STRIKE") / F.col("UNDLY_PRICE")
    v = v.withColumns({"m_lo": _bucket(m, MONEYNESS_EDGES).cast("double"),
                       "dte_lo": _bucket(F.col("DTE"), DTE_EDGES).cast("int")})
    v = v.where(F.col("m_lo").isNotNull())
    return v.groupBy("underlying", "TYPE", "m_lo", "dte_lo").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.avg(F.when(F.col("IV_STATUS") == OK, F.col("IV"))).alias("mean_iv"))


def top_vega_quotes(valued: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest-vega quotes per underlying and trade date; identical rows count once.

    ``dense_rank`` over the ranking keys followed by every other column gives
    identical rows one shared rank and distinct rows distinct ranks, so no
    full-row DISTINCT shuffle is needed. Spark applies the rank filter as a
    per-partition group limit before the shuffle, so only about k rows per
    group and task cross the network.
    """
    ok = _ok(valued)
    keys = [F.col("VEGA").desc(), F.col("quote_id").asc(), F.col("RF_RATE").asc()]
    rest = [F.col(c).asc() for c in ok.columns if c not in ("underlying", "TRADE_DT", "VEGA", "quote_id", "RF_RATE")]
    w = Window.partitionBy("underlying", "TRADE_DT").orderBy(*keys, *rest)
    ranked = ok.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    once = ranked.dropDuplicates(["underlying", "TRADE_DT", "rank"])
    return once.select("underlying", "TRADE_DT", F.col("rank").cast("int"), "quote_id",
                       "EXP_DT", "TYPE", "STRIKE", "VEGA")


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def smile_quadratic_fit(valued: DataFrame) -> DataFrame:
    """Least-squares IV = a + b·x + c·x² per expiry, x = ln(K/S).

    Points are first summed per distinct x (which also counts the distinct
    x values), then per expiry into the nine sums of the normal equations,
    solved in closed form. At the solution the residual sum of squares is
    sum(IV²) − θ·t, so the error needs no second pass over the rows.
    """
    pts = _ok(valued).where((F.col("STRIKE") > 0) & (F.col("UNDLY_PRICE") > 0)).withColumn(
        "_x", F.log(F.col("STRIKE") / F.col("UNDLY_PRICE")))
    per_x = pts.groupBy(*EXPIRY, "_x").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("IV").alias("_y"), F.sum(F.col("IV") * F.col("IV")).alias("_yy"),
        F.first("DTE").alias("_dte"))
    x, n, y = F.col("_x"), F.col("_n"), F.col("_y")
    sums = per_x.groupBy(*EXPIRY).agg(
        F.sum("_n").alias("n_points"), F.count(F.lit(1)).alias("_nx"), F.first("_dte").alias("DTE"),
        F.sum(n * x).alias("s1"), F.sum(n * x * x).alias("s2"), F.sum(n * x * x * x).alias("s3"),
        F.sum(n * x * x * x * x).alias("s4"), F.sum(y).alias("t0"), F.sum(x * y).alias("t1"),
        F.sum(x * x * y).alias("t2"), F.sum("_yy").alias("yy"))
    sums = sums.where(F.col("_nx") >= 3)
    nn, s1, s2, s3, s4, t0, t1, t2 = (F.col("n_points").cast("double"), *(F.col(c) for c in
                                      ("s1", "s2", "s3", "s4", "t0", "t1", "t2")))
    det = _det3(nn, s1, s2, s1, s2, s3, s2, s3, s4)
    coef = sums.withColumns({
        "a": _det3(t0, s1, s2, t1, s2, s3, t2, s3, s4) / det,
        "b": _det3(nn, t0, s2, s1, t1, s3, s2, t2, s4) / det,
        "c": _det3(nn, s1, t0, s1, s2, t1, s2, s3, t2) / det,
    })
    sse = F.greatest(F.col("yy") - (F.col("a") * t0 + F.col("b") * t1 + F.col("c") * t2), F.lit(0.0))
    return coef.select(*EXPIRY, F.col("DTE").cast("int").alias("DTE"), "n_points", "a", "b", "c",
                       F.sqrt(sse / nn).alias("rmse"))


TAUS = (30, 91, 182)
MONEYNESS_POINTS = (0.9, 1.0, 1.1)


def vol_surface_interpolation(fits: DataFrame, taus=TAUS, points=MONEYNESS_POINTS) -> DataFrame:
    """IV at fixed maturities and moneyness from each day's fitted smiles.

    For each target maturity the bracketing expiries (largest DTE at or below,
    smallest at or above) are picked with one conditional ``max``/``min`` per
    day; total variance is interpolated linearly in DTE between them.
    """
    f = fits.select("underlying", "TRADE_DT", "DTE", "a", "b", "c").withColumn(
        "tau", F.explode(F.array(*[F.lit(int(t)) for t in taus])))
    fit = F.struct(F.col("DTE").alias("d"), "a", "b", "c")
    br = f.groupBy("underlying", "TRADE_DT", "tau").agg(
        F.max(F.when(F.col("DTE") <= F.col("tau"), fit)).alias("lo"),
        F.min(F.when(F.col("DTE") >= F.col("tau"), fit)).alias("hi"))
    br = br.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    br = br.withColumn("m", F.explode(F.array(*[F.lit(float(m)) for m in points])))
    x = F.log(F.col("m"))

    def var(side):
        s = F.col(f"{side}.a") + F.col(f"{side}.b") * x + F.col(f"{side}.c") * x * x
        return s * s * F.col(f"{side}.d") / 365.0

    dlo, dhi, tau = F.col("lo.d"), F.col("hi.d"), F.col("tau")
    w = F.when(dlo == dhi, var("lo")).otherwise(
        var("lo") + (var("hi") - var("lo")) * (tau - dlo) / (dhi - dlo))
    out = br.withColumn("_w", w)
    iv = F.when(F.col("_w") >= 0, F.sqrt(F.col("_w") * 365.0 / tau))
    return out.select("underlying", "TRADE_DT", F.col("tau").cast("int"), "m", iv.alias("iv"))


# ---------------------------------------------------------------- SVI

def svi_smile_calibration(valued: DataFrame) -> DataFrame:
    """Raw SVI total-variance smile per expiry (underlying, trade date, expiry).

    Points are k = ln(K/F) with the forward F = S·e^((r−q)T) and total
    variance w = IV²·T of ok quotes. Points are first reduced to one per
    distinct k (mean w, with the count as weight; a weighted fit to the means
    is the same least-squares problem as the fit to every row), so an expiry
    becomes one row with a point per strike and forward, bounded by the strike
    grid whatever the number of quotes. Many expiries are fitted together.
    """
    t = F.col("DTE") / 365.0
    fwd = F.col("UNDLY_PRICE") * F.exp((F.col("RF_RATE") - F.col("DIV_RATE")) * t)
    pts = (_ok(valued).where((F.col("STRIKE") > 0) & (F.col("UNDLY_PRICE") > 0) & (F.col("DTE") > 0))
           .select(*EXPIRY, F.col("DTE"), F.log(F.col("STRIKE") / fwd).alias("k"),
                   (F.col("IV") * F.col("IV") * t).alias("w")))
    pts = pts.groupBy(*EXPIRY, "DTE", "k").agg(F.avg("w").alias("w"), F.count(F.lit(1)).alias("n"),
                                                 F.sum(F.col("w") * F.col("w")).alias("w2"))
    smiles = pts.groupBy(*EXPIRY, "DTE").agg(F.collect_list(F.struct("k", "w", "n", "w2")).alias("_p"))

    def fit(batches):
        for batch in batches:
            fits = fit_smiles(*(list(batch[c]) for c in ("k", "w", "n", "w2")))
            yield batch[[*EXPIRY, "DTE"]].join(fits)

    return smiles.select(*EXPIRY, "DTE", "_p.k", "_p.w", "_p.n", "_p.w2").mapInPandas(
        fit, "underlying string, TRADE_DT date, EXP_DT date, DTE int, n_points long, a double, "
             "b double, rho double, m double, sigma double, rmse_w double, converged boolean")


# ---------------------------------------------------------------- reference SQL

VALUED = f"WITH RECURSIVE {_s.valued_ctes(False)}"

CHAIN_SUMMARY_SQL = f"""{VALUED}
SELECT underlying, TRADE_DT, EXP_DT, TYPE, count(*) AS n_quotes, count(DISTINCT STRIKE) AS n_strikes,
       min(STRIKE) AS min_strike, max(STRIKE) AS max_strike, min(IV) AS min_iv, max(IV) AS max_iv,
       avg(CASE WHEN IV_STATUS = 'ok' THEN 1e0 ELSE 0e0 END) AS ok_share
FROM valued GROUP BY ALL"""

ATM_TERM_SQL = f"""atm AS (
  SELECT underlying, TRADE_DT, EXP_DT, DTE, STRIKE AS atm_strike, iv AS atm_iv FROM (
    SELECT *, row_number() OVER (PARTITION BY underlying, TRADE_DT, EXP_DT ORDER BY dist, STRIKE) AS rn_
    FROM (SELECT underlying, TRADE_DT, EXP_DT, STRIKE, min(abs(STRIKE - UNDLY_PRICE)) AS dist,
                 avg(IV) AS iv, CAST(min(DTE) AS INTEGER) AS DTE
          FROM valued WHERE IV_STATUS = 'ok' GROUP BY ALL) s) t
  WHERE rn_ = 1
)"""

ATM_VOL_TERM_STRUCTURE_SQL = f"{VALUED}, {ATM_TERM_SQL} SELECT * FROM atm"

VOL_SKEW_25_DELTA_SQL = f"""{VALUED},
per AS (
  SELECT underlying, TRADE_DT, EXP_DT, TYPE, STRIKE, avg(IV) AS iv,
         avg(DELTA / (POS_SIZE * MULTIPLIER)) AS ud
  FROM valued WHERE IV_STATUS = 'ok' GROUP BY ALL
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY underlying, TRADE_DT, EXP_DT
                                               ORDER BY abs(ud - 0.25e0), STRIKE) AS rn_
                 FROM per WHERE TYPE = 'C') t WHERE rn_ = 1
), p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY underlying, TRADE_DT, EXP_DT
                                               ORDER BY abs(ud + 0.25e0), STRIKE) AS rn_
                 FROM per WHERE TYPE = 'P') t WHERE rn_ = 1
)
SELECT c.underlying, c.TRADE_DT, c.EXP_DT, c.STRIKE AS call_strike, p.STRIKE AS put_strike,
       c.iv AS call_iv, p.iv AS put_iv, c.iv - p.iv AS risk_reversal
FROM c JOIN p USING (underlying, TRADE_DT, EXP_DT)"""

MONEYNESS_DTE_GRID_SQL = f"""{VALUED},
b AS (
  SELECT *, CASE WHEN m >= 1.2 THEN 1.2e0 WHEN m >= 1.1 THEN 1.1e0 WHEN m >= 1.03 THEN 1.03e0
                 WHEN m >= 0.97 THEN 0.97e0 WHEN m >= 0.9 THEN 0.9e0 WHEN m >= 0.8 THEN 0.8e0
                 WHEN m >= 0 THEN 0e0 END AS m_lo,
            CAST(CASE WHEN DTE >= 366 THEN 366 WHEN DTE >= 181 THEN 181 WHEN DTE >= 91 THEN 91
                      WHEN DTE >= 31 THEN 31 WHEN DTE >= 8 THEN 8 ELSE 0 END AS INTEGER) AS dte_lo
  FROM (SELECT *, STRIKE / UNDLY_PRICE AS m FROM valued WHERE UNDLY_PRICE > 0 AND DTE >= 0) t
)
SELECT underlying, TYPE, m_lo, dte_lo, count(*) AS n_quotes,
       avg(CASE WHEN IV_STATUS = 'ok' THEN IV END) AS mean_iv
FROM b WHERE m_lo IS NOT NULL GROUP BY ALL"""

TOP_VEGA_QUOTES_SQL = f"""{VALUED},
d AS (SELECT DISTINCT {_s.VALUED_COLS} FROM valued WHERE IV_STATUS = 'ok'),
r AS (SELECT *, row_number() OVER (PARTITION BY underlying, TRADE_DT ORDER BY VEGA DESC, quote_id, RF_RATE) AS rk
      FROM d)
SELECT underlying, TRADE_DT, CAST(rk AS INTEGER) AS rank, quote_id, EXP_DT, TYPE, STRIKE, VEGA
FROM r WHERE rk <= 5"""

SMILE_FIT_SQL = """fits AS (
  SELECT *,
    (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det AS a,
    (n * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det AS b,
    (n * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)) / det AS c
  FROM (
    SELECT *, n * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det
    FROM (SELECT underlying, TRADE_DT, EXP_DT, CAST(min(DTE) AS INTEGER) AS DTE, count(*) AS n_points,
                 CAST(count(*) AS DOUBLE) AS n, count(DISTINCT x) AS nx,
                 sum(x) AS s1, sum(x * x) AS s2, sum(x * x * x) AS s3, sum(x * x * x * x) AS s4,
                 sum(IV) AS t0, sum(x * IV) AS t1, sum(x * x * IV) AS t2
          FROM pts GROUP BY underlying, TRADE_DT, EXP_DT) s
    WHERE nx >= 3) d
), fitted AS (
  SELECT f.underlying, f.TRADE_DT, f.EXP_DT, f.DTE, f.n_points, f.a, f.b, f.c,
         sqrt(avg((f.a + f.b * p.x + f.c * p.x * p.x - p.IV) * (f.a + f.b * p.x + f.c * p.x * p.x - p.IV))) AS rmse
  FROM fits f JOIN pts p USING (underlying, TRADE_DT, EXP_DT)
  GROUP BY ALL
)"""

POINTS_SQL = """pts AS (
  SELECT underlying, TRADE_DT, EXP_DT, DTE, IV, ln(STRIKE / UNDLY_PRICE) AS x
  FROM valued WHERE IV_STATUS = 'ok' AND STRIKE > 0 AND UNDLY_PRICE > 0
)"""

SMILE_QUADRATIC_FIT_SQL = f"""{VALUED}, {POINTS_SQL}, {SMILE_FIT_SQL}
SELECT underlying, TRADE_DT, EXP_DT, DTE, n_points, a, b, c, rmse FROM fitted"""

VOL_SURFACE_INTERPOLATION_SQL = f"""{VALUED}, {POINTS_SQL}, {SMILE_FIT_SQL},
taus AS (SELECT * FROM (VALUES (30), (91), (182)) t(tau)),
ms AS (SELECT * FROM (VALUES (0.9e0), (1.0e0), (1.1e0)) t(m)),
lo AS (
  SELECT * FROM (SELECT f.*, t.tau, row_number() OVER (PARTITION BY f.underlying, f.TRADE_DT, t.tau
                                                       ORDER BY f.DTE DESC) AS rn_
                 FROM fitted f JOIN taus t ON f.DTE <= t.tau) x WHERE rn_ = 1
), hi AS (
  SELECT * FROM (SELECT f.*, t.tau, row_number() OVER (PARTITION BY f.underlying, f.TRADE_DT, t.tau
                                                       ORDER BY f.DTE) AS rn_
                 FROM fitted f JOIN taus t ON f.DTE >= t.tau) x WHERE rn_ = 1
), pts2 AS (
  SELECT lo.underlying, lo.TRADE_DT, lo.tau, ms.m,
         lo.DTE AS dlo, hi.DTE AS dhi,
         power(lo.a + lo.b * ln(ms.m) + lo.c * ln(ms.m) * ln(ms.m), 2) * lo.DTE / 365e0 AS wlo,
         power(hi.a + hi.b * ln(ms.m) + hi.c * ln(ms.m) * ln(ms.m), 2) * hi.DTE / 365e0 AS whi
  FROM lo JOIN hi USING (underlying, TRADE_DT, tau) CROSS JOIN ms
), w AS (
  SELECT *, CASE WHEN dlo = dhi THEN wlo ELSE wlo + (whi - wlo) * (tau - dlo) / (dhi - dlo) END AS wt FROM pts2
)
SELECT underlying, TRADE_DT, CAST(tau AS INTEGER) AS tau, m,
       CASE WHEN wt >= 0 THEN sqrt(wt * 365e0 / tau) END AS iv
FROM w"""
