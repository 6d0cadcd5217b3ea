"""Record hygiene, quality, arbitrage, surface, time-series and position jobs
against their reference SQL, plus the approximate sketches against exact
answers."""

import os

import pytest
from pyspark.sql import functions as F

from ivory import jobs
from ivory.operators import arbitrage, quality, records, surface


def test_iv_quantiles_within_rank_error(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    est = {(r.underlying, r.p): r.iv_q for r in jobs.approx_iv_quantiles(spark, path).collect()}
    ivs = (jobs.value_quotes(spark, path).where(F.col("IV_STATUS") == "ok")
           .groupBy("underlying").agg(F.sort_array(F.collect_list("IV")).alias("v")).collect())
    assert ivs
    for row in ivs:
        v, n = row.v, len(row.v)
        for p in (0.05, 0.25, 0.5, 0.75, 0.95):
            q = est[(row.underlying, p)]
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks, (row.underlying, p)
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), (row.underlying, p)


def test_distinct_contracts_within_five_percent(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    est = {r.underlying: r.n_contracts for r in jobs.approx_distinct_contracts(spark, path).collect()}
    exact = (jobs.prepare_quotes(spark, path).select("underlying", "EXP_DT", "TYPE", "STRIKE").distinct()
             .groupBy("underlying").count().collect())
    assert exact and len(exact) == len(est)
    for r in exact:
        assert abs(est[r.underlying] - r["count"]) <= 0.05 * r["count"], r.underlying


def test_quarantine_partitions_every_record(spark, data_root):
    path = os.path.join(data_root, "odd")
    quotes = spark.read.parquet(os.path.join(path, "option_quotes.parquet"))
    bad, good = quality.quarantine_bad_quotes(quotes)
    assert bad.count() + good.count() == quotes.count()
    assert set(good.columns) == set(quotes.columns)


def test_drop_audit_never_rises_except_at_rates(spark, data_root):
    path = os.path.join(data_root, "odd")
    rows = jobs.drop_reason_audit(spark, path).collect()
    by = {}
    for r in rows:
        by.setdefault(r.underlying, {})[r.stage] = r.rows
    for u, st in by.items():
        assert set(st) == set(quality.STAGES), u
        assert st["read"] >= st["mid"] and st["rates"] >= st["dividends"] >= st["chains"], u


def test_svi_recovers_a_known_smile(spark):
    # Made-up smile: quotes priced exactly on a raw SVI total-variance curve,
    # with repeated strikes, so the fit must give the parameters back.
    import math as m
    a, b, rho, mm, sig = 0.02, 0.15, -0.4, 0.05, 0.2
    t = 183 / 365.0
    rows = []
    for i, k in enumerate([x / 20.0 for x in range(-12, 13)]):
        w = a + b * (rho * (k - mm) + m.sqrt((k - mm) ** 2 + sig * sig))
        iv = m.sqrt(w / t)
        strike = 100.0 * m.exp(k)
        for copy in range(1 + i % 3):
            rows.append(("QVX", "C", strike, 100.0, 0.0, 0.0, 183, iv, "ok"))
    df = spark.createDataFrame(rows, "underlying string, TYPE string, STRIKE double, UNDLY_PRICE double, "
                                     "RF_RATE double, DIV_RATE double, DTE int, IV double, IV_STATUS string")
    df = df.withColumns({"TRADE_DT": F.to_date(F.lit("2020-01-02")), "EXP_DT": F.to_date(F.lit("2020-07-03"))})
    fit = surface.svi_smile_calibration(df).collect()
    assert len(fit) == 1
    r = fit[0]
    assert r.n_points == len(rows)
    assert r.rmse_w < 1e-6
    assert (r.a, r.b, r.rho, r.m, r.sigma) == pytest.approx((a, b, rho, mm, sig), rel=1e-3, abs=1e-4)


def test_latest_revision_and_chain_filter_on_hot_keys(spark):
    from ivory.operators import chains
    # Made-up records: one id re-sent many times, one revised, one chain far larger than the rest.
    recs = [(1, "2020-01-02 21:00:00", "a")] * 500 + [(1, "2020-01-05 09:00:00", "b"), (2, "2020-01-02 21:00:00", "c")]
    df = spark.createDataFrame(recs, "quote_id long, received_at string, mid string").withColumn(
        "received_at", F.to_timestamp("received_at"))
    latest = {r.quote_id: r.mid for r in records.latest_quote_revision(df).collect()}
    assert latest == {1: "b", 2: "c"}
    rows = [("QVX", "2020-01-02", 30, "C")] * 1000 + [("ABC", "2020-01-02", 30, "C")] * 39 \
        + [("ABC", "2020-01-02", 30, None)] * 40 + [("ABC", "2020-01-02", None, "P")] * 45
    q = spark.createDataFrame(rows, "underlying string, TRADE_DT string, DTE int, TYPE string")
    kept = chains.chain_depth_filter(q).groupBy("underlying", "TYPE").count().collect()
    assert {(r.underlying, r.TYPE, r["count"]) for r in kept} == {("QVX", "C", 1000), ("ABC", None, 40)}


QUOTE = ("quote_id long, underlying string, trade_dt string, exp_dt string, opt_type string, undly_price string, "
         "strike string, bid string, ask string, mid string, volume long, open_interest long, received_at timestamp, "
         "src_file string")


def test_stale_mids_read_only_the_columns_they_need(spark, tmp_path, capsys):
    spark.createDataFrame([], QUOTE).write.parquet(str(tmp_path / "quotes"))
    quality.stale_mid_detection(spark.read.parquet(str(tmp_path / "quotes"))).explain()
    plan = capsys.readouterr().out
    assert "received_at" in plan and not any(c in plan for c in ("src_file", "open_interest", "bid"))


def test_quarantine_writes_each_part_without_sorting(spark, tmp_path, monkeypatch):
    """Spark sorts what it writes with ``partitionBy``, whole file splits at a time."""
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.partitionBy", None)
    # Made-up records: a valid one, its copy, and one whose strike is no number.
    rows = [(i, "QVX", "20200102", "20200201", "C", "100", strike) for i, strike in ((1, "90"), (1, "90"), (2, "x"))]
    quotes = spark.createDataFrame([(*r, None, None, "5", None, None, None, "f") for r in rows], QUOTE)
    stored = quality.write_quarantine(quotes, str(tmp_path / "out"))
    assert sorted((r.quote_id, r.valid, r.reason) for r in stored.collect()) == [
        (1, True, None), (1, True, None), (2, False, "strike")]
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"valid=true", "valid=false"}
