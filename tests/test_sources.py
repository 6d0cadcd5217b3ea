"""Vendor file readers, the command line and table writers, on small files
written by the tests (all rows are made up for the tests)."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ivory import jobs
from ivory.plans import cli, loads
from ivory.plans.pipeline import REQUIRED_QUOTE_COLUMNS, VALUED_COLUMNS, valued_from_raw
from ivory.sources.tables import read_inputs, table_path
from ivory.sources.csv import dividends_table, read_dividends_csv, read_quotes_csv, read_rates_csv


def _write(path, text, newline="\n"):
    with open(path, "w", newline="") as f:
        f.write(text.replace("\n", newline))
    return str(path)


QUOTES = """quote_id,underlying,trade_dt,exp_dt,opt_type,undly_price,strike,mid,src_file,extra
1,QVX,20190102,20190201,C,2500.00, 2500,59.60,"eod/a,b.csv",x
2,QVX,20190102,20190201,P,2500.00,2400,"23,40",eod/a.csv,
3,QVX,20190230,20190201,C,2500.00,2400,1.5,"eod/""q"".csv",
4,QVX,,20190201, C,,2400,abc,eod/a.csv,
"""


def test_quote_csv_reads_text_as_written(spark, tmp_path):
    df = read_quotes_csv(spark, _write(tmp_path / "q.csv", QUOTES))
    assert "extra" in df.columns and all(t == "string" for _, t in df.dtypes)
    rows = {r.quote_id: r for r in df.collect()}
    assert rows["1"].strike == " 2500" and rows["1"].src_file == "eod/a,b.csv"
    assert rows["2"].mid == "23,40" and rows["2"].extra is None
    assert rows["3"].src_file == 'eod/"q".csv'
    assert rows["4"].trade_dt is None and rows["4"].opt_type == " C" and rows["4"].undly_price is None


RATES = """Date,WeekDay,ON,1W,1M,2M,3M,6M,12M
03.01.2019,Th,,,2.51,,2.71,2.86,3.01
2.1.2019,We,2.35,2.40,2.50,"2,60",2.70,2.85,3.00
"""


def test_rate_csv_maps_headers_and_fills(spark, tmp_path):
    df = read_rates_csv(spark, _write(tmp_path / "r.csv", RATES))
    assert df.columns == ["rate_date", "week_day", "r_on", "r_1w", "r_1m", "r_2m", "r_3m", "r_6m", "r_12m"]
    raw = {r.rate_date: r for r in df.collect()}
    assert raw["2.1.2019"].r_2m == "2,60" and raw["03.01.2019"].r_on is None
    from ivory.operators.clean import clean_rate_curve
    curve = {str(r.Date): r for r in clean_rate_curve(df).collect()}
    assert curve["2019-01-03"].r_on == 2.35 and curve["2019-01-03"].WeekDay == "Th"
    assert curve["2019-01-02"].r_2m is None  # decimal comma is unreadable and nothing earlier fills it


def test_dividend_csv_trims_header_and_crlf(spark, tmp_path):
    path = _write(tmp_path / "d.csv", "Date;Value \nDec 31, 2019;0.018\nDec 31, 2018;0.021\n", "\r\n")
    df = read_dividends_csv(spark, path)
    assert df.columns == ["Date", "Value"]
    assert sorted((r.Date, r.Value) for r in df.collect()) == [("Dec 31, 2018", "0.021"), ("Dec 31, 2019", "0.018")]
    from ivory.operators.clean import normalize_dividends
    assert sorted(tuple(r) for r in normalize_dividends(dividends_table(df)).collect()) == [(2018, 0.021), (2019, 0.018)]


def _chain_files(tmp_path):
    lines = ["quote_id,underlying,trade_dt,exp_dt,opt_type,undly_price,strike,mid"]
    for i in range(40):
        lines.append(f"{i},QVX,20190102,20190201,C,2500,{2000 + 25 * i},{max(0.5, 500 - 25 * i + 40)}")
    q = _write(tmp_path / "quotes.csv", "\n".join(lines) + "\n")
    r = _write(tmp_path / "rates.csv", "Date,WeekDay,ON,1W,1M,2M,3M,6M,12M\n02.01.2019,We,2.3,2.4,2.5,2.6,2.7,2.8,3.0\n")
    d = _write(tmp_path / "divs.csv", "Date;Value \nDec 31, 2019;0.018\n", "\r\n")
    return q, r, d


def test_cli_writes_valued_table_and_honours_modes(spark, tmp_path):
    q, r, d = _chain_files(tmp_path)
    out = str(tmp_path / "valued")
    args = ["--quotes", q, "--rates", r, "--dividends", d, "--output", out]
    cli.main(args, spark=spark)
    cli.main(args, spark=spark)
    first = spark.read.parquet(out)
    assert first.count() == 40 and first.columns == list(VALUED_COLUMNS)
    assert dict(first.dtypes)["quote_id"] == "bigint" and dict(first.dtypes)["TRADE_DT"] == "date"
    cli.main(args + ["--mode", "append"], spark=spark)
    assert spark.read.parquet(out).count() == 80


def test_cli_fails_before_writing_on_missing_column(spark, tmp_path):
    q, r, d = _chain_files(tmp_path)
    bad = _write(tmp_path / "bad.csv", "quote_id,underlying,trade_dt\n1,QVX,20190102\n")
    out = tmp_path / "never"
    with pytest.raises(ValueError, match="missing required column"):
        cli.main(["--quotes", bad, "--rates", r, "--dividends", d, "--output", str(out)], spark=spark)
    assert not out.exists()


def test_partitioned_write_replaces_only_written_dates(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    quotes, rates, dividends = read_inputs(spark, folder)
    valued = valued_from_raw(quotes, rates, dividends)
    target = str(tmp_path / "by_date")
    loads.write_valued_by_trade_date(valued, target)
    dates = loads.trade_dates(quotes)
    loads.write_valued_by_trade_date(valued_from_raw(loads.quotes_on_dates(quotes, dates[:2]), rates, dividends),
                                     target, dates=dates[:2])
    back = loads.read_valued_table(spark, target)
    assert back.columns == list(VALUED_COLUMNS)
    assert back.count() == valued.count()
    assert back.exceptAll(valued.select(*VALUED_COLUMNS)).count() == 0


def test_incremental_load_resumes_without_loss_or_repeats(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    quotes, rates, dividends = read_inputs(spark, folder)
    args = dict(target=str(tmp_path / "t"), state_path=str(tmp_path / "s"), dates_per_batch=1)
    assert loads.incremental_quote_load(spark, quotes, rates, dividends, max_batches=1, **args) == 1
    # a stop inside the next batch: its partition is written again on resume
    loads.incremental_quote_load(spark, quotes, rates, dividends, **args)
    loads.incremental_quote_load(spark, quotes, rates, dividends, **args)
    back = loads.read_valued_table(spark, str(tmp_path / "t"))
    expected = valued_from_raw(quotes, rates, dividends).select(*VALUED_COLUMNS)
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0


def test_upsert_merges_to_latest_records(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    from ivory.operators.records import latest_quote_revision
    quotes, rates, dividends = read_inputs(spark, folder)
    cut = quotes.select(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early = quotes.where(F.unix_micros("received_at") <= cut)
    late = quotes.where(F.unix_micros("received_at") > cut)
    state = str(tmp_path / "u")
    for batch in (late, early, late):  # out of order, and one batch twice
        loads.merge_quote_batch(spark, batch, rates, dividends, state)
    back = loads.read_valued_table(spark, f"{state}/valued")
    expected = valued_from_raw(latest_quote_revision(quotes), rates, dividends).select(*VALUED_COLUMNS)
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0
    parts = {r["_td"] for r in spark.read.parquet(f"{state}/latest").select("_td").distinct().collect()}
    days = {d.strftime("d%Y%m%d") for d in loads.trade_dates(quotes)}
    assert "none" in parts and parts - {"none"} <= days  # texts that name no date share one partition


def test_loads_leave_no_rows_on_dates_that_lost_theirs(spark, data_root, tmp_path):
    quotes, rates, dividends = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    first = loads.trade_dates(quotes)[0]
    one_day = loads.quotes_on_dates(quotes, [first])
    args = dict(dates=[first], target=str(tmp_path / "valued"), state_path=str(tmp_path / "done"))
    loads.incremental_quote_load(spark, one_day, rates, dividends, **args)
    none_left = one_day.withColumn("mid", F.lit("0"))
    assert loads.incremental_quote_load(spark, none_left, rates, dividends, **args) == 0
    assert loads.incremental_quote_load(spark, none_left, rates, dividends, reload=True, **args) == 1
    assert loads.read_valued_table(spark, args["target"]).count() == 0

    state = str(tmp_path / "upsert")
    loads.merge_quote_batch(spark, one_day, rates, dividends, state)
    moved = one_day.withColumns({"trade_dt": F.lit("20190301"), "received_at": F.col("received_at") + F.expr("INTERVAL 9 DAYS")})
    loads.merge_quote_batch(spark, moved, rates, dividends, state)
    latest = spark.read.parquet(f"{state}/latest")
    assert latest.count() == one_day.select("quote_id").distinct().count()
    assert loads.read_valued_table(spark, f"{state}/valued").where(F.col("TRADE_DT") == F.lit(first)).count() == 0


def test_replaced_dates_are_emptied_without_keeping_quotes(spark, tmp_path, monkeypatch):
    def valued(*rows):
        empty = [None] * (len(VALUED_COLUMNS) - 3)
        return spark.createDataFrame([(i, "QVX", day, *empty) for i, day in rows], loads.VALUED_SCHEMA)

    first, second, third = (datetime.date(2019, 1, d) for d in (2, 3, 4))
    path = str(tmp_path / "valued")
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *_: pytest.fail("quotes were kept"))
    loads.replace_dates(valued((1, first), (2, second), (3, third)), path, [first, second, third])
    loads.replace_dates(valued((4, first)), path, [first, second])
    assert sorted(r.quote_id for r in loads.read_valued_table(spark, path).collect()) == [3, 4]


def test_upsert_merges_only_what_valuing_needs(spark, tmp_path, monkeypatch):
    needed = {"received_at", *REQUIRED_QUOTE_COLUMNS}
    quote = spark.range(8).select(
        *[F.col("id").cast("string").alias(c) for c in (*REQUIRED_QUOTE_COLUMNS, "bid", "src_file")],
        F.timestamp_seconds("id").alias("received_at"))
    for name in ("option_quotes", "rate_curves", "dividend_yields"):
        quote.write.parquet(table_path(str(tmp_path), name))
    merged = []
    monkeypatch.setattr(loads, "merge_quote_batch", lambda spark, batch, *_: merged.append(set(batch.columns)))
    monkeypatch.setattr(loads, "read_valued_table", lambda *_: None)
    jobs.upsert_quote_revisions(spark, str(tmp_path))
    assert merged == [needed] * 5
