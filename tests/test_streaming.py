"""Streaming jobs over landing folders written by the tests (made-up records)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ivory.plans.pipeline import VALUED_COLUMNS, valued_from_raw
from ivory.sources.tables import read_inputs
from ivory.streaming import quotes as sq

SCHEMA = ("quote_id long, underlying string, trade_dt string, exp_dt string, opt_type string, "
          "undly_price string, strike string, bid string, ask string, mid string, volume long, "
          "open_interest long, received_at timestamp, src_file string")


def _rec(qid, und, trade, recv, mid="1.0"):
    return (qid, und, trade, "20200117", "C", "100", "100", "0.9", "1.1", mid, 1, 1,
            dt.datetime.fromisoformat(recv), "eod/f.csv")


def _land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_hourly_counts_survive_restart(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = [_rec(1, "QVX", "20200102", "2020-01-02 21:10:00"), _rec(2, "QVX", "20200102", "2020-01-02 21:50:00"),
             _rec(3, "ABC", "20200101", "2020-01-02 22:05:00")]
    second = [_rec(4, "QVX", "20200102", "2020-01-02 21:59:59"), _rec(4, "QVX", "20200102", "2020-01-02 21:59:59"),
              _rec(5, "ABC", "20200102", "2020-01-02 22:30:00")]
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, first)
    sq.run_quote_counts_hourly(sq.quote_stream(spark, landing, schema), table, ckpt)
    _land(spark, landing, second)
    sq.run_quote_counts_hourly(sq.quote_stream(spark, landing, schema), table, ckpt)
    sq.run_quote_counts_hourly(sq.quote_stream(spark, landing, schema), table, ckpt)  # nothing new
    got = {(r.underlying, r.window_start.hour): (r.n_records, r.n_late)
           for r in sq.read_quote_counts_hourly(spark, table).collect()}
    assert got == {("QVX", 21): (4, 0), ("ABC", 22): (2, 1)}


def test_dedup_stream_drops_copies_keeps_revisions(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    a = _rec(1, "QVX", "20200102", "2020-01-02 21:00:00")
    b = _rec(1, "QVX", "20200102", "2020-01-03 09:00:00", mid="1.2")  # a revision
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, [a, a])
    sq.run_dedup(sq.quote_stream(spark, landing, schema), table, ckpt)
    _land(spark, landing, [a, b, b])
    sq.run_dedup(sq.quote_stream(spark, landing, schema), table, ckpt)
    got = sorted((r.quote_id, r.mid) for r in sq.read_dedup(spark, table, schema).collect())
    assert got == [(1, "1.0"), (1, "1.2")]


def test_stored_keys_do_not_pass_through_the_driver(spark, capsys):
    records = spark.createDataFrame([_rec(1, "QVX", "20200102", "2020-01-02 21:00:00"),
                                     _rec(2, "QVX", "20200102", "2020-01-02 21:00:00")], SCHEMA)
    # The join would be broadcast for its size alone.
    new = sq.not_stored(records, records.where("quote_id = 1"))
    new.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r.quote_id for r in new.collect()] == [2]


def test_dedup_stream_keeps_a_new_record_that_comes_days_late(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], SCHEMA).schema
    late = _rec(2, "QVX", "20200102", "2020-01-02 21:00:00")
    _land(spark, landing, [_rec(1, "QVX", "20200110", "2020-01-10 21:00:00")])
    sq.run_dedup(sq.quote_stream(spark, landing, schema), table, ckpt)
    for _ in range(2):
        _land(spark, landing, [late])
        sq.run_dedup(sq.quote_stream(spark, landing, schema), table, ckpt)
    assert sorted(r.quote_id for r in sq.read_dedup(spark, table, schema).collect()) == [1, 2]


def test_late_drop_discards_records_behind_the_watermark(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, [_rec(1, "QVX", "20200110", "2020-01-10 21:00:00"),
                           _rec(2, "QVX", "20200101", "2020-01-10 21:00:01")])
    sq.run_late_drop(sq.quote_stream(spark, landing, schema), table, ckpt)
    # Next batch: 20200101 is now more than three days behind 20200110 and is dropped;
    # 20200109 is within the delay and counts.
    _land(spark, landing, [_rec(3, "QVX", "20200101", "2020-02-20 08:00:00"),
                           _rec(4, "QVX", "20200109", "2020-01-11 08:00:00")])
    sq.run_late_drop(sq.quote_stream(spark, landing, schema), table, ckpt)
    got = {(str(r.TRADE_DT), r.n_records) for r in sq.read_late_drop(spark, table).collect()}
    assert got == {("2020-01-10", 1), ("2020-01-01", 1), ("2020-01-09", 1)}


def test_valued_stream_equals_batch_valuation(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    quotes, rates, dividends = read_inputs(spark, folder)
    landing = str(tmp_path / "in")
    micros = F.unix_micros("received_at")
    cut = quotes.select(F.percentile_approx(micros, 0.5)).first()[0]
    quotes.where(micros <= cut).coalesce(1).write.mode("append").parquet(landing)
    base = dict(raw=str(tmp_path / "raw"), result=str(tmp_path / "valued"), checkpoint=str(tmp_path / "ck"))
    sq.run_valued_quotes(sq.quote_stream(spark, landing, quotes.schema), rates, dividends, **base)
    quotes.where(micros > cut).coalesce(1).write.mode("append").parquet(landing)
    sq.run_valued_quotes(sq.quote_stream(spark, landing, quotes.schema), rates, dividends, **base)
    got = sq.read_valued_quotes(spark, base["result"])
    expected = valued_from_raw(quotes, rates, dividends).select(*VALUED_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
