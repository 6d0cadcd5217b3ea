"""Loading valued quotes into tables: partitioned writes, resumable
incremental loads and upserts of revised records.

All three keep the valued table partitioned by TRADE_DT. A trade date is a
unit of recomputation: the chain rule counts quotes within one trade date,
so valuing any set of whole dates gives exactly the rows a full run gives
for them. Rewrites use dynamic partition overwrite, touching only the dates
they write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ivory.functions import sqlref as _s
from ivory.functions.parse import parse_yyyymmdd
from ivory.operators.clean import STANDARD
from ivory.operators.records import LATEST_QUOTE_REVISION_SQL as _LATEST
from ivory.operators.records import latest_quote_revision
from ivory.plans.pipeline import VALUED_COLUMNS, valued_from_raw
from ivory.sources.files import path_exists, read_partitioned, write_partitioned
from ivory.sources.workspace import checkpoint_root

VALUED_SCHEMA = T.StructType([
    T.StructField(c, {"quote_id": T.LongType(), "underlying": T.StringType(), "TRADE_DT": T.DateType(),
                      "EXP_DT": T.DateType(), "TYPE": T.StringType(), "POS_SIZE": T.IntegerType(),
                      "MULTIPLIER": T.IntegerType(), "DTE": T.IntegerType(),
                      "IV_STATUS": T.StringType()}.get(c, T.DoubleType()))
    for c in VALUED_COLUMNS
])


def read_valued_table(spark: SparkSession, path: str) -> DataFrame:
    """A valued table written by the functions here, in its canonical column order."""
    return read_partitioned(spark, path, VALUED_SCHEMA)


def _date_texts(dates) -> list[str]:
    return [d.strftime("%Y%m%d") for d in dates]


def quotes_on_dates(quotes: DataFrame, dates) -> DataFrame:
    """Quote records of the given trade dates.

    A date parses from exactly one eight-digit text, so the filter is an
    ``IN`` on the raw text column, which the Parquet scan evaluates itself.
    """
    return quotes.where(F.col("trade_dt").isin(_date_texts(dates)))


def write_valued_by_trade_date(valued: DataFrame, path: str, dates=None) -> None:
    """Write valued quotes partitioned by TRADE_DT, replacing only the dates written.

    With ``dates``, exactly those are replaced; one without rows is emptied.
    """
    if dates is None:
        write_partitioned(valued.select(*VALUED_COLUMNS), path)
    else:
        replace_dates(valued.where(F.col("TRADE_DT").isin(list(dates))), path, dates)


def trade_dates(quotes: DataFrame) -> list:
    """Distinct parseable trade dates, ascending (one value per calendar day)."""
    rows = (quotes.select(parse_yyyymmdd("trade_dt").alias("d")).where(F.col("d").isNotNull())
            .distinct().orderBy("d").collect())
    return [r.d for r in rows]


def _finished_dates(spark: SparkSession, state_path: str) -> set:
    if not path_exists(spark, state_path):
        return set()
    return {r.TRADE_DT for r in spark.read.parquet(state_path).select("TRADE_DT").collect()}


def incremental_quote_load(spark: SparkSession, quotes: DataFrame, rates: DataFrame,
                           dividends: DataFrame, target: str, state_path: str, dates=None,
                           dates_per_batch: int = 64, max_batches: int | None = None,
                           convention: str = STANDARD, reload: bool = False) -> int:
    """Value and load quotes a batch of trade dates at a time; resumable.

    ``state_path`` records finished dates (one small file per batch, written
    after the batch's partitions are committed). A run skips finished dates
    and starts with the first unfinished one; if a run stopped inside a
    batch, that batch's dates are simply written again, replacing whatever
    partial output they had. With ``reload``, finished dates are loaded again.
    A date whose records all drop is left without rows. ``max_batches`` stops
    after that many batches.
    Returns the number of batches written.
    """
    wanted = sorted(dates) if dates is not None else trade_dates(quotes)
    done = set() if reload else _finished_dates(spark, state_path)
    todo = [d for d in wanted if d not in done]
    written = 0
    for i in range(0, len(todo), dates_per_batch):
        if max_batches is not None and written >= max_batches:
            break
        batch = todo[i:i + dates_per_batch]
        valued = valued_from_raw(quotes_on_dates(quotes, batch), rates, dividends, convention)
        replace_dates(valued, target, batch)
        marks = spark.createDataFrame([(d,) for d in batch], "TRADE_DT date")
        marks.coalesce(1).write.mode("append").parquet(state_path)
        written += 1
    return written


# ---------------------------------------------------------------- upserts

def latest_records(records: DataFrame) -> DataFrame:
    """The latest record per quote_id (greatest received_at)."""
    return latest_quote_revision(records)


def partition_key(trade_dt):
    """Partition value for a raw trade_dt: one per date, and ``none`` for all texts that name no date."""
    return F.when(parse_yyyymmdd(trade_dt).isNotNull(), F.concat(F.lit("d"), trade_dt)).otherwise("none")


def merge_quote_batch(spark: SparkSession, batch: DataFrame, rates: DataFrame, dividends: DataFrame,
                      state_dir: str, convention: str = STANDARD) -> None:
    """Merge a batch of raw records into the latest-record and valued tables.

    ``state_dir/latest`` holds the latest record of every quote_id,
    partitioned by trade date; ``state_dir/valued`` holds the
    valued quotes of those records, partitioned by TRADE_DT.

    The affected trade dates are the batch's own and those of any stored
    record sharing a quote_id with it (a quote_id-only semi-join, so the
    rest of the table is not read). Those partitions are rebuilt from their
    stored rows plus the batch, and the valued rows of those dates are
    recomputed from the rebuilt records, so chains that gain or lose quotes
    through a revision are re-evaluated. Merging the same batch twice, or
    batches out of order, leaves the same tables.
    """
    latest_path, valued_path = f"{state_dir}/latest", f"{state_dir}/valued"
    batch = batch.withColumn("_td", partition_key(F.col("trade_dt")))
    have = path_exists(spark, latest_path)
    if have:
        stored = spark.read.schema(batch.schema).parquet(latest_path)
        touched = stored.join(batch.select("quote_id").distinct(), "quote_id", "left_semi").select("_td")
        parts = [r._td for r in batch.select("_td").union(touched).distinct().collect()]
        old = stored.where(F.col("_td").isin(parts))
        merged = latest_records(old.unionByName(batch.select(*old.columns)))
        # The merge reads the partitions it is about to replace, so its result
        # is materialised first and the lineage to the old files is cut.
        checkpoint_root(spark)
        merged = merged.checkpoint(eager=True)
    else:
        parts = [r._td for r in batch.select("_td").distinct().collect()]
        merged = latest_records(batch)
    (merged.hint("rebalance", "_td").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_td").parquet(latest_path))
    if have:  # a revision may have moved all records of a date to another one
        left = {r._td for r in merged.select("_td").distinct().collect()}
        _empty_partitions(merged.schema, latest_path, "_td", [part for part in parts if part not in left])
    current = spark.read.schema(batch.schema).parquet(latest_path).where(F.col("_td").isin(parts)).drop("_td")
    dates = [r.d for r in current.select(parse_yyyymmdd("trade_dt").alias("d"))
             .where(F.col("d").isNotNull()).distinct().collect()]
    moved = [r.d for r in spark.createDataFrame([(part[1:],) for part in parts], "t string")
             .select(parse_yyyymmdd("t").alias("d")).where(F.col("d").isNotNull()).collect()]
    replace_dates(valued_from_raw(current, rates, dividends, convention), valued_path, sorted({*dates, *moved}))


def _stored_partitions(spark: SparkSession, path: str) -> set:
    """Partition values (``TRADE_DT=...`` folder names) present under ``path``."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = set()
    for st in fs.listStatus(hp):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("TRADE_DT="):
            out.add(name.split("=", 1)[1])
    return out


def _empty_partitions(schema: T.StructType, path: str, column: str, values: list) -> None:
    """Remove the rows of single partitions of the Parquet table at ``path``.

    Overwriting a static partition with no rows empties it. The table is a
    temporary catalog entry over the path, and dropping it keeps the files.
    """
    if not values:
        return
    spark = SparkSession.getActiveSession()
    table, empty = (f"ivory_{kind}_{os.urandom(6).hex()}" for kind in ("stored", "empty"))
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)
    rest = T.StructType([f for f in schema.fields if f.name != column])
    spark.createDataFrame([], rest).createOrReplaceTempView(empty)
    try:
        cols = ", ".join(f"`{f.name}`" for f in rest.fields)
        for value in values:
            text = str(value).replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{text}') SELECT {cols} FROM {empty}")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(empty)


def _files_of_dates(spark: SparkSession, path: str, dates) -> set:
    """The files that hold the stored rows of ``dates``."""
    stored = _stored_partitions(spark, path) if path_exists(spark, path) else set()
    folders = [f"{path}/TRADE_DT={d}" for d in dates if d.isoformat() in stored]
    rest = T.StructType([f for f in VALUED_SCHEMA if f.name != "TRADE_DT"])
    return set(spark.read.schema(rest).parquet(*folders).inputFiles()) if folders else set()


def replace_dates(valued: DataFrame, path: str, dates) -> None:
    """Replace the valued rows of ``dates``; a date left without rows is emptied.

    Writing a date replaces all its files. So a date got no rows if it still
    has a file from before, and the quotes need not be kept to find that out.
    """
    spark = valued.sparkSession
    before = _files_of_dates(spark, path, dates)
    write_partitioned(valued.select(*VALUED_COLUMNS), path)
    if before:
        left = {os.path.basename(os.path.dirname(f)) for f in before & _files_of_dates(spark, path, dates)}
        _empty_partitions(VALUED_SCHEMA, path, "TRADE_DT", [d for d in dates if f"TRADE_DT={d}" in left])


# ---------------------------------------------------------------- reference SQL


VALUED_BY_TRADE_DATE_SQL = f"WITH RECURSIVE {_s.valued_ctes(False)} SELECT {_s.VALUED_COLS} FROM valued"
UPSERT_QUOTE_REVISIONS_SQL = (
    f"WITH RECURSIVE latest_quotes_ AS ({_LATEST}), "
    + _s.valued_ctes(False).replace("FROM option_quotes", "FROM latest_quotes_")
    + f" SELECT {_s.VALUED_COLS} FROM valued")
