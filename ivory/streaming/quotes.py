"""Streaming jobs over quote records as they arrive.

The source is a folder that delivered quote files land in (Parquet, the
quote table's schema); ``max_files_per_trigger`` bounds a micro-batch. Every
job keeps a checkpoint, and every sink is idempotent per micro-batch: a
batch replayed after a failure rewrites exactly what it wrote before. A
restart therefore resumes without loss or repeats.

Hourly counts are taken in each micro-batch alone and summed when read, so the
stream keeps no state however long it runs. The watermarked counts run in
update mode and land in a changelog table, one folder per micro-batch holding
the keys that batch changed with their new totals; readers take each key's row
from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ivory.functions.parse import parse_yyyymmdd, utc_date
from ivory.operators.clean import STANDARD
from ivory.plans.loads import VALUED_COLUMNS, partition_key, read_valued_table
from ivory.plans.pipeline import valued_from_raw
from ivory.sources.files import path_exists, write_partitioned


def quote_stream(spark: SparkSession, landing: str, schema: T.StructType,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame over quote files landing in ``landing``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def _run(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- changelog sink

def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str, keys, schema: T.StructType) -> DataFrame:
    """Current totals of a changelog table: each key's row from its latest batch."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    log = spark.read.schema(full).parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return (log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .drop("_r", "batch").select(*[f.name for f in schema.fields]))


# ---------------------------------------------------------------- hourly counts

HOURLY_SCHEMA = T.StructType([
    T.StructField("underlying", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n_records", T.LongType()), T.StructField("n_late", T.LongType())])


def quote_counts_hourly(records: DataFrame) -> DataFrame:
    """Records per underlying and UTC arrival hour; late = trade date before the arrival date."""
    late = parse_yyyymmdd("trade_dt") < utc_date("received_at")
    return (records.groupBy("underlying", F.window("received_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count(F.when(late, 1)).alias("n_late"))
            .select("underlying", F.col("w.start").alias("window_start"), "n_records", "n_late"))


def run_quote_counts_hourly(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Store each micro-batch's counts under its own id; a replayed batch replaces them."""
    write = _changelog_writer(table)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write(quote_counts_hourly(batch), batch_id))
    return _run(writer, available_now)


def read_quote_counts_hourly(spark: SparkSession, table: str) -> DataFrame:
    """Totals over all micro-batches stored so far."""
    return (spark.read.schema(HOURLY_SCHEMA).parquet(table).groupBy("underlying", "window_start")
            .agg(F.sum("n_records").alias("n_records"), F.sum("n_late").alias("n_late")))


# ---------------------------------------------------------------- dedup

RECORD = ["quote_id", "received_at"]


def not_stored(new: DataFrame, stored: DataFrame) -> DataFrame:
    """The records of ``new`` that ``stored`` lacks.

    Stored keys are a small part of their files but not few, so both sides are
    shuffled and no task gets all keys.
    """
    return new.join(stored.select(*RECORD).hint("merge"), RECORD, "left_anti").select(new.columns)


def _new_records_writer(table: str):
    """Write a micro-batch's records that no other batch has stored, by arrival day and batch.

    Copies share ``received_at``, so only the stored records of the batch's own
    days are read. A replayed batch replaces what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(RECORD).withColumns(
            {"_day": utc_date("received_at"), "_batch": F.lit(batch_id).cast("long")})
        if path_exists(spark, table):
            days = [row["_day"] for row in new.select("_day").distinct().collect()]
            stored = spark.read.schema(new.schema).parquet(table).where(
                F.col("_day").isin(days) & (F.col("_batch") != batch_id))
            new = not_stored(new, stored)
        (new.hint("rebalance", "_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_day", "_batch").parquet(table))

    return write


def run_dedup(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Store each record (quote_id and received_at) once, however late it or its copies arrive."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_new_records_writer(table))
    return _run(writer, available_now)


def read_dedup(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table).select(schema.names)


# ---------------------------------------------------------------- late drop

LATE_SCHEMA = T.StructType([
    T.StructField("underlying", T.StringType()), T.StructField("TRADE_DT", T.DateType()),
    T.StructField("n_records", T.LongType())])


def late_drop_counts(stream: DataFrame, delay: str = "3 days") -> DataFrame:
    """Records per underlying and trade date; records more than ``delay`` behind the
    latest trade date seen are discarded by the watermark."""
    typed = (stream.withColumn("TRADE_DT", parse_yyyymmdd("trade_dt")).where(F.col("TRADE_DT").isNotNull())
             .withColumn("_event", F.col("TRADE_DT").cast("timestamp")))
    return (typed.withWatermark("_event", delay).groupBy("underlying", "_event")
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select("underlying", F.to_date("_event").alias("TRADE_DT"), "n_records"))


def run_late_drop(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    writer = (late_drop_counts(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_changelog_writer(table)))
    return _run(writer, available_now)


def read_late_drop(spark: SparkSession, table: str) -> DataFrame:
    return read_changelog(spark, table, ("underlying", "TRADE_DT"), LATE_SCHEMA)


# ---------------------------------------------------------------- valued quotes

def _valuing_writer(raw: str, result: str, schema: T.StructType, rates: DataFrame,
                    dividends: DataFrame, convention: str):
    stored = T.StructType(schema.fields + [T.StructField("_td", T.StringType()),
                                           T.StructField("_batch", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Arrived records, partitioned by trade date then micro-batch: a
        # replayed batch replaces exactly its own partitions, and valuing a
        # date reads only that date's folders.
        (batch.withColumns({"_td": partition_key(F.col("trade_dt")), "_batch": F.lit(batch_id).cast("long")})
         .hint("rebalance", "_td").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_td", "_batch").parquet(raw))
        records = spark.read.schema(stored).parquet(raw)
        touched = [r["_td"] for r in records.where((F.col("_batch") == batch_id) & (F.col("_td") != "none"))
                   .select("_td").distinct().collect()]
        if not touched:
            return
        arrived = records.where(F.col("_td").isin(touched)).drop("_td", "_batch")
        valued = valued_from_raw(arrived, rates, dividends, convention)
        write_partitioned(valued.select(*VALUED_COLUMNS), result)
    return write


def run_valued_quotes(stream: DataFrame, rates: DataFrame, dividends: DataFrame, raw: str,
                      result: str, checkpoint: str, available_now: bool = True,
                      convention: str = STANDARD):
    """Value records as they arrive, re-valuing each trade date a batch touches.

    Each micro-batch is stored under ``raw`` (partitioned by trade date and
    batch); then every trade date the batch brings records for is valued
    again from all records of that date so far and its partition of
    ``result`` is replaced. A chain that reaches the
    minimum late enters with all its rows, and nothing is dropped for
    lateness. Records only ever add rows to a chain, so a date never loses
    its partition.
    """
    schema = stream.schema
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_valuing_writer(raw, result, schema, rates, dividends, convention)))
    return _run(writer, available_now)


def read_valued_quotes(spark: SparkSession, result: str) -> DataFrame:
    return read_valued_table(spark, result)
