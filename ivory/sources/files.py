"""Parquet table sinks: whole-table writes and trade-date partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARTITION_COLUMN = "TRADE_DT"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a whole table to ``path`` (``overwrite`` or ``append``)."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str = PARTITION_COLUMN) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds.

    Dynamic partition overwrite: partitions the frame has no rows for are
    left exactly as they were. The ``rebalance`` hint clusters rows by the
    partition column (few files per date) and lets adaptive execution split
    a date too large for one task and merge small ones, without a sampling
    pass over the data.
    """
    (df.hint("rebalance", column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     column: str = PARTITION_COLUMN) -> DataFrame:
    """Read a partitioned table back with its own column order and types."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])
