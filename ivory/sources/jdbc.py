"""JDBC sink and reader.

Each task writes its partition over its own connection; ``num_partitions``
caps the number of concurrent connections (Spark coalesces to it) and
``batchsize`` sets rows per insert batch. Connection properties such as
``user``, ``password`` and ``driver`` pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SAVE_MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, num_partitions: int | None = None,
               batchsize: int | None = None) -> None:
    """Write ``df`` to ``table`` at ``url`` with the given save mode."""
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}, not {mode!r}")
    props = dict(properties or {})
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    if batchsize:
        props["batchsize"] = str(batchsize)
    df.write.mode(mode).jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
