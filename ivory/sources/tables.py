"""A folder of Parquet tables, one ``<name>.parquet`` per table.

The readers select nothing themselves: Catalyst prunes columns and pushes
filters into each scan from the plan that uses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

QUOTES = "option_quotes"
RATES = "rate_curves"
DIVIDENDS = "dividend_yields"
POSITIONS = "option_positions"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_inputs(spark: SparkSession, folder: str):
    """(quotes, rates, dividends) from a folder of Parquet tables."""
    return tuple(read_table(spark, folder, n) for n in (QUOTES, RATES, DIVIDENDS))
