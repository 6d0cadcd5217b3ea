"""Readers for the vendor text files.

Every column is read as text, exactly as written (white space included);
an empty field reads as NULL. Typing happens later, in
``ivory.operators.clean``, where malformed values become NULL instead of
failing the scan. A path may name one file or a folder of files; a file whose
header differs from the others fails the job rather than mixing up columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Published header of the rate file, mapped to the table's column names.
RATE_HEADER = {"Date": "rate_date", "WeekDay": "week_day", "ON": "r_on", "1W": "r_1w",
               "1M": "r_1m", "2M": "r_2m", "3M": "r_3m", "6M": "r_6m", "12M": "r_12m"}


def _reader(spark: SparkSession, sep: str = ","):
    return (spark.read.option("header", True).option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("inferSchema", False).option("enforceSchema", False).option("mode", "PERMISSIVE"))


def read_quotes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comma-separated quote files with a header row; columns named by the header."""
    return _reader(spark).csv(path)


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rate-curve file; published tenor headers become ``r_on`` .. ``r_12m``.

    Columns are matched by header name, so their order in the file does not
    matter; unknown columns pass through under their own names.
    """
    raw = _reader(spark).csv(path)
    return raw.select(*[F.col(f"`{c}`").alias(RATE_HEADER.get(c.strip(), c)) for c in raw.columns])


def read_dividends_csv(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon-separated dividend file; header names are trimmed (``Value `` -> ``Value``)."""
    raw = _reader(spark, ";").csv(path)
    return raw.select(*[F.col(f"`{c}`").alias(c.strip()) for c in raw.columns])


def dividends_table(scanned: DataFrame) -> DataFrame:
    """Scanned dividend file (Date, Value) under the table's names (div_date, div_value)."""
    return scanned.withColumnsRenamed({"Date": "div_date", "Value": "div_value"})
