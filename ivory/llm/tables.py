"""Tables that the corpus operators read, and those they keep between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ivory.sources.tables import read_table
from ivory.sources.workspace import materialise

BENCHMARK = "benchmark"
DOCUMENTS = "documents"
EMBEDDINGS = "embeddings"
PAGES = "pages"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DOCUMENTS)


__all__ = ["BENCHMARK", "DOCUMENTS", "EMBEDDINGS", "PAGES", "documents", "materialise"]
