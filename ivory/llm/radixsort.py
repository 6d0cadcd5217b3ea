"""Distributed radix sort of integer keys, from the least significant digit up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivory.llm.tables import materialise

#: Most bits of a key that one pass sorts by.
DIGIT_BITS = 16
#: Rows whose order one task keeps, about.
BLOCK_ROWS = 250_000
SIGN = -(2**63)


def radix_ranks(rows: DataFrame, descending: dict[str, bool]) -> DataFrame:
    """``rows`` with ``rank``, their place from 1 on in the order of their integer keys.

    ``descending`` names the key columns, the most important first, and tells of
    each whether high values come first. Keys must not be NULL. Rows equal in all
    keys get successive ranks; an empty table stays empty.

    Each pass is a stable counting sort by one digit of the composite key. Blocks
    of neighbouring rows count their digits, running totals over digits and
    blocks tell where a block's rows with some digit begin, and every row moves to
    its place. Tasks hold one block each, whatever the values, and only counts
    are ranked across blocks.
    """
    limits = rows.agg(*[f(name) for name in descending for f in (F.min, F.max)]).first()
    # The first order doesn't matter: places number the rows of each task.
    number = F.monotonically_increasing_id()
    rows = materialise(rows.select("*", F.shiftright(number, 33).alias("block"), number.alias("place")), "radix-sort")
    for i, name in reversed(list(enumerate(descending))):
        low, high = limits[2 * i] or 0, limits[2 * i + 1] or 0
        # A range too wide for a signed number is taken as it is, with the order of unsigned ones.
        offset = F.col(name) - F.lit(low) if high + SIGN < low else F.col(name).bitwiseXOR(F.lit(SIGN))
        bits = min(64, (high - low).bit_length())
        passes = -(-bits // DIGIT_BITS)
        width = -(-bits // max(passes, 1))
        for shift in range(0, passes * width, width or 1):
            digit = F.shiftrightunsigned(offset, shift).bitwiseAND(F.lit((1 << width) - 1))
            rows = materialise(_counting_sort(rows, -digit if descending[name] else digit), "radix-sort")
    return _counting_sort(rows, F.lit(0)).withColumn("rank", F.col("place") + 1).drop("block", "place")


def _counting_sort(rows: DataFrame, digit: Column) -> DataFrame:
    """Give rows new places in the order of ``digit``; those with the same digit keep their order."""
    columns = [c for c in rows.columns if c not in ("block", "place")]
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    totals = counts.groupBy("digit").agg(F.sum("n").alias("total"))
    # One row per digit, of which there are few.
    totals = totals.select("digit", (F.sum("total").over(Window.orderBy("digit")) - F.col("total")).alias("smaller"))
    upto = F.sum("n").over(Window.partitionBy("digit").orderBy("block"))
    starts = counts.select("digit", "block", (upto - F.col("n")).alias("earlier")).join(totals, "digit")
    nth = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
    moved = rows.withColumn("nth", nth).join(starts, ["digit", "block"]).withColumn(
        "place", F.col("smaller") + F.col("earlier") + F.col("nth") - 1)
    return moved.select(*columns, F.floor(F.col("place") / BLOCK_ROWS).alias("block"), "place")
