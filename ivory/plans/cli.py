"""Command line: raw text files to valued quotes in a database table.

    spark-submit -m ivory.plans.cli \\
        --quotes quotes/ --rates rates.csv --dividends dividends.csv \\
        --url jdbc:postgresql://host/db --table valued_quotes \\
        --property user=etl --property password=... --mode overwrite

``--output PATH`` writes a Parquet table instead of a JDBC table. Inputs
are checked (files exist, required columns present) before anything is
written; a failed check ends the job with an error and writes nothing.
"""

from __future__ import annotations

import argparse
import functools
import sys

from pyspark.sql import DataFrame, SparkSession

from ivory.operators.chains import MIN_CHAIN_ROWS
from ivory.operators.clean import LITERAL, STANDARD
from ivory.plans.pipeline import check_inputs, valued_from_raw
from ivory.sources.csv import dividends_table, read_dividends_csv, read_quotes_csv, read_rates_csv
from ivory.sources.files import write_table
from ivory.sources.jdbc import write_jdbc


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ivory", description="Value European option quotes.")
    p.add_argument("--quotes", required=True, help="quote CSV file or folder (comma-separated, header)")
    p.add_argument("--rates", required=True, help="rate-curve CSV file (comma-separated, header)")
    p.add_argument("--dividends", required=True, help="dividend-yield file (semicolon-separated, header)")
    p.add_argument("--url", help="JDBC URL of the target database")
    p.add_argument("--table", help="target table name for --url")
    p.add_argument("--property", action="append", default=[], metavar="KEY=VALUE",
                   help="JDBC connection property, repeatable (user, password, driver, ...)")
    p.add_argument("--output", help="write a Parquet table at this path instead of JDBC")
    p.add_argument("--mode", default="overwrite", choices=("overwrite", "append"))
    p.add_argument("--convention", default=STANDARD, choices=(STANDARD, LITERAL))
    p.add_argument("--min-chain", type=int, default=MIN_CHAIN_ROWS)
    return p


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)


def main(argv=None, spark: SparkSession | None = None) -> DataFrame:
    args = build_parser().parse_args(argv)
    if bool(args.output) == bool(args.url):
        raise SystemExit("give either --output or --url with --table")
    if args.url and not args.table:
        raise SystemExit("--url needs --table")
    props = {}
    for kv in args.property:
        if "=" not in kv:
            raise SystemExit(f"--property expects KEY=VALUE, got {kv!r}")
        k, v = kv.split("=", 1)
        props[k] = v
    spark = spark or SparkSession.builder.appName("ivory").getOrCreate()
    for path in (args.quotes, args.rates, args.dividends):
        if not _exists(spark, path):
            raise FileNotFoundError(path)
    quotes = read_quotes_csv(spark, args.quotes)
    rates = read_rates_csv(spark, args.rates)
    dividends = dividends_table(read_dividends_csv(spark, args.dividends))
    check_inputs(quotes, rates, dividends)
    valued = valued_from_raw(quotes, rates, dividends, args.convention, args.min_chain)
    if args.output:
        sink = functools.partial(write_table, path=args.output, mode=args.mode)
    else:
        sink = functools.partial(write_jdbc, url=args.url, table=args.table, mode=args.mode,
                                 properties=props)
    sink(valued)
    return valued


if __name__ == "__main__":
    main(sys.argv[1:])
