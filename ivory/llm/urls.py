"""Allow or block URLs: by rules where one fits, otherwise by a model of how URLs look.

The model is a gradient-boosted tree classifier over lexical features. It learns
from URLs whose verdict is known.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ivory.llm.tables import materialise

#: The trees are fitted to about so many labelled rows, or to all if there are fewer. A label of which few
#: would be drawn gives ``LEAST_SAMPLE`` rows, or all it has. Suffix statistics count all labelled rows.
SAMPLE_URLS = 20_000
LEAST_SAMPLE = 200
TREES = 20
DEPTH = 4
#: Suffix statistics count so many imagined URLs of average verdict, which keeps rare suffixes near the mean.
PRIOR_URLS = 10

FEATURES = ("url_length", "host_length", "path_depth", "host_depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "is_secure", "suffix_blocked", "suffix_share")


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def covers(self) -> Column:
        host = F.col("host")
        return (host == self.host) | host.endswith("." + self.host)

    def fits(self) -> Column:
        return self.covers() & F.col("path").startswith(self.path)


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for a null URL or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(url, parts, 2)})


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, or null."""
    longest = sorted(rules, key=lambda rule: (-len(rule.text), rule.text))
    pick = [F.when(rule.fits(), F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in longest]
    return pages.withColumn("_fit", F.coalesce(*pick)).withColumns(
        {"rule": F.col("_fit.rule"), "rule_verdict": F.col("_fit.verdict")}).drop("_fit")


def is_blocked(rules: Sequence[Rule]) -> Column:
    """What the rules say of a URL, as far as they do: 1 for blocked, 0 for not, null for nothing.

    A rule that blocks one section of a host leaves the rest of the host alone.
    """
    spared = [rule.covers() for rule in rules if rule.verdict == "block" and rule.path != "/"]
    return F.when(F.col("rule").isNotNull(), (F.col("rule_verdict") == "block").cast("double")).when(
        functools.reduce(operator.or_, spared, F.lit(False)), 0.0)


def _count(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{pattern}]", "")).cast("double")


def with_features(pages: DataFrame) -> DataFrame:
    """Add what can be read off a URL itself, and ``suffix``, the last two labels of its host."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    length = F.greatest(F.length(url), F.lit(1)).cast("double")

    def share(character: Column) -> Column:
        return (length - F.length(F.replace(url, character, F.lit("")))) / length

    characters = F.array_distinct(F.split(F.when(url != "", url), ""))
    entropy = F.aggregate(characters, F.lit(0.0), lambda sum_, c: sum_ - F.when(
        c != "", share(c) * F.log2(share(c))).otherwise(0.0))
    return pages.withColumns({
        "url_length": length, "host_length": F.length(host).cast("double"),
        "path_depth": _count(path, "/"), "host_depth": _count(host, "."), "hyphens": _count(url, r"\-"),
        "digit_ratio": _count(url, "0-9") / length, "entropy": F.coalesce(entropy, F.lit(0.0)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "is_secure": url.startswith("https:").cast("double"),
        "suffix": F.substring_index(host, ".", -2)})


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to each row of ``pages``.

    The longest fitting rule decides; the model judges URLs without one. It
    learns from those that ``is_blocked`` labels. Where these all have one label
    or there are none, nothing can be learned and URLs without a rule are
    allowed. Existing columns of these names are replaced, all others kept.
    Repeated rows are judged alike, and an empty table stays empty.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    # Held together, the rows' own columns can't clash with what is worked out on the way.
    ruled = with_rule(with_parts(pages.select("url", F.struct(*kept).alias("page"))), rules)
    labelled = ruled.select("url", "host", "path", is_blocked(rules).alias("label")).where("label IS NOT NULL")
    known = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).first()
    columns = [F.col("page")[c].alias(c) for c in kept] + [F.col(c) for c in ("host", "path", "rule")]
    if not known["n"] or known["blocked"] in (0, known["n"]):
        return ruled.select(*columns, F.coalesce("rule_verdict", F.lit("allow")).alias("verdict"))
    average = known["blocked"] / known["n"]
    suffixes = materialise(with_features(labelled).groupBy("suffix").agg(
        ((F.sum("label") + PRIOR_URLS * average) / (F.count("*") + PRIOR_URLS)).alias("suffix_blocked"),
        (F.count("*") / known["n"]).alias("suffix_share")), "suffixes")
    share = {label: min(1.0, max(SAMPLE_URLS / known["n"], LEAST_SAMPLE / n))
             for label, n in ((1.0, known["blocked"]), (0.0, known["n"] - known["blocked"]))}
    sample = with_features(materialise(labelled.sampleBy("label", share, seed=1), "url-sample"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def assembled(urls: DataFrame) -> DataFrame:
        return assembler.transform(urls.join(suffixes, "suffix", "left").fillna(
            {"suffix_blocked": average, "suffix_share": 0.0}))

    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(assembled(sample).select("features", "label"))
    guessed = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.transform(assembled(with_features(ruled))).select(
        *columns, F.coalesce("rule_verdict", guessed).alias("verdict"))
