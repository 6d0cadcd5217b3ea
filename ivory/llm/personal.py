"""Find personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns find what is certain. Loose ones propose further spans, on
which labelers vote: the span's shape, gazetteers, the words before it and the
characters around it. Expectation-maximisation estimates from the votes alone
how far each labeler can be trusted, and a classifier trained on its estimates
decides which of the loose spans count.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ivory.llm.tables import materialise

KINDS = ("email", "ip", "card", "phone")

#: Possessive repeats and look-behinds only keep long runs from being scanned again and again. A
#: card is a whole run of digits, single spaces and hyphens between them, of the right length.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Addresses spelled out with "at" and "dot" in brackets, and phone numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?[(\[]dot[)\]] ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}

CONTEXT = 30
#: Words before a span that speak for its kind, and words that speak for another kind of number.
WORDS_FOR = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|from)\b",
    "card": r"(?i)\b(?:card|credit|visa|mastercard|amex|payment|pay)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|contact)\b",
}
WORDS_AGAINST = r"(?i)\b(?:version|release|isbn|issn|order|invoice|item|ref|part|no|id)\b[.:# ]*$"
#: Endings of common mail hosts, and the digits that card numbers and North American area codes begin with.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
#: The usual way to write a value of the kind.
SHAPE = {
    "email": r"^[A-Za-z0-9][^@\[(]*[A-Za-z0-9] ?[@\[(]",
    "ip": r"^(?:(?:0|[1-9][0-9]*)(?:\.|$)){4}",
    "card": r"^(?:[0-9]+|[0-9]{4}(?:[ -][0-9]{2,6})+)$",
    "phone": r"^\+?[0-9 ]*(?:\([0-9]+\))?[0-9]*(?:[ .-][0-9]+)*$",
}
LABELERS = ("shape", "gazetteer", "context", "surroundings")
EM_STEPS = 50


def _matches(text: Column, pattern: str) -> Column:
    """Each match with the length of the text since the one before and the characters around it."""
    gaps = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda match, i: F.struct(
        F.length(gaps[i]).alias("gap"), match.alias("match"), F.right(gaps[i], F.lit(CONTEXT)).alias("before"),
        F.left(gaps[i + 1], F.lit(1)).alias("after")))
    return F.when(text.rlike(pattern), found)


def _holds(kind: str, match: Column) -> Column:
    """What a strict pattern can't check: parts up to 255, the check digit, 9 to 15 digits."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


PATTERNS = {(kind, strict): pattern for strict, group in ((True, STRICT), (False, LOOSE))
            for kind, pattern in group.items()}


def find_matches(docs: DataFrame) -> DataFrame:
    """The matches of every pattern in each text, as a written table in which ``row`` tells rows apart."""
    text = F.coalesce("text", F.lit(""))
    return materialise(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *[_matches(text, pattern).alias(f"{kind}_{strict}") for (kind, strict), pattern in PATTERNS.items()]), "matches")


def find_spans(matches: DataFrame) -> DataFrame:
    """All strict spans and loose proposals, by ``row``.

    ``start`` and ``end`` (exclusive) count code points. ``strict`` tells the
    two apart; a proposal that overlaps a strict span is left out.
    """
    every = None
    for kind, strict in PATTERNS:
        one = matches.select("row", F.posexplode(f"{kind}_{strict}")).select("row", "pos", "col.*").withColumns(
            {"kind": F.lit(kind), "strict": F.lit(strict), "holds": _holds(kind, F.col("match"))})
        every = one if every is None else every.union(one)
    so_far = Window.partitionBy("row", "kind", "strict").orderBy("pos")
    spans = every.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far)).withColumn(
        "start", F.col("end") - F.length("match")).where("holds")
    in_row = Window.partitionBy("row").orderBy("start", "end")
    ends = F.max(F.when(F.col("strict"), F.col("end"))).over(in_row.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.min(F.when(F.col("strict"), F.col("start"))).over(in_row.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(ends, F.lit(0)) <= F.col("start")) & (F.coalesce(starts, F.col("end")) >= F.col("end"))
    return spans.withColumn("free", free).where("strict OR free").select(
        "row", "kind", "strict", "start", "end", "match", "before", "after")


def with_votes(spans: DataFrame) -> DataFrame:
    """Add each labeler's vote: 1 for personal data, -1 against, 0 for none."""

    def by_kind(patterns: dict[str, str], text: Column) -> Column:
        return F.coalesce(*[F.when(F.col("kind") == kind, text.rlike(pattern)) for kind, pattern in patterns.items()])

    def vote(yes: Column) -> Column:
        return F.when(yes, 1).otherwise(-1)

    before = F.col("before")
    return spans.withColumns({
        "shape": vote(by_kind(SHAPE, F.col("match"))),
        "gazetteer": vote(by_kind(GAZETTEER, F.col("match"))),
        "context": F.when(before.rlike(WORDS_AGAINST), -1).when(by_kind(WORDS_FOR, before), 1).otherwise(0),
        "surroundings": vote(~before.rlike("[A-Za-z0-9]$") & ~F.col("after").rlike("[A-Za-z0-9]"))})


def estimate_truth(patterns: list[Row]) -> list[float]:
    """For each pattern of votes (with its count ``n``), the chance that its spans are personal data.

    Expectation-maximisation: labelers are as reliable as they agree with the
    current estimate, and the estimate weighs their votes by that. It begins
    with the plain majority. Votes of 0 say nothing.
    """
    truth = [min(0.9, max(0.1, 0.5 + sum(row[name] for name in LABELERS) / 8)) for row in patterns]
    for _ in range(EM_STEPS):
        mass = [row["n"] * p for row, p in zip(patterns, truth)]
        rest = [row["n"] * (1 - p) for row, p in zip(patterns, truth)]
        prior = (sum(mass) + 1) / (sum(mass) + sum(rest) + 2)
        odds = [math.log(prior / (1 - prior))] * len(patterns)
        for name in LABELERS:
            rates = []
            for weights in (mass, rest):
                votes = {v: sum(w for row, w in zip(patterns, weights) if row[name] == v) for v in (1, -1)}
                rates.append((votes[1] + 1) / (votes[1] + votes[-1] + 2))
            gain = {1: math.log(rates[0] / rates[1]), -1: math.log((1 - rates[0]) / (1 - rates[1])), 0: 0.0}
            odds = [o + gain[row[name]] for o, row in zip(odds, patterns)]
        truth = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
    return truth


def accepted_spans(spans: DataFrame) -> DataFrame:
    """The strict spans, and those proposals that the trained classifier takes for personal data.

    ``spans`` must be a written table. Only counts of the votes' patterns, a
    few hundred at most, are gathered to learn from.
    """
    voted = with_votes(spans)
    inputs = [*LABELERS, *(f"is_{kind}" for kind in KINDS)]
    flags = {f"is_{kind}": (F.col("kind") == kind).cast("int") for kind in KINDS}
    patterns = voted.withColumns(flags).groupBy(*inputs).agg(F.count("*").alias("n")).orderBy(*inputs).collect()
    if not patterns:
        return spans
    truth = estimate_truth(patterns)
    examples = [(*(float(row[name]) for name in inputs), label, row["n"] * weight)
                for row, p in zip(patterns, truth) for label, weight in ((1.0, p), (0.0, 1 - p))]
    table = spans.sparkSession.createDataFrame(examples, [*inputs, "label", "weight"])
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(
        VectorAssembler(inputCols=inputs, outputCol="features").transform(table))
    score = F.lit(float(model.intercept))
    for name, weight in zip(inputs, model.coefficients.toArray().tolist()):
        score = score + F.col(name) * weight
    return voted.withColumns(flags).where(F.col("strict") | (score > 0)).select(spans.columns)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, with the personal data in its whole text.

    Returns ``doc_id``, the number of strict spans of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (of the strict spans,
    written as in ``spans``) and ``spans``: ``kind:start:end`` of all spans, by
    start and then kind, with commas between. A null text counts as empty.
    """
    matches = find_matches(docs)
    spans = accepted_spans(materialise(find_spans(matches), "spans"))
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    written = F.struct("start", kind.alias("place"), F.concat_ws(":", "kind", "start", "end").alias("span"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.collect_list(spans))["span"])

    found = spans.groupBy("row").agg(
        *[F.count(F.when(F.col("strict") & (F.col("kind") == kind), 1)).alias(f"n_{kind}") for kind in KINDS],
        joined(F.when(F.col("strict"), written)).alias("base"), joined(written).alias("spans"))
    return matches.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))
