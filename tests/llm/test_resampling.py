"""Importance resampling and its radix sort against plain versions, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ivory.llm import radixsort, resampling
from ivory.llm.resampling import Draw


def expected_draw(docs, target, draw):
    def buckets(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, draw.longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % draw.buckets for run in runs]

    found = [(doc_id, *buckets(text)) for doc_id, text in docs]
    s, t = Counter(b for *_, bs in found for b in bs), Counter(b for text in target for b in buckets(text)[1])
    s_all, t_all = s.total() + draw.buckets, t.total() + draw.buckets
    rows = []
    for doc_id, n_words, bs in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in bs) // max(len(bs), 1)
        h = int(hashlib.sha256(f"{draw.seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    ranked = sorted((row for row in rows if row[5] >= draw.least_words), key=lambda row: (-row[3], row[0]))
    for i, row in enumerate(ranked[:draw.percent * len(ranked) // 100]):
        row[4] = i + 1
    return sorted(tuple(row[:5]) for row in rows)


@pytest.mark.parametrize("draw", [Draw(), Draw(longest=3, buckets=50, least_words=3, percent=37, seed=1)])
def test_draw_matches_a_plain_version(spark, draw):
    letters = random.Random(9)
    docs = [(i * 7 - 99, " ".join(letters.choices(["Sun", "moon", "TREE-top", "l’été", "42", "É_x", "sky"], k=letters.randint(0, 60))))
            for i in range(400)] + [(5000, None), (5001, ""), (5002, "Sun " * 5000)]
    target = ["sun sun moon", None, "tree top 42"]
    table = spark.createDataFrame([(*row, "?") for row in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    assert sorted(map(tuple, resampling.resample(table, wanted, draw).collect()), key=lambda r: r[0]) == expected_draw(docs, target, draw)


def test_repeated_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "sun moon sky")] * 3 + [(2, "tree")], "doc_id long, text string")
    draw, nothing = Draw(least_words=2, percent=70), docs.limit(0)
    rows = resampling.resample(docs, nothing, draw).collect()
    assert sorted((r.doc_id, r.rank or 0) for r in rows) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert resampling.resample(nothing, docs, draw).count() == 0


def test_radix_ranks_equal_sorting(spark, monkeypatch):
    monkeypatch.setattr(radixsort, "BLOCK_ROWS", 70)
    draw = random.Random(10)
    ids = [draw.randrange(-(2**63), 2**63) for _ in range(500)] + [-(2**63), 2**63 - 1]
    rows = [(draw.randint(-300, 300), i) for i in ids]
    table = spark.createDataFrame(rows, "score long, id long").repartition(5)
    for down in (True, False):
        found = radixsort.radix_ranks(table, {"score": down, "id": not down}).collect()
        expected = sorted(rows, key=lambda r: (-r[0], r[1]) if down else (r[0], -r[1]))
        assert [(r.score, r.id) for r in sorted(found, key=lambda r: r["rank"])] == expected
        assert sorted(r["rank"] for r in found) == list(range(1, len(rows) + 1))
