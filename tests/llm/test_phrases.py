"""Phrase mining against counting every run of words, on made-up texts."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ivory.llm import phrases
from ivory.llm.wordindex import WordIndex


@pytest.mark.parametrize("size,words", [(0, 3), (1, 3), (60, 2), (2000, 5)])
def test_index_finds_every_phrase_whichever_way_it_grows(size, words):
    text = np.random.default_rng(size).integers(0, words, size)
    index = WordIndex(text, 5)
    single, found = index.words()
    names = [(word,) for word in single.tolist()]
    for length in range(1, 6):
        expected = Counter(tuple(text[i:i + length].tolist()) for i in range(size - length + 1) if text[i:i + length].all())
        assert len(names) == len(set(names)) and dict(zip(names, found.size.tolist())) == expected
        to_left = length in (1, 4)
        parent, word, found = index.grow(found, to_left)
        names = [(w, *names[p]) if to_left else (*names[p], w) for p, w in zip(parent.tolist(), word.tolist())]


def expected_phrases(texts, wanted):
    counts, totals, rows = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, wanted.longest + 1)
                                         for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= wanted.least_count]
        held = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                if j - i < len(p) and f[p[i:j]] <= f[p]}
        ranked = []
        for p in candidates:
            if p not in held:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
                 for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:wanted.top])]
    return sorted(rows)


@pytest.mark.parametrize("shard_words", [phrases.SHARD_WORDS, 300])
def test_phrases_match_counting_all_runs(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    draw = random.Random(7)
    fixed = ["New York City", "new york", "à la carte", "É a", "to be or not to be or not", "x" * 3000]
    texts = [(draw.choice(["en", "de", None]), " ".join(
        draw.choices(fixed + list("abcdefgh"), k=40)).replace(" g ", draw.choice([". ", "\n", "\t", "  ", " "]))) for _ in range(500)]
    texts += [texts[0]] * 9 + [("en", None), ("en", ""), ("fr", " .. ")]
    docs = spark.createDataFrame([(i, lang, text, "?") for i, (lang, text) in enumerate(texts)],
                                 "doc_id long, lang string, text string, phrase string")
    wanted = phrases.Collocations(least_count=30, top=25)
    assert sorted(map(tuple, phrases.collocations(docs, wanted).collect())) == expected_phrases(texts, wanted)
    assert phrases.collocations(docs.limit(0), wanted).count() == 0


def test_shards_take_texts_one_at_a_time(monkeypatch):
    """A batch of made-up texts is far larger than what Python holds of it at any time."""
    monkeypatch.setattr(phrases, "SHARD_WORDS", 1000)
    monkeypatch.setattr(phrases.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 3})())
    texts = [" ".join([f"w{i % 7}"] * 500) for i in range(3200)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 1600, "text": texts})
    del texts
    tracemalloc.start()
    try:
        counts = Counter()
        for shard in phrases._word_shards(iter([batch])):
            for row in shard.to_pylist():
                counts.update({(row["lang"], word): n for word, n in zip(row["words"], row["counts"])})
            del shard, row
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(counts.values()) == 3200 * 500 and len(counts) == 14
    assert peak < batch.nbytes / 2


def test_runs_are_found_one_shard_at_a_time(spark, monkeypatch):
    """Python gets each shard of made-up texts alone, although one task holds several."""

    def rows_at_once(owners):
        return lambda table: pa.table({"shard": table["shard"], "owner": [table.num_rows], "keys": [b""], "counts": [b""]})

    monkeypatch.setattr(phrases, "_sent_runs", rows_at_once)
    shards = spark.createDataFrame([(i, "en", b"", []) for i in range(40)], phrases.SHARD.replace(", counts array<int>", ""))
    sent = phrases.sent_runs(shards.coalesce(1), 1)
    assert sorted((r.shard, r.owner) for r in sent.collect()) == [(i, 1) for i in range(40)]


def test_scores_outgrow_64_bits(spark):
    counts = spark.createDataFrame([(10**12, 10**13, 10**12, 10**12)], "a long, n long, l long, r long")
    assert counts.select(phrases.cut_score()).first()[0] == 10_000
