"""Corpus operators against plain versions of themselves, on small made-up rows."""

import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest

from ivory.llm import components, copies, language, licences, mixing, nearcopies, nearest, packing, personal, urls
from ivory.llm.tables import materialise
from ivory.llm.tokens import read_vocabulary
from ivory.llm.wordpieces import PieceCounter

SCHEMA = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, nulls, a repeated row and a column name that clashes."""
    draw = random.Random(4)
    words = [" ".join(draw.choices("red green blue sun moon star tree leaf root sky".split(), k=60)) for _ in range(12)]
    texts = [None, "", " \n", "One", *words, words[0].replace(" ", "\n "), words[1] + " more", "x " * 9000]
    rows = [(i, text, "en", draw.choice(["a", "b", None]), "?") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).cache()


def test_packing_places_every_token_once(docs, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, capacity=128).toPandas()
    assert rows["length"].between(1, 128).all() and set(rows["doc_id"]) == set(range(19))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 128
    cut = rows[rows["doc_id"] == 18].sort_values("piece")
    assert (cut["length"].iloc[1:] == 128).all()
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_mixing_meets_targets(docs):
    docs = docs.where("doc_id < 18")  # the last one outweighs its source, and documents are never split
    rows = mixing.mix_sources(docs).toPandas()
    assert rows["copies"].between(0, 2).all() and len(rows) == docs.count()
    sources = rows.assign(taken=rows["copies"] * rows["size"]).groupby("source", dropna=False)
    for _, source in sources:
        assert source["target"].iloc[0] <= 2 * source["source_size"].iloc[0]
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 60
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_copies_match_grouping_by_text(docs):
    rows = {row["doc_id"]: row for row in copies.find_copies(docs).collect()}
    texts = {row["doc_id"]: re.sub("[ \t-\r]+", " ", row["text"] or "") for row in docs.collect()}
    for doc_id, text in texts.items():
        assert rows[doc_id]["keep_id"] == min(i for i, other in texts.items() if other == text)
        group = [i for i, other in texts.items() if other == text]
        assert rows[doc_id]["group_size"] == len(group) + (4 in group)  # that row is there twice
        assert rows[doc_id]["kept"] == (doc_id == min(group))
        assert rows[doc_id]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert copies.drop_copies(docs).count() == len(set(texts.values()))
    assert copies.find_copies(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "aaa", "x"), (2, "bbb", "y"), (2, "aaa", "z"), (3, "b c", "u"), (3, "b  c", "u")],
                                 "doc_id long, text string, text_sha256 string")
    kept = copies.drop_copies(rows).collect()
    assert sorted((row["doc_id"], row["text"].split(), row["text_sha256"]) for row in kept) == [
        (1, ["aaa"], "x"), (2, ["bbb"], "y"), (3, ["b", "c"], "u")]


def test_filter_of_ids_misses_none_and_spares_most(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text")
    found = {row[0] for row in copies.possibly_among(docs, docs.where("doc_id % 50 = 0")).select("doc_id").collect()}
    assert set(range(0, 20_000, 50)) <= found and len(found) < 410


def test_mixing_keeps_all_columns(spark):
    rows = spark.createDataFrame([(i, "some words here", "a", i, -i) for i in range(9)],
                                 "doc_id long, text string, source string, cell long, source_key long")
    mixed = mixing.mix_sources(rows).collect()
    assert len(mixed) == 9 and all((row["cell"], row["source_key"]) == (row["doc_id"], -row["doc_id"]) for row in mixed)


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 100_000, 500))
    assert (copies.golomb_decode(len(values), *copies.golomb_encode(values)) == values).all()


def test_near_copies_match_comparing_all_pairs(docs):
    rows = {row["doc_id"]: row for row in nearcopies.find_near_copies(docs).collect()}
    assert rows[16]["component_id"] == 4 and rows[17]["component_id"] == 5
    assert [rows[i]["component_id"] for i in range(16)] == list(range(16))
    assert [rows[i]["n_shingles"] for i in (0, 1, 2, 3)] == [0, 0, 0, 1]
    assert nearcopies.find_near_copies(docs.limit(0)).count() == 0


def test_signatures_do_not_pass_through_the_driver(docs, monkeypatch, capsys):
    monkeypatch.setattr(nearcopies, "connected_components", lambda edges: edges)
    distinct = materialise(nearcopies.signatures(docs, 3).where("n_shingles > 0"), "signatures")
    nearcopies.agreeing(distinct, nearcopies.Similarity()).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_components_do_not_pass_through_the_driver(spark, monkeypatch, capsys):
    def explained(df, name):
        df.explain()
        return materialise(df, name)

    monkeypatch.setattr(components, "materialise", explained)
    edges = spark.createDataFrame([(4, 3), (3, 2), (2, 1), (8, 7), (9, 9)], "a long, b long")
    found = {tuple(row) for row in components.connected_components(edges).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (8, 7), (9, 9)}
    assert "Broadcast" not in capsys.readouterr().out


def test_language_is_told_from_samples(spark):
    samples = {"en": b"the house and the garden with the old tree ", "de": b"das haus und der garten mit dem alten baum "}
    rows = spark.createDataFrame([(1, "the old tree and the house"), (2, "der garten und das haus"), (3, None),
                                  (4, "123 !"), (5, "½ ² 7")], "doc_id long, text string")
    found = {row["doc_id"]: row["lang_pred"] for row in language.identify_language(rows, samples).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}


def test_search_matches_all_products(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (700, 6))
    vectors[600:] = vectors[0]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), (900, None)],
                                  "vec_id long, vector array<long>")
    queries = table.where("vec_id % 50 = 0")
    found = nearest.top_inner_products(table, queries.union(queries)).collect()
    assert len(found) == 14 * 5 and nearest.top_inner_products(table, queries.limit(0)).count() == 0
    got = {(row["query_id"], row["rank"]): (row["vec_id"], row["score"]) for row in found}
    for query in range(0, 700, 50):
        best = sorted((-int(v @ vectors[query]), i) for i, v in enumerate(vectors) if i != query)[:5]
        assert [got[query, n + 1] for n in range(5)] == [(i, -score) for score, i in best]


def test_word_pieces_match_greedy_search(vocabulary):
    entries = read_vocabulary(vocabulary)[0]

    def greedy(word: bytes) -> int:
        count = 0
        while word:
            word = word[max(n for n in range(1, len(word) + 1) if word[:n] in entries):]
            count += 1
        return count

    texts = [None, "", "  ", "unbelievable  things\n\nhappen", "é\0 日本語", "xqzj" * 9, "a b " * 50 + "unbroken" * 900]
    words = [re.findall(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", (text or "").encode()) for text in texts]
    assert list(PieceCounter.load(vocabulary).count(texts)) == [sum(map(greedy, w)) for w in words]


def test_personal_data_spans(spark):
    # Addresses and numbers are made up for the test.
    text = "é call +1 (988) 555-2485, a@b.c_d@e.fr, 300.1.2.3 10.0.0.7, card 4111 1111 1111 1111"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {row["doc_id"]: row for row in personal.find_personal_data(rows).collect()}
    assert found[1]["spans"] == "phone:7:24,email:26:31,email:31:38,ip:50:58,card:65:84" and found[2]["spans"] == ""


def test_licence_notices_are_told_from_text(spark, docs):
    rows = spark.createDataFrame([(100, "Some words first.\nReleased under the MIT License."), (101, "no notice here")],
                                 "doc_id long, text string").union(docs.select("doc_id", "text"))
    found = {row["doc_id"]: row["licences"] for row in licences.document_licences(rows).collect()}
    assert found.pop(100) == "mit" and set(found.values()) == {""}


def test_longest_url_rule_decides(spark):
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/")]
    pages = spark.createDataFrame([(1, "http://A.example.NET/en/1?x"), (2, "http://example.net/de"), (3, None),
                                   (4, "https://examplenet/en/")], "page_id long, url string")
    found = {row["page_id"]: (row["host"], row["rule"]) for row in urls.judge_urls(pages, rules).collect()}
    assert found == {1: ("a.example.net", "example.net/en/"), 2: ("example.net", "net/"), 3: ("", None),
                     4: ("examplenet", None)}


def test_blocking_a_small_section_spares_the_rest_of_its_host(spark):
    rules = [urls.Rule("block", "net"), urls.Rule("block", "example.com", "/de/")]
    places = ["www.example.com/de", *["www.example.com/en"] * 3, "www.example.net/en"]
    pages = spark.createDataFrame([(i, f"http://{places[i % 5]}/{i}") for i in range(200)], "page_id long, url string")
    verdicts = {row["page_id"]: row["verdict"] for row in urls.judge_urls(pages, rules).collect()}
    assert all(verdicts[i] == "block" for i in verdicts if i % 5 in (0, 4))
    spared = [verdicts[i] == "allow" for i in verdicts if i % 5 in (1, 2, 3)]
    assert sum(spared) >= 0.9 * len(spared)  # the model judges these, from few examples


def test_hot_urls_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(urls, "SAMPLE_URLS", 40)
    monkeypatch.setattr(urls, "LEAST_SAMPLE", 20)
    rules = [urls.Rule("block", "net"), urls.Rule("allow", "org")]
    hosts = ["a.net"] * 500 + ["b.org"] * 500 + ["c.com"]
    pages = spark.createDataFrame([(i, f"http://{host}/", i, "kept", -i, "old") for i, host in enumerate(hosts)],
                                  "page_id long, url string, features long, suffix string, prediction long, verdict string")
    rows = urls.judge_urls(pages, rules).collect()
    assert len(rows) == len(hosts) and all((r.features, r.suffix, r.prediction) == (r.page_id, "kept", -r.page_id) for r in rows)
    assert {(r.host, r.verdict) for r in rows if r.rule} == {("a.net", "block"), ("b.org", "allow")}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_suffixes_are_counted_over_all_labelled_urls(spark, monkeypatch):
    monkeypatch.setattr(urls, "SAMPLE_URLS", 60)
    rules = [urls.Rule("block" if i % 2 else "allow", f"a.site{i:02}.com") for i in range(40)]
    pages = spark.createDataFrame([(n, f"http://{'b' if n < 40 else 'a'}.site{n % 40:02}.com/{n * 7919 % 9000 + 1000}")
                                   for n in range(1640)], "page_id long, url string")
    found = {row["page_id"]: row["verdict"] for row in urls.judge_urls(pages, rules).where("page_id < 40").collect()}
    assert found == {n: "block" if n % 2 else "allow" for n in range(40)}


def test_language_samples_come_from_whole_texts(spark):
    text = "shared opening words " * 40 + "haus und garten " * 200
    labelled = spark.createDataFrame([(i, text, "de") for i in range(30)], "doc_id long, text string, lang string")
    sample = language.language_samples(labelled)["de"]
    assert sample.count(b"garten") > sample.count(b"opening")


def _licences(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row["licences"] for row in licences.document_licences(rows).orderBy("doc_id").collect()]


def test_wrapped_notices_are_judged_whole(spark):
    notices = [(family, notice) for family in ("bsd", "gpl", "mit") for notice in licences.NOTICES[family]]
    texts = ["Some words first\n" + textwrap.fill(notice, width, initial_indent="# ", subsequent_indent="# ") + "\nmore"
             for _, notice in notices for width in (72, 40)]
    assert _licences(spark, texts) == [family for family, _ in notices for _ in range(2)]


def test_common_notices_of_unlisted_licences_are_found(spark):
    texts = ["Some words first.\nLicensed under the Eclipse Public License, version 2.0.", "red green blue\nsun and moon"]
    assert _licences(spark, texts * 100) == ["unknown", ""] * 100


def test_close_licences_are_told_apart(spark):
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gnu = "This work is licensed under the GNU {}General Public License, version 3."
    texts = [creative.format(""), creative.format("-ShareAlike"), creative.format("-NonCommercial-ShareAlike"),
             gnu.format(""), gnu.format("Lesser "), gnu.format("Affero "), "This work is licensed under the GNU Free Documentation License, version 1.3."]
    assert _licences(spark, texts) == ["cc-by", "cc-by-sa", "cc-by-nc-sa", "gpl", "lgpl", "agpl", "unknown"]


def test_likeliest_family_decides_and_templates_only_confirm(spark):
    words = "released under the mit license licensed under the apache license version 2 0".split()
    chances = {"mit": [0.9, 0.05], "apache": [0.05, 0.9], "unknown": [0.0, 0.0], "": [0.0, 0.0]}
    rows = []
    for name, (mit, apache) in chances.items():
        known = {"mit": mit, "apache": apache}
        none = 1.0 if name == "" else 0.05
        rows.append((name, words, [f"{a} {b}" for a, b in zip(words, words[1:])],
                     [none, 0.0, *(known.get(family, 0.0) for family in licences.FAMILIES)]))
    table = spark.createDataFrame(rows, "name string, words array<string>, pairs array<string>, chances array<double>")
    found = {row["name"]: row["families"] for row in licences.with_families(table, 0.5).collect()}
    assert found == {"mit": ["mit"], "apache": ["apache"], "unknown": ["unknown"], "": []}


def test_licences_in_odd_layouts(spark):
    grant = licences.NOTICES["mit"][2]
    texts = ["".join(" " * 100 + line + "\n" for line in textwrap.wrap(grant, 30)),
             "plain words " * 400 + grant + " more words" * 400,
             "Licensed under the MIT License, or licensed under the Apache License, Version 2.0, at your option.",
             "This is free and unencumbered software released into the public domain.",
             "The driver showed her license to the police officer.", "", None]
    assert _licences(spark, texts) == ["mit", "mit", "apache,mit", "unlicense", "", "", ""]
    rows = spark.createDataFrame([(1, grant), (1, grant)], "doc_id long, text string")
    assert [tuple(row) for row in licences.document_licences(rows).collect()] == [(1, "mit", 2)] * 2
    assert licences.document_licences(rows.limit(0)).count() == 0
