"""The stages of the corpus pipeline, each on what the one before kept."""

import random

import corpus_pipeline
from ivory.llm.tables import materialise


def test_each_stage_takes_effect(spark):
    draw = random.Random(3)
    vocabulary = {"en": "the house and garden with old tree under blue sky near river".split(),
                  "de": "das haus und der garten mit dem alten baum unter blauem himmel".split()}
    rows = [(i, " ".join(draw.choices(vocabulary[lang], k=80)), lang, draw.choice("ab"))
            for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, rows[0][1], "en", "a"), (101, rows[1][1] + " neu", "de", "b"), (102, "12 34", "en", "a"), (103, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, ""), "stage")
        left[name] = [row["doc_id"] for row in docs.select("doc_id").collect()]
    assert set(left["language ID"]).isdisjoint({102, 103}) and {100, 101} <= set(left["language ID"])
    assert set(left["language ID"]) - set(left["exact dedup"]) == {100}
    assert set(left["exact dedup"]) - set(left["near dedup"]) == {101}
    assert len(left["source mixing"]) > len(left["near dedup"])
    assert len(left["packing"]) == len(left["source mixing"])
