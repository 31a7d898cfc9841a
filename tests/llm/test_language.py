import numpy as np
from pyspark.sql import functions as F

from tessera.llm.language import SWITCH, best_path, document_languages, identify, learn_languages
from tests.llm.helpers import docs


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and text is not null").select("doc_id", "lang")
    held = document_languages(spark, sf001).where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_spans_and_writing_systems(spark):
    en, fr, ru = "the house and the garden are with that ", "les maisons et les jardins sont avec cette ", "дом и сад это все что есть "
    model = learn_languages(docs(spark, [(i, t * 5, lang) for i, (t, lang) in enumerate([(en, "en"), (fr, "fr"), (ru, "ru")] * 5)]))
    asked = [(0, en * 4 + fr * 4 + ru), (1, None), (2, ""), (3, "12 ..!"), (4, "日本"), (5, "THE GARDEN"), (6, fr * 20_000)]
    got = {r["doc_id"]: r for r in identify(docs(spark, asked), model).collect()}
    text = asked[0][1]
    assert [(s["lang"], text[s["start"]:s["end"]].split()[0]) for s in got[0]["lang_spans"]] == [("en", "the"), ("fr", "les"), ("ru", "дом")]
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 5, 6)] == ["und", "und", "und", "en", "fr"]
    assert got[4]["lang_pred"] in model.languages and all(0 <= r["score"] <= 1 for r in got.values())
    nothing = learn_languages(docs(spark, []))
    assert [r["lang_pred"] for r in identify(docs(spark, asked[:2]), nothing).collect()] == ["und", "und"]


def test_path_is_the_best_of_all():
    draw = np.random.default_rng(1)
    lengths = draw.integers(1, 8, 300)
    scores = draw.normal(0, 12, (lengths.sum(), 3))
    path, at = best_path(scores, lengths), 0
    for n in lengths:
        own = scores[at:at + n]
        value = lambda p: own[np.arange(n), p].sum() - SWITCH * np.count_nonzero(np.diff(p))
        every = np.stack(np.unravel_index(np.arange(3 ** n), (3,) * n), 1)
        assert abs(value(path[at:at + n]) - max(map(value, every))) < 1e-6
        at += n
