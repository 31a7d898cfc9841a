import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.language_model import (RESTAURANTS, _pack, add_up, block_words, frequent_words, learn_words, score_texts, scored_documents, seat,
                                        word_blocks)
from tests.llm.helpers import ODD, docs


def test_counts_and_base_model(spark):
    rows = ODD + [(20, "The the cat"), (21, "the dog unheard-of")]
    got = {r["doc_id"]: r for r in score_texts(docs(spark, rows), F.col("doc_id") != 21).collect()}
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in rows}
    c = Counter(w for d, t in tokens.items() if d != 21 for w in t)
    n, v = c.total(), len(c)
    for d, t in tokens.items():
        assert (got[d]["n_tokens"], got[d]["n_known"], got[d]["train_tokens"]) == (len(t), sum(w in c for w in t), n)
        assert got[d]["base_score"] == pytest.approx(sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t))
        assert got[d]["score"] < 0
    assert score_texts(docs(spark, []), F.lit(True)).count() == 0
    untrained = score_texts(docs(spark), F.lit(False)).collect()
    assert len(untrained) == len(ODD) and all(abs(r["score"]) < 1e-6 and r["base_score"] == 0 for r in untrained)


def test_held_out_texts_are_likelier_than_under_word_counts(spark, sf001):
    held = scored_documents(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_seating_opens_the_expected_number_of_tables():
    draw = np.random.default_rng(2)
    many = seat(np.full(4000, 300), np.full(4000, 2.0), 0.0, draw)
    assert many.mean() == pytest.approx(sum(2 / (2 + i) for i in range(300)), rel=0.02)
    assert seat(np.array([0, 1]), np.ones(2), 0.5, draw).tolist() == [0, 1]


def test_word_order_changes_the_score(spark):
    rows = [(i, "a red fox saw a red hen") for i in range(30)] + [(30, "a red fox"), (31, "fox red a"), (None, "a red fox")]
    for per_copy in (1024, 1):
        got = {r["doc_id"]: r for r in score_texts(docs(spark, rows).repartition(3), F.coalesce(F.col("doc_id") < 30, F.lit(False)), blocks_per_copy=per_copy).collect()}
        assert len(got) == 33 and got[30]["train_tokens"] == 240
        assert got[30]["score"] > got[31]["score"] + 1 and got[30]["base_score"] == pytest.approx(got[31]["base_score"])
        assert got[None]["score"] == pytest.approx(got[30]["score"])


def test_probabilities_sum_to_one_after_every_word(spark):
    rows = [(i, t, i < 8) for i, t in enumerate(["a b c a b", "b b a", "c", "", "a b b d e", "e a", "d d d d a b", None, "never seen"])]
    blocks = word_blocks(spark.createDataFrame(rows, "id long, text string, training boolean").coalesce(1))
    model, pairs = learn_words(add_up(block_words(blocks, frequent_words(blocks), 1), "word", "copy"), 4, 1)
    batch = model.toArrow().combine_chunks().to_batches()[0]
    known = np.array([len(n) > 0 for n in batch.column("n").to_pylist()])
    every = np.tile(np.arange(RESTAURANTS, dtype=np.int16), len(batch))
    chance, _ = pairs.chances(_pack(every, np.arange(len(batch) + 1) * RESTAURANTS), batch)
    chance = chance.reshape(len(batch), RESTAURANTS)
    assert (~known).sum() == 2  # both stand for the one event "unknown"
    assert chance[known].sum(0) + chance[~known][0] == pytest.approx(np.ones(RESTAURANTS), abs=1e-6)
