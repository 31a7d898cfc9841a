import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm.packing import pack
from tessera.llm.token_counts import token_counts
from tessera.llm.tokenizing import encoder, tokenizer_file
from tests.llm.helpers import ODD, docs


def strange_texts(n=3000):
    draw = random.Random(5)
    parts = [*"ab'sS1 .\n\té́<|>Σ\x01\x1c\xa0", "  ", "<|endoftext|>", "'ll", "the ", "日本"]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_word_table_gives_the_librarys_ids(name):
    e, texts = encoder(tokenizer_file(name)), strange_texts()
    want = e._encode(texts)
    assert e.count(texts) == [len(w) for w in want]
    assert [np.frombuffer(x, e.dtype).tolist() for x in e.encode(texts)] == want


def test_workers_keep_no_words_after_packing(spark):
    path = tokenizer_file("word_bpe_49k.json")
    pack(docs(spark), path, end_id=2).count()

    def held(batches):
        for _ in batches:
            pass
        yield pa.RecordBatch.from_arrays([pa.array([sum(map(len, encoder(path).words.values()))])], ["words"])

    assert {r["words"] for r in spark.range(64).repartition(16).mapInArrow(held, "words long").collect()} == {0}


def test_counts_are_stored_once_and_found_again(spark, tmp_path):
    path, cache = tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "cache")
    table = docs(spark)
    for _ in range(2):
        got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts(table, path, cache).collect()}
        assert got == {r[0]: (len((r[1] or "").encode()), len(encoder(path)._encode([r[1] or ""])[0])) for r in ODD}
    stored = spark.read.option("recursiveFileLookup", "true").parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({r[1] or "" for r in ODD})
    assert token_counts(table.limit(0), path, cache).count() == 0
    nameless = token_counts(docs(spark, [(None, "only here"), (None, "only here"), (None, "one"), (3, "one")]), path, cache).collect()
    assert [r["n_bytes"] for r in nameless if r["doc_id"] is None] in ([9, 9, 3], [9, 3, 9], [3, 9, 9]) and len(nameless) == 4


def test_packing_keeps_every_token_and_fills_sequences(spark):
    path = tokenizer_file("word_bpe_49k.json")
    draw = random.Random(2)
    rows = ODD + [(100 + i, " ".join(draw.choices(["alpha", "beta", "gamma!"], k=draw.randint(0, 300))), "en", draw.choice("aaab"), 0) for i in range(60)]
    got = pack(docs(spark, rows), path, end_id=2, length=128, longest_piece=50).collect()
    want = {r[0]: encoder(path)._encode([r[1] or ""])[0] + [2] for r in rows}
    by_doc, by_sequence = {}, {}
    for r in got:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["tokens"], "<u4").tobytes()) and len(r["tokens"]) == r["length"]
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert {d: [t for p in sorted(ps, key=lambda p: p["start"]) for t in p["tokens"]] for d, ps in by_doc.items()} == want
    for number, pieces in by_sequence.items():
        pieces.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in pieces])
        assert [p["offset"] for p in pieces] == [0, *ends[:-1]]
        assert ends[-1] == 128 or number == max(by_sequence)


def test_sequences_hold_the_mixture_asked_for(spark):
    rows = [(i, "word " * (20 + i % 7), "en", "a" if i % 3 else "b", 0) for i in range(600)]
    got = pack(docs(spark, rows), tokenizer_file("word_bpe_49k.json"), end_id=2, length=1000, weights={"a": 0.5, "b": 0.5}, longest_piece=50)
    share = {}
    for r in got.collect():
        share.setdefault(r["sequence_id"], {"a": 0, "b": 0})[r["source"]] += r["length"]
    # source b lasts for about a third of all tokens at half of each sequence
    assert all(abs(share[i]["a"] - 500) <= 60 for i in range(8))
    assert pack(docs(spark, []), tokenizer_file("word_bpe_49k.json"), end_id=2).count() == 0


def test_default_settings_keep_the_mixture_of_many_sources(spark):
    rows = [(i, "word " * (500 + 997 * i % 3000), "en", f"s{i % 20}", 0) for i in range(400)] + [(900 + i, "word " * 300, "en", f"small{i % 3}", 0) for i in range(6)]
    got = pack(docs(spark, rows), tokenizer_file("word_bpe_49k.json"), end_id=2, with_tokens=False).groupBy("source").pivot("sequence_id").sum("length").collect()
    tokens = {r["source"]: np.array([x or 0 for x in r[1:]]) for r in got}
    total = sum(tokens.values())
    full = total == 4096
    assert full.sum() >= len(total) - 1 > 100
    apart = sum(abs(t[full] / 4096 - t.sum() / total.sum()) for t in tokens.values()) / 2
    assert apart.max() < 0.06
