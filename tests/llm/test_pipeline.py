import random

import corpus_pipeline
from tests.llm.helpers import ODD, docs


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    draw = random.Random(3)
    syllables = ["the", "an", "er", "ing", "tion", "ly", "st", "re", "and", "th"]
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    text = lambda lines: "\n".join(" ".join(word() for _ in range(draw.randint(8, 20))) for _ in range(lines))
    clean = [(i, text(6), "en", "a", 0) for i in range(100, 140)]
    item = " ".join(word() for _ in range(30))
    edited = clean[1][1].split(" ")
    edited[40] = "changed"
    bad = [(200, clean[0][1], "en", "a", 0), (201, " ".join(edited), "en", "b", 0), (202, text(2) + "\n" + item, "en", "b", 0)]
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs(spark, ODD[:3] + clean + bad).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in result.select("doc_id").distinct().collect()} == {c[0] for c in clean}


def test_a_document_keeps_what_is_its_own(spark):
    notice = "\n".join(f"notice {i} that many documents share" for i in range(9))
    rows = [(1, notice), (2, notice + "\nown text of two"), (3, "again and\nagain\n" * 4 + "own text of three"), (4, "again and\nagain"),
            (5, f"{notice[:150]}\n" + "\n".join(f"long text {i} of five" for i in range(9))), (6, notice + "\n" + "own text of six " * 9)]
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_copied_lines(docs(spark, rows)).collect()}
    assert set(got) == {1, 3, 5, 6}  # 2 is nearly all a copy of 1, and 4 wholly one of 3
    assert got[1] == notice and got[3].split("\n") == ["again and", "again", "own text of three"] and got[6] == "own text of six " * 9


def test_clean_text_survives_the_documents_that_go(spark, tmp_path):
    draw = random.Random(8)
    syllables = ["the", "an", "er", "ing", "tion", "ly", "st", "re", "and", "th"]
    text = lambda lines, words=14: "\n".join(" ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words)) for _ in range(lines))
    item, passage = text(1, 30), text(1, 60)
    long = text(40)
    near = long.replace(" the ", " ing ", 1)
    rows = [(1, f"{text(5)}\n{item}\n{passage}"), (2, f"{text(5)}\n{passage}"), (3, f"{passage}\n{text(5)}"),
            (4, long), (5, near), (None, text(6)), *((10 + i, text(6)) for i in range(20))]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    # further columns with names that the operators use themselves
    table = docs(spark, [(*r, "en", "a", 0) for r in rows]).selectExpr("*", "1 as begin", "2 as _row", "3 as score", "4 as n_lines", "'x' as lang_pred")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, table = table, stage(spark, table, str(tmp_path))
        assert table.columns == before.columns
    got = {r["doc_id"]: r for r in table.collect()}
    assert set(got) == {r[0] for r in rows} - {1, 5}
    assert sum(passage in r["text"] for r in got.values()) == 1 and passage in got[2]["text"]
    assert all((r["begin"], r["_row"], r["score"], r["n_lines"], r["lang_pred"]) == (1, 2, 3, 4, "x") for r in got.values())


def test_documents_that_go_later_lose_their_copied_lines_too(spark, tmp_path):
    draw = random.Random(5)
    text = lambda lines, words=14: "\n".join(" ".join("".join(draw.choices(["the", "an", "er", "ing", "ly", "st"], k=3)) for _ in range(words)) for _ in range(lines))
    item, other, passage = text(1, 30), text(1, 30), text(1, 60)
    rows = [(1, f"{text(5)}\n{item}\n{passage}"), (2, f"{text(5)}\n{passage}"), (3, f"{text(5)}\n{other}"), *((10 + i, text(6)) for i in range(9))]
    spark.createDataFrame([(1, item), (2, other)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = docs(spark, [(*r, "en", "a", 0) for r in rows])
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_lines(spark, table, str(tmp_path)).collect()}
    assert got == {i: t for i, t in rows if i != 1}  # 1 repeats a passage of 2, which stays; 3 is left to the benchmark stage
