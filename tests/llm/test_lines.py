import random

from tessera.llm.lines import deduplicated_documents, delete_repeated_lines
from tests.llm.helpers import ODD, docs


def brute(rows, least):
    """Lines left per document when every run of ``least`` lines that started earlier anywhere goes."""
    lines = {d: [x.strip() for x in (t or "").split("\n") if x.strip()] for d, t, *_ in sorted(rows, key=lambda r: r[0])}
    seen, out = set(), {}
    for d, own in lines.items():
        gone = set()
        for i in range(len(own) - least + 1):
            run = tuple(own[i:i + least])
            if run in seen:
                gone.update(range(i, i + least))
            seen.add(run)
        out[d] = [x for i, x in enumerate(own) if i not in gone]
    return out


def test_matches_brute_force(spark):
    draw = random.Random(6)
    rows = ODD + [(100 + i, "\n".join(draw.choices(["a", " b", "c ", "", "d", "e", f"own {i}"], k=draw.randint(0, 30)))) for i in range(60)]
    rows += [(200, rows[-1][1]), (201, "\n".join(map(str, range(70)))), (202, "\n".join(map(str, range(70)))), (203, "\n".join(map(str, range(5, 60))))]
    for least in (1, 2, 3, 5):
        got = {r["doc_id"]: r for r in delete_repeated_lines(docs(spark, rows), least).collect()}
        want = brute(rows, least)
        assert {d: [x.strip() for x in (r["text"] or "").split("\n") if x.strip()] for d, r in got.items()} == want
        assert all(r["n_lines"] - r["lines_removed"] == len(want[d]) for d, r in got.items())
    assert got[0]["text"] is None and got[202]["copied_runs"][0]["lines"] == 70
    assert delete_repeated_lines(docs(spark, [])).count() == 0


def test_a_long_line_is_a_repeat_of_its_own(spark, tmp_path):
    long, short, unspaced = " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49)), "字" * 300
    rows = [(i, f"before {i}\n{long}\nbetween {i}\n{short}\nafter {i}\n{unspaced}") for i in range(3)]
    docs(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r["text"] for r in deduplicated_documents(spark, str(tmp_path)).collect()}
    assert got == {0: rows[0][1]} | {i: f"before {i}\nbetween {i}\n{short}\nafter {i}" for i in (1, 2)}
