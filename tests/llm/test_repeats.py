import random
from collections import Counter

from tessera.llm.repeats import remove_repeats
from tests.llm.helpers import ODD, docs


def brute(rows, length):
    data = {d: (t or "").encode() for d, t, *_ in rows}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for d, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out[d] = bytes(x for x, g in zip(b, gone) if not g), sum(gone), bytes(gone).replace(b"\0\0", b"\0").count(b"\0\1") + gone.startswith(b"\1")
    return out


def test_matches_brute_force(spark):
    draw = random.Random(9)
    prose = lambda n: "".join(draw.choice("abcdé \n\0") for _ in range(n))
    passages = [prose(n) for n in (60, 75, 80, 81, 120, 300)]
    rows = [r if len(r[1] or "") < 9999 else (r[0], r[1][:3000]) for r in ODD]
    for i in range(120):
        rows.append((100 + i, "".join(draw.choice([prose(draw.randint(0, 90)), draw.choice(passages), draw.choice(passages)[draw.randint(0, 9):]]) for _ in range(draw.randint(1, 6)))))
    rows += [(300, rows[-1][1]), (301, passages[5] * 2), (302, passages[5][:79]), (303, "z" * 81), (304, "y" * 80)]
    got = {r["doc_id"]: (bytes(r["kept"]), sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"])) for r in remove_repeats(docs(spark, rows), 80).collect()}
    want = brute(rows, 80)
    assert {d: g for d, g in got.items() if g != want[d]} == {}
    assert len(got) == len(rows) and remove_repeats(docs(spark, [])).count() == 0
