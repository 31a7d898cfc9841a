import random

import numpy as np

from tessera.llm.benchmarks import _groups, common_words, contaminated
from tests.llm.helpers import ODD, docs


def test_longest_common_subsequence():
    draw = random.Random(1)
    for _ in range(300):
        a, b = ([draw.choice([b"x", b"y", b"z"]) for _ in range(draw.randint(1, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_words(a, b) == table[-1][-1]


def test_passages_are_worked_on_in_groups_of_bounded_size():
    first = np.array([0, 3, 4, 9, 30, 31])
    assert list(_groups(first, 34, most=6)) == [(0, 2), (2, 3), (3, 4), (4, 6)]  # the fourth passage alone has more
    assert list(_groups(first[:0], 0)) == []


def test_finds_exact_and_reworded_items_and_nothing_else(spark):
    draw = random.Random(8)
    common = [f"c{i}" for i in range(60)]
    prose = lambda n: " ".join(draw.choice(common) if draw.random() < 0.5 else f"r{draw.randrange(4000)}" for _ in range(n))
    items = [(i, prose(20 + i % 20) + ". " + prose(6) + ".") for i in range(40)] + [(90, None), (91, ""), (92, " ".join(common[:12]))]
    reword = lambda t: " ".join("other" if n % 9 == 4 else w for n, w in enumerate(t.split()))
    texts = {100 + i: prose(draw.randint(5, 400)) for i in range(300)}
    planted = {}
    for i in range(40):
        texts[1000 + i] = f"{prose(draw.randint(0, 200))} {items[i][1].upper()} {prose(50)}"
        texts[2000 + i] = f"{prose(90)}\n{reword(items[i][1])}\n{prose(draw.randint(0, 200))}"
        planted |= {(1000 + i, i): 1, (2000 + i, i): 1}
    table = spark.createDataFrame(items, "item_id long, text string")
    for block in (256, 17):
        got = contaminated(docs(spark, ODD + list(texts.items())), table, block=block).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == set(planted)
    assert contaminated(docs(spark, []), table).count() == 0 and contaminated(docs(spark), table.limit(0)).count() == 0
