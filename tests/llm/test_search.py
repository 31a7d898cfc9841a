import math
import random
import re
from collections import Counter

import numpy as np

from tessera.llm import search
from tests.llm.helpers import ODD, docs


def brute_force(rows, items, k):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    counts = [(r[0], Counter(words(r[1]))) for r in rows]
    texts, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, c in counts:
            norm = 10 + 90 * c.total() * texts // max(total, 1)
            found.append((-sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                               for t in set(words(text))), doc is None, doc))
        out += [(item, n, f[2], -f[0]) for n, f in enumerate(sorted(f for f in found if f[0] < 0)[:k], 1)]
    return sorted(out)


def test_ranking_equals_brute_force(spark, monkeypatch):
    draw = random.Random(11)
    pool = [f"{a}{b}" for a in ("The", "ab", "é", "9", "Zz") for b in range(12)]
    text = lambda n: draw.choice(" .\n\x7f_").join(draw.choices(pool, k=n))
    rows = ODD + [(None, text(40))] + [(i // 2, text(draw.randint(1, 60))) for i in range(20, 1500)]
    shared = [text(8) for _ in range(5)]
    items = [(1, None), (2, "..."), (3, "one")] + [(i, " ".join([*draw.sample(shared, 2), text(6)])) for i in range(10, 60)]
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(search, "PLANNED", 20)
    want = brute_force(rows, items, 10)
    assert sorted(map(tuple, search.ranked(docs(spark, rows), table).collect())) == want
    monkeypatch.setattr(search, "ITEM_BYTES", 4_000)
    renamed = docs(spark, rows).withColumnsRenamed({"source": "size", "lang": "item"})
    assert sorted(map(tuple, search.ranked(renamed, table).collect())) == want
    assert search.ranked(docs(spark, []), table).count() == search.ranked(docs(spark, rows), table.limit(0)).count() == 0


def test_shared_sums_make_up_each_item_with_less_adding():
    draw = np.random.default_rng(3)
    common = [draw.choice(300, 20, replace=False) for _ in range(4)]
    items = [np.unique(np.concatenate([common[i % 4], common[(i + 1) % 4][:10], draw.choice(300, 5)])) for i in range(40)]
    sums, tops = search.sharing_plan(items, 300)
    def expand(numbers):
        return [t for n in numbers for t in ([n] if n < 300 else expand(sums[n - 300]))]
    assert [sorted(expand(t)) for t in tops] == [i.tolist() for i in items]
    assert sum(map(len, [*sums, *tops])) < sum(map(len, items)) / 2
