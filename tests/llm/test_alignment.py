import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import alignment
from tessera.llm.tokenizing import tokenizer_file
from tests.llm.helpers import ODD, docs

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def strange_texts(n):
    """Made-up texts of pieces that tokenizers treat in special ways."""
    draw = random.Random(7)
    parts = [*"ab'sS1 .\n\té́<|>Σ\x01\x1c\xa0▁", "  ", "\n\n", " \n", "<|endoftext|>", "</s>", "<0x41>", "'ll", " the", " other", "tion", "日本"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("work", [1, 3, 64])
def test_pieces_of_the_merge_give_the_groups_of_common_ends(work):
    draw = np.random.default_rng(1)
    for size in (1, 2, 30, 500):
        a, b = (np.unique(np.append(draw.integers(1, 3 * size, size), 3 * size)) for _ in range(2))
        common = np.intersect1d(a, b)
        got = alignment.merged_groups(a, b, work)
        assert [g.tolist() for g in got] == [np.searchsorted(common, x).tolist() for x in (a, b)]


def brute_force(rows):
    pair = alignment.tokenizer_pair(tokenizer_file(A), tokenizer_file(B))
    held, texts = Counter(), []
    for text in rows:
        want = (" " + (text or "")).encode()
        a = pair.a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        if not text or b"".join(pair.a_bytes[i] for i in a) != want or b"".join(pair.b_bytes[i] for i in b) != want:
            a, b = [], []
        ends = [list(itertools.accumulate(len(t[i]) for i in ids)) for t, ids in ((pair.a_bytes, a), (pair.b_bytes, b))]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, es) if start < e <= end] for ids, es in zip((a, b), ends)])
            start = end
        links = [p for g in groups for p in itertools.product(*g)]
        held.update(set(links))
        texts.append((len(a), len(b), groups, links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    written = [";".join("|".join(",".join(map(str, side)) for side in g) for g in groups) for _, _, groups, _ in texts]
    return [(n_a, n_b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), w,
             hashlib.sha256(w.encode()).hexdigest() if w else "") for (n_a, n_b, groups, links), w in zip(texts, written)]


def test_alignments_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BUCKET_DISTINCT", 300)
    rows = ODD[:5] + [(9, "x " * 3000), (9, "z" * 5000)] + [(100 + i, t) for i, t in enumerate(strange_texts(2000))]
    table = docs(spark, rows).withColumnsRenamed({"source": "groups", "lang": "pair"})  # names that the operator uses itself
    got = alignment.aligned(table, tokenizer_file(A), tokenizer_file(B), keep_groups=True).collect()
    want = brute_force([r[1] for r in rows])
    assert sorted(map(tuple, got)) == sorted((r[0], *w) for r, w in zip(rows, want))
    assert sum(w[0] > 0 for w in want) > 500
    assert alignment.aligned(table.limit(0), tokenizer_file(A), tokenizer_file(B)).count() == 0
