import numpy as np
import xxhash

from tessera.llm.components import components
from tessera.llm.simhash import near_duplicates, near_links
from tests.llm.helpers import ODD, docs


def roots(nodes, links):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_fingerprints_and_classes(spark):
    base = [f"w{i}" for i in range(400)]
    near = [(20 + i, " ".join(base[:i * 40] + ["NEW"] + base[i * 40 + 1:])) for i in range(8)]
    rows = ODD + [(10, " ".join(base)), (11, " ".join(base).upper() + "\n"), *near]
    got = {r["doc_id"]: r for r in near_duplicates(docs(spark, rows)).collect()}
    prints = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {d: r["fingerprint"] for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {d: r["component_id"] for d, r in got.items()} == roots(prints, links)
    assert near_duplicates(docs(spark, [])).count() == 0


def test_crowded_blocks_lose_no_link(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 12, np.uint64)
    flips = (np.uint64(1) << draw.integers(0, 64, (900, 3), np.uint64))
    numbers = np.unique(np.bitwise_xor.reduce(np.concatenate([centres[draw.integers(0, 12, 900)][:, None], flips], 1), 1))
    table = spark.createDataFrame([(int(n),) for n in numbers.view(np.int64)], "print long")
    near = np.bitwise_count(numbers[:, None] ^ numbers[None]) <= 3
    signed = numbers.view(np.int64).tolist()
    want = roots(signed, [(signed[a], signed[b]) for a, b in zip(*np.nonzero(near)) if a < b])
    for crowded in (20_000, 25):
        got = {r["node"]: r["root"] for r in components(near_links(table, 3, crowded)).collect()}
        assert {n: got.get(n, n) for n in signed} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {**dict.fromkeys(range(301), 0), 1000: 1000, 1001: 1000}
