"""Exact top-k search by inner product over a pivot-distance index.

With one more component that brings every vector to the same length, the largest inner
products are the smallest distances. Each vector is filed under its nearest pivot and sorted
by its distance to it; runs of neighbours in that order are annuli. By the triangle
inequality an annulus from r to s around a pivot at distance d of the query has nothing
closer than r - d or d - s, so a query visits annuli in the order of that bound and stops
when the bound is worse than its k-th best score.

Vectors that are null or hold null or non-finite components take no part; shorter vectors are
filled up with zeros. Ties go to the smaller id. With fewer than k candidates, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.common import partitions, read_corpus, staged

BLOCK = "cell int, near double, far double, ids binary, vectors binary"


def _clean(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    bad = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(vector_col).isNotNull() & ~bad).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    flat, offsets = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = flat
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray, longest: float, raised: bool) -> np.ndarray:
    """Distances to pivots; ``raised`` vectors have the component that brings them to the common length."""
    a, b = (vectors ** 2).sum(1)[:, None], (pivots ** 2).sum(1)[None]
    lift = np.sqrt(np.maximum(longest - b, 0)) * (np.sqrt(np.maximum(longest - a, 0)) if raised else 0)
    return np.sqrt(np.maximum((longest if raised else a) + longest - 2 * (vectors @ pivots.T + lift), 0))


def annuli(rows: DataFrame, pivots: np.ndarray, longest: float, size: int, name: str) -> DataFrame:
    """Blocks of up to ``size`` vectors that follow one another in (pivot, distance)."""
    width = pivots.shape[1]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            away = _distances(vectors, pivots, longest, True)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell]),
                                              pa.array([v.tobytes() for v in vectors], pa.binary())], ["id", "cell", "away", "vector"])

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away, ids = (batch.column(c).to_numpy() for c in ("cell", "away", "id"))
            vectors = batch.column("vector").to_pylist()
            start = np.flatnonzero(np.diff(cell, prepend=-1))
            for a, b in zip(start, np.append(start[1:], len(cell))):
                for i in range(a, b, size):
                    j = min(i + size, b)
                    yield pa.RecordBatch.from_pylist([{"cell": cell[i], "near": away[i], "far": away[j - 1], "ids": ids[i:j].tobytes(),
                                                       "vectors": b"".join(vectors[i:j])}], pa.schema([("cell", pa.int32()), ("near", pa.float64()),
                                                       ("far", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    filed = rows.mapInArrow(file, "id long, cell int, away double, vector binary")
    ranged = filed.repartitionByRange(partitions(rows.sparkSession), "cell", "away", "id").sortWithinPartitions("cell", "away", "id")
    return staged(ranged.mapInArrow(block, BLOCK), name)


class _Best:
    """The k best (score, smaller id) of several queries so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.full(queries, -np.inf)
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        floor = self.least[queries]
        if scores.shape[1] > self.k:
            floor = np.maximum(floor, -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1])
        row, col = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        query, id_, score = np.append(self.query, queries[row]), np.append(self.id, ids[col]), np.append(self.score, scores[row, col])
        order = np.lexsort((id_, -score, query))
        query, id_, score = query[order], id_[order], score[order]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < self.k
        self.query, self.id, self.score = query[kept], id_[kept], score[kept]
        full = np.arange(len(query))[kept] - first[kept] == self.k - 1
        self.least[self.query[full]] = self.score[full]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector", pivots: int = 32,
          annulus: int = 1024, query_block: int = 512, annuli_per_task: int = 16) -> DataFrame:
    """(query_id, rank, id_col, score): each query's ``k`` best vectors, itself left out.

    Scores are exact for whole-numbered components while sums stay below 2**53.
    """
    spark = vectors.sparkSession
    rows, asked = _clean(vectors, id_col, vector_col), _clean(queries, id_col, vector_col)
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    both = rows.unionByName(asked)
    sizes = both.agg(F.max(F.size("vector")), F.max(norm)).first()
    width, longest = max(sizes[0] or 1, 1), (sizes[1] or 0.0) * (1 + 1e-9)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()  # a fixed number of rows
    centres = np.zeros((max(len(chosen), 1), width))
    for i, r in enumerate(chosen):
        centres[i, :len(r["vector"])] = r["vector"]
    index = annuli(rows, centres, longest, annulus, "index")
    blocks = annuli(asked, centres, longest, query_block, "queries")

    # the stated queries meet every row in blocks: each task holds a block of queries and some annuli
    shards, groups = max(1, -(-index.count() // annuli_per_task)), max(1, blocks.count())
    spread = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("shard", spread(shards)).withColumn("block", every(groups))
    blocks = blocks.withColumn("block", spread(groups)).withColumn("shard", every(shards))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not asked.num_rows or not held.num_rows:
            return none
        best_rows = [none]
        annulus = held.select(["cell", "near", "far", "ids", "vectors"]).to_pylist()
        for part in asked.select(["ids", "vectors"]).to_pylist():
            ids, q = np.frombuffer(part["ids"], np.int64), np.frombuffer(part["vectors"]).reshape(-1, width)
            best = _Best(len(ids), k)
            away = _distances(q, centres, longest, False)
            bound = np.array([np.maximum(np.maximum(a["near"] - away[:, a["cell"]], away[:, a["cell"]] - a["far"]), 0) for a in annulus])
            reach = ((q ** 2).sum(1) + longest - bound.reshape(-1, len(ids)) ** 2) / 2  # best score an annulus can hold
            reach += 1e-6 * (1 + np.abs(longest))
            for i in np.argsort(-reach.max(1), kind="stable"):
                open_ = np.flatnonzero(reach[i] >= best.least)
                if len(open_):
                    own, v = np.frombuffer(annulus[i]["ids"], np.int64), np.frombuffer(annulus[i]["vectors"]).reshape(-1, width)
                    scores = q[open_] @ v.T
                    scores[ids[open_][:, None] == own[None]] = -np.inf
                    best.add(open_, own, scores)
            best_rows.append(pa.table({"query_id": ids[best.query], "id": best.id, "score": best.score}))
        return pa.concat_tables(best_rows)

    found = blocks.groupBy("block", "shard").cogroup(index.groupBy("block", "shard")).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def quantised(c: Column | str, scale: int = 64) -> Column:
    """Each component as floor(scale * x); null and non-finite components stay as they are."""
    whole = lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * scale).cast("double"))
    return F.transform(F.col(c).cast("array<double>") if isinstance(c, str) else c, whole)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar rows of every 20th embedding, by inner product of whole-numbered vectors."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", quantised("embedding").alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20).withColumn("score", F.col("score").cast("long"))
