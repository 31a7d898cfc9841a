"""Packing documents into training sequences whose sources keep a target mixture.

Each source is a queue of documents. Round-robin serves the queues in rounds: a source earns
its share of a sequence per round and sends just that, so documents are cut where a round's
credit ends and every sequence has the mixture. Only a source whose share is a few tokens
saves up for a piece worth reading. As all queues are full from the start, the round in which
a token is sent follows from its place in its queue alone. So no loop over windows is needed:
two distributed running totals give every piece its round and its place in the packed stream,
across sequences and partitions. The stream is cut every ``length`` tokens;
only the last sequence can need padding.

A null text is empty and consists of the end token alone. A null source is a source of its
own. Rows are packed one by one, also where ids repeat. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus, running_total, staged, texts_of
from tessera.llm.tokenizing import encoder, tokenizer_file

ENCODED = "row long, id long, source string, doc_tokens long, ids binary"
SALTS = 64
SHORTEST_GRANT = 64  # tokens
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string, tokens array<int>"


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, text_col: str, id_col: str, source_col: str) -> DataFrame:
    """Stored token ids of every row, the end token included."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(tokenizer)
        for batch in batches:
            end = np.asarray([end_id], e.dtype).tobytes()
            ids = [x + end for x in e.encode(texts_of(batch.column("text")))]
            sizes = pa.array([len(x) // e.dtype.itemsize for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), batch.column("source"), sizes,
                                              pa.array(ids, pa.binary())], ["row", "id", "source", "doc_tokens", "ids"])
        e.forget()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.col(text_col).alias("text"))
    return staged(rows.mapInArrow(encode, ENCODED), "token_ids")


def place_pieces(sizes: DataFrame, length: int, weights: dict[str, float] | None, longest_piece: int) -> DataFrame:
    """Where each piece of a document goes: (row, start, length, sequence_id, offset).

    ``sizes``: row, source, doc_tokens. ``weights``: a source's share of the mixture; without
    them, each source's share of all tokens, so that all queues end together. A source that
    ``weights`` leaves out is served as if it had the smallest share named.
    """
    queued = running_total(sizes, ["source", "row"], "doc_tokens", "before")
    totals = sizes.groupBy("source").agg(F.sum("doc_tokens").alias("all_tokens"))
    heads = queued.groupBy("source").agg(F.min("before").alias("head"))
    shares = totals.join(heads, "source")
    if weights:
        table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        scale = sum(weights.values())
        shares = shares.withColumn("credit", F.coalesce(F.try_element_at(table, F.col("source")), F.lit(min(weights.values()))) * length / scale)
    else:
        every = totals.agg(F.sum("all_tokens").alias("every"))
        shares = shares.join(F.broadcast(every)).withColumn("credit", F.col("all_tokens") * F.lit(float(length)) / F.col("every"))
    # a grant is a source's credit of one round, in equal parts if it is long; a very small credit is saved up over some rounds
    grant = F.when(F.col("credit") >= SHORTEST_GRANT, F.col("credit") / F.ceil(F.col("credit") / longest_piece)).otherwise(float(min(SHORTEST_GRANT, longest_piece)))
    # sources that save up start at different points, so that they don't all send in the same round
    ahead = F.when(F.col("credit") < SHORTEST_GRANT, F.pmod(F.xxhash64("source"), F.lit(1000)) / 1000).otherwise(0.0)
    # a source can hold most documents, so each is met by several copies of its share
    shares = shares.select("source", "head", "credit", grant.alias("grant"), ahead.alias("ahead"), F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt"))
    served = queued.withColumn("salt", F.col("row") % SALTS).join(shares, ["source", "salt"]).withColumn("begin", F.col("before") - F.col("head"))
    end = F.col("begin") + F.col("doc_tokens")
    # one grant more on both sides, in case a quotient is rounded; empty pieces go
    grants = F.sequence(F.floor(F.col("begin") / F.col("grant")) - 1, F.floor(end / F.col("grant")) + 1)
    cut = served.withColumn("k", F.explode(grants))
    first = F.greatest(F.col("begin"), F.ceil(F.col("k") * F.col("grant")))
    size = F.least(end, F.ceil((F.col("k") + 1) * F.col("grant"))) - first
    due = F.ceil((F.col("k") + 1 - F.col("ahead")) * F.col("grant") / F.col("credit") - 1e-6)
    pieces = cut.select(due.cast("long").alias("round"), "source", "row", (first - F.col("begin")).alias("start"), size.alias("size")).where("size > 0")
    stream = running_total(pieces, ["round", "source", "row", "start"], "size", "at")
    last = F.floor((F.col("at") + F.col("size") - 1) / length)
    placed = stream.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / length), last)))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * length)
    stop = F.least(F.col("at") + F.col("size"), (F.col("sequence_id") + 1) * length)
    return placed.select("row", (F.col("start") + begin - F.col("at")).alias("start"), (stop - begin).alias("length"),
                         "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, weights: dict[str, float] | None = None,
         longest_piece: int = 2048, with_tokens: bool = True, text_col: str = "text", id_col: str = "doc_id",
         source_col: str = "source") -> DataFrame:
    """One row per piece of a document in a sequence, with its token ids if ``with_tokens``.

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's.
    """
    encoded = encode_documents(docs, tokenizer, end_id, text_col, id_col, source_col)
    placed = place_pieces(encoded.select("row", "source", "doc_tokens"), length, weights, longest_piece)
    # a document's pieces are at most its tokens, so one list per row stays bounded
    lists = placed.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(tokenizer).dtype
        for batch in batches:
            rows = []
            for doc, source, total, ids, pieces in zip(*(batch.column(c).to_pylist() for c in ("id", "source", "doc_tokens", "ids", "pieces"))):
                ids = np.frombuffer(ids, dtype).astype("<u4")
                for p in pieces:
                    own = ids[p["start"]:p["start"] + p["length"]]
                    rows.append((doc, p["start"], p["length"], zlib.crc32(own.tobytes()), total, p["sequence_id"], p["offset"],
                                 source, own.astype(np.int32) if with_tokens else None))
            kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.int32())]
            columns = list(zip(*rows)) or [()] * len(kinds)
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    packed = encoded.join(lists.hint("shuffle_hash"), "row").mapInArrow(cut, PIECES).withColumnRenamed("id", id_col)
    return packed if with_tokens else packed.drop("tokens")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 4096 tokens at the corpus's own mixture of sources."""
    docs = read_corpus(spark, data_dir, "documents")
    return pack(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id=2, with_tokens=False)
