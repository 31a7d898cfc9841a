"""Token counts of whole texts, kept in a cache by content.

A text's count depends only on its content and on the tokenizer, so counts are stored under
the SHA-256 of the text and the digest of tokenizer file and library version. A run looks
its distinct contents up, encodes the ones nobody counted before, and adds them as a new
folder of the cache; runs at the same time can't disturb each other.

A null text is an empty one: 0 bytes, 0 tokens. Equal texts share one cache entry. Rows are
never merged: each input row gives one result row, also where ids repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import discard, read_corpus, scratch_path, staged, texts_of
from tessera.llm.tokenizing import encoder, tokenizer_file, version_digest

CACHE = "digest string, n_tokens long"


def _stored(spark: SparkSession, cache: str) -> DataFrame:
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE)
    return spark.read.schema(CACHE).option("recursiveFileLookup", "true").parquet(cache)


def token_counts(docs: DataFrame, tokenizer: str, cache: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``n_tokens``. ``cache`` is the cache's folder."""
    spark = docs.sparkSession
    cache = f"{cache.rstrip('/')}/{version_digest(tokenizer)}"
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.sha2("text", 256))
    one_of_each = texts.groupBy("digest").agg(F.min("id").alias("id"))
    stored = _stored(spark, cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    looked_up = staged(one_of_each.join(stored, "digest", "left"), "token_lookup")

    missing = looked_up.where("n_tokens is null").select(F.col("id").alias("_id"), F.col("digest").alias("_digest"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = encoder(tokenizer).count(texts_of(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    # texts stream past a hash table of ids, so they are shuffled once and never sorted
    misses = texts.join(missing.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")))
    added = scratch_path(spark, "token_run").rsplit("/", 1)[-1]
    misses.select("digest", "text").mapInArrow(count, CACHE).write.parquet(f"{cache}/{added}")
    fresh = spark.read.schema(CACHE).parquet(f"{cache}/{added}").distinct()
    counts = staged(looked_up.where("n_tokens is not null").select("digest", "n_tokens").unionByName(fresh), "token_counts")
    discard(looked_up)
    rows = texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return rows.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024,
                          cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Name a lasting ``cache`` folder to reuse counts between runs; without one, each run starts
    from an empty cache and encodes every distinct text.
    """
    docs = read_corpus(spark, data_dir, "documents")
    counts = token_counts(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), cache or scratch_path(spark, "token_cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
