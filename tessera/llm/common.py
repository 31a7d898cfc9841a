"""Helpers shared by the corpus operators: staged tables, running totals, Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import shared_dir
from tessera.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the cluster's shared folder."""
    return f"{shared_dir(spark)}/tessera/llm/{name}/{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, codec: str = "zstd", free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of files, and values drawn
    while writing (partition numbers, samples) stay the same for every later reader.
    With ``free_shuffles`` the shuffle files of the write go as soon as it has ended.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true" if free_shuffles else before)
    try:
        df.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``staged`` wrote, once nothing reads it any more."""
    spark = df.sparkSession
    folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    root = f"{shared_dir(spark)}/tessera/llm/".split(":", 1)[-1].lstrip("/")
    for folder in folders:
        if folder.split(":", 1)[-1].lstrip("/").startswith(root):
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are dealt out by ranges of ``order``, summed inside each range, and shifted by the
    total of the ranges before it; only one total per partition meets in one place. ``order``
    should tell rows apart, so that no range has to hold many equal keys.
    """
    spark = df.sparkSession
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.LongType()), T.StructField("_range", T.IntegerType())])
    position = df.columns.index(value)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            values = batch.column(position).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(values)
            columns = [*batch.columns, pa.array(ends - values), pa.array(np.full(len(values), part, np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)
            total = int(ends[-1]) if len(ends) else total

    ranged = df.repartitionByRange(partitions(spark), *order).sortWithinPartitions(*order)
    local = staged(ranged.mapInArrow(add, schema), "totals")
    sums = local.groupBy("_range").agg(F.sum(value).alias("_sum"))
    earlier = sums.alias("a").join(sums.alias("b"), F.col("b._range") < F.col("a._range"), "left").groupBy(
        F.col("a._range").alias("_range")).agg(F.coalesce(F.sum("b._sum"), F.lit(0)).alias("_before"))
    # one row per partition of the shuffle, so the broadcast is bounded by that setting
    return (local.join(F.broadcast(earlier), "_range")
            .withColumn(out, F.col(out) + F.col("_before")).drop("_range", "_before"))


def texts_of(column: pa.Array) -> list[str]:
    """The texts of an Arrow column, null as empty."""
    return [t or "" for t in column.to_pylist()]


def in_bytes(items: Iterable, size: Callable[[object], int], limit: int) -> Iterator[list]:
    """Split ``items`` into lists of about ``limit`` bytes; a larger item stands alone."""
    held, total = [], 0
    for item in items:
        n = size(item)
        if held and total + n > limit:
            yield held
            held, total = [], 0
        held.append(item)
        total += n
    if held:
        yield held


def crc_fold(key: Column | str, modulus: int) -> Column:
    """crc32 of a key's decimal text, modulo ``modulus``: a reproducible fold number."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % modulus
