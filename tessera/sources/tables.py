"""Reading the raw tables and writing results as versioned tables.

A table folder ``<data_dir>/<name>.parquet`` is read with its declared schema. The
event log may be one Parquet folder or a folder partitioned by ``event_date``;
either way the shard range is a filter Catalyst pushes into the scan (a partition
filter on the partitioned layout, a Parquet row-group filter otherwise).

Written tables are never overwritten in place. Each write goes to a new version
folder under ``<shared>/tessera/tables/<name>/`` and is recorded in an append-only
catalog; readers take the newest version. "Replacing an earlier run" therefore
means superseding it, and no job deletes data it did not create in the same run.

A table can also be recorded under the state of the sources it was made from. Jobs that only
need such a table read the stored one, and make it anew once a source or setting has changed.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import shared_dir
from tessera.sources.schemas import SCHEMAS

CATALOG_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written_at", T.LongType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options) -> DataFrame:
    """Read a snapshot or lookup table with an explicit schema (CSV or Parquet)."""
    schema = schema or SCHEMAS[name]
    reader = spark.read.schema(schema).options(**options)
    if fmt == "csv":
        return reader.option("header", "true").csv(f"{data_dir.rstrip('/')}/{name}.csv")
    return reader.format(fmt).load(table_path(data_dir, name))


def scan_events(spark: SparkSession, data_dir: str, start: str, end: str,
                name: str = "web_events") -> DataFrame:
    """Event rows whose ``yyyyMMdd`` shard lies in ``[start, end]`` inclusive."""
    events = read_table(spark, data_dir, name)
    return events.where(F.col("event_date").between(start, end))


def read_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if nothing was written there yet. Other read errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_version() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def _catalog_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/tessera/catalog"


def _record(spark: SparkSession, kind: str, name: str, alias: str, version: str, path: str) -> None:
    """Add a catalog entry in a folder of its own, so that jobs running at once don't share a commit."""
    row = [(kind, name, alias, version, path, time.time_ns())]
    spark.createDataFrame(row, CATALOG_SCHEMA).coalesce(1).write.parquet(f"{_catalog_path(spark)}/{uuid.uuid4().hex}")


def latest_path(spark: SparkSession, kind: str, name: str, alias: str = "") -> str | None:
    """Path of the newest registered version of a table or model, or None."""
    catalog = read_written(lambda: spark.read.schema(CATALOG_SCHEMA).option("recursiveFileLookup", "true").parquet(_catalog_path(spark)))
    if catalog is None:
        return None
    rows = (catalog.where((F.col("kind") == kind) & (F.col("name") == name) & (F.col("alias") == alias))
            .orderBy(F.col("written_at").desc(), F.col("version").desc()).limit(1).collect())
    return rows[0]["path"] if rows else None


def source_state(spark: SparkSession, data_dir: str, names: list[str], settings: object = None) -> str:
    """A fingerprint of the files of source tables (path, size, time of change) and of settings. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, n) for n in names])
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha256(repr((*state, sorted(names), settings)).encode()).hexdigest()


def stored_table(spark: SparkSession, name: str, state: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Table ``name`` as stored for ``state``, or what ``build`` makes and stores now."""
    path = latest_path(spark, "table", name, state)
    return spark.read.parquet(path) if path else build()


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None, state: str | None = None) -> DataFrame:
    """Write ``df`` as the newest version of table ``name`` and return it read back.

    ``state`` names the sources it was made from, for ``stored_table``; take it before reading them.

    Reading back cuts the lineage: later stages start from the stored files, and a
    lost executor costs a re-read instead of a recomputation of the whole plan.
    """
    spark = df.sparkSession
    version = new_version()
    path = f"{shared_dir(spark)}/tessera/tables/{name}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    for alias in filter(lambda a: a is not None, ("", state)):
        _record(spark, "table", name, alias, version, path)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def read_latest(spark: SparkSession, name: str) -> DataFrame | None:
    path = latest_path(spark, "table", name)
    return spark.read.parquet(path) if path else None


def register_model_path(spark: SparkSession, name: str, alias: str) -> tuple[str, str]:
    """A fresh folder for a model version; call ``record_model`` once it is saved."""
    version = new_version()
    return version, f"{shared_dir(spark)}/tessera/models/{name}/{version}"


def record_model(spark: SparkSession, name: str, alias: str, version: str, path: str) -> None:
    _record(spark, "model", name, alias, version, path)
