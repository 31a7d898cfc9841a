"""Event-table stream jobs: daily funnel counts and running per-visitor totals.

Both read the event table as a file stream and keep exact distinct counts with
Structured Streaming's own state: a ``dropDuplicates`` keyed on what must count
once. The daily counts follow in a streaming aggregation in update mode; visitors' totals are
sums of what each micro-batch adds, so they need no state beside the rows seen. No watermark is set
because a row that arrives late must still count in its own shard; the state
(one entry per distinct key) therefore lives in the RocksDB state store, which
spills to the executors' disks and is snapshotted into the checkpoint.

Results go to a changelog table through ``foreachBatch``: each micro-batch
appends the keys whose totals changed, tagged with the batch id. The current
result is the newest row per key, or the sum of a key's rows over all batches. A batch replayed after a failure appends rows
identical to those it wrote before, so replays never change the answer, and
nothing is ever overwritten or deleted.

A micro-batch takes files up to a total size, not a number of files: each batch has a fixed
cost of its own, so a table in many small files needs no more batches than one in a few.

Checkpoints and the changelog sit under the shared folder, at a path derived
from the source path, so running a job again resumes where the last run stopped.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import event_param_int, row_hashes
from tessera.session import shared_dir
from tessera.sources.schemas import WEB_EVENTS
from tessera.sources.tables import read_written, table_path

USER = "user_pseudo_id"
TS = "event_timestamp"
DATE = "event_date"
NAME = "event_name"
BATCH = "_batch"
BATCH_BYTES = 1 << 30

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # counting the entries costs one more lookup for each row
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

FUNNEL_STAGES = (("visitors", None), ("viewers", "view_item"), ("carters", "add_to_cart"),
                 ("buyers", "purchase"))


def _use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store."""
    for key, value in STATE_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    digest = hashlib.sha256(source.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tessera/streams/{job}/{digest}"


def event_stream(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES,
                 name: str = "web_events") -> DataFrame:
    """The event table as a file stream with its declared nested schema.

    A table stored as a folder of files streams file by file; a table stored as
    one file streams through its parent folder restricted to that file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(WEB_EVENTS).option("maxBytesPerTrigger", batch_bytes)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.option("recursiveFileLookup", "true").parquet(path)


def changelog_writer(path: str, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """foreachBatch function appending what ``reduce`` makes of each batch's rows, with its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """Newest row per key of a changelog table (None if nothing was written yet)."""
    log = read_written(lambda: spark.read.parquet(path))
    if log is None:
        return None
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start(frame: DataFrame, home: str, part: str, trigger: dict | None = None,
          reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Start an update-mode query writing ``frame`` to the changelog at ``home/part``."""
    writer = (frame.writeStream.outputMode("update")
              .option("checkpointLocation", f"{home}/{part}/checkpoint")
              .foreachBatch(changelog_writer(f"{home}/{part}/output", reduce)))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ----------------------------------------------------------------------------- daily funnel


def daily_funnel_frame(events: DataFrame, country: str = "United States") -> DataFrame:
    """Streaming distinct visitors per shard and stage of the market's rows.

    Each row is tagged with the stages it evidences (any event, and its own funnel
    step); a (shard, visitor, stage) triple counts the first time it is seen.
    """
    stage_tags = F.array(*[F.lit(stage) if event is None else F.when(F.col(NAME) == event, F.lit(stage))
                           for stage, event in FUNNEL_STAGES])
    tagged = (events.where((F.col("geo.country") == F.lit(country)) & F.col(USER).isNotNull())
              .select(DATE, USER, F.explode(F.filter(stage_tags, lambda s: s.isNotNull())).alias("stage"))
              .dropDuplicates([DATE, USER, "stage"]))
    return tagged.groupBy(DATE).agg(*[
        F.count(F.when(F.col("stage") == stage, True)).cast("long").alias(stage) for stage, _ in FUNNEL_STAGES])


def start_daily_funnel(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                       batch_bytes: int = BATCH_BYTES) -> tuple[StreamingQuery, str]:
    _use_disk_state(spark)
    home = stream_home(spark, "daily_funnel", table_path(data_dir, "web_events"))
    query = start(daily_funnel_frame(event_stream(spark, data_dir, batch_bytes)), home, "counts", trigger)
    return query, home


def daily_funnel_result(spark: SparkSession, home: str) -> DataFrame:
    columns = [DATE] + [stage for stage, _ in FUNNEL_STAGES]
    rows = latest_rows(spark, f"{home}/counts/output", [DATE])
    if rows is None:
        schema = ", ".join([f"{DATE} string"] + [f"{s} bigint" for s, _ in FUNNEL_STAGES])
        return spark.createDataFrame([], schema)
    return rows.select(*columns)


def stream_daily_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the daily funnel counts up to date with every file present, then return them."""
    query, home = start_daily_funnel(spark, data_dir)
    query.awaitTermination()
    return daily_funnel_result(spark, home)


# ----------------------------------------------------------------------------- visitor engagement


def distinct_visitor_rows(events: DataFrame) -> DataFrame:
    """What each distinct row tells about its visitor. A stream remembers rows by their hashes alone."""
    h1, h2 = row_hashes(events.columns)
    rows = events.where(F.col(USER).isNotNull()).select(
        USER, TS, h1, F.unhex(h2).alias("_h2"),
        event_param_int("event_params", "ga_session_id").alias("session_id"),
        event_param_int("event_params", "engagement_time_msec").alias("engagement_ms"))
    return rows.dropDuplicates(["_h1", "_h2"]).drop("_h1", "_h2")


def session_totals(rows: DataFrame) -> DataFrame:
    """What distinct rows add to each visitor's sessions; rows without a session count as one of null."""
    return rows.groupBy(USER, "session_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.coalesce("engagement_ms", F.lit(0))).alias("engaged_ms"),
        F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"))


def visitor_totals(sessions: DataFrame) -> DataFrame:
    """Totals per visitor from session totals, which may be spread over several rows of a session."""
    add_up = [F.sum("events").alias("events"), F.sum("engaged_ms").alias("engaged_ms"),
              F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    whole = sessions.groupBy(USER, "session_id").agg(*add_up)
    return whole.groupBy(USER).agg(F.count("session_id").alias("sessions"), *add_up).select(
        USER, "events", "sessions", (F.col("engaged_ms") / F.lit(1000.0)).alias("engaged_seconds"), "first_seen", "last_seen")


def visitor_row_totals(events: DataFrame) -> DataFrame:
    """The same totals for a table at rest."""
    return visitor_totals(session_totals(distinct_visitor_rows(events)))


def start_visitor_engagement(spark: SparkSession, data_dir: str, trigger: dict | None = None,
                             batch_bytes: int = BATCH_BYTES) -> tuple[list[StreamingQuery], str]:
    """One query that drops rows seen before and logs what each batch's new rows add to their sessions."""
    _use_disk_state(spark)
    home = stream_home(spark, "visitor_engagement", table_path(data_dir, "web_events"))
    rows = distinct_visitor_rows(event_stream(spark, data_dir, batch_bytes))
    return [start(rows, home, "session_parts", trigger, session_totals)], home


def visitor_engagement_result(spark: SparkSession, home: str) -> DataFrame:
    log = read_written(lambda: spark.read.parquet(f"{home}/session_parts/output"))
    if log is None:
        return spark.createDataFrame([], "user_pseudo_id string, events bigint, sessions bigint, "
                                         "engaged_seconds double, first_seen bigint, last_seen bigint")
    # a batch that was replayed after a failure has its rows twice
    return visitor_totals(log.distinct())


def stream_visitor_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the per-visitor totals up to date with every file present, then return them."""
    queries, home = start_visitor_engagement(spark, data_dir)
    for query in queries:
        query.awaitTermination()
    return visitor_engagement_result(spark, home)


# ----------------------------------------------------------------------------- reference SQL

DAILY_FUNNEL_SQL = """
SELECT event_date,
       count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT CASE WHEN event_name = 'view_item' THEN user_pseudo_id END) AS viewers,
       count(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN user_pseudo_id END) AS carters,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN user_pseudo_id END) AS buyers
FROM web_events
WHERE geo.country = 'United States' AND user_pseudo_id IS NOT NULL
GROUP BY event_date
"""

VISITOR_ENGAGEMENT_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM web_events WHERE user_pseudo_id IS NOT NULL),
params AS (
  SELECT user_pseudo_id, event_timestamp,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_ms
  FROM distinct_rows)
SELECT user_pseudo_id,
       count(*) AS events,
       count(DISTINCT session_id) AS sessions,
       sum(coalesce(engagement_ms, 0)) / 1000.0 AS engaged_seconds,
       min(event_timestamp) AS first_seen,
       max(event_timestamp) AS last_seen
FROM params
GROUP BY user_pseudo_id
"""
