import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from tests.oracle import assert_frames_match, duck, spark_pandas
from tessera.streaming import events as stream


def test_daily_funnel_stream_matches_sql(spark, sf001):
    got = spark_pandas(stream.stream_daily_funnel_job(spark, sf001))
    assert_frames_match(got, duck(sf001, stream.DAILY_FUNNEL_SQL), ["event_date"])


def test_visitor_engagement_stream_matches_sql_on_odd_rows(spark, odd):
    got = spark_pandas(stream.stream_visitor_engagement_job(spark, odd))
    assert_frames_match(got, duck(odd, stream.VISITOR_ENGAGEMENT_SQL), ["user_pseudo_id"])


def _split_into_files(source: str, target: Path, parts: int) -> None:
    """Write the event rows as several files in reversed, interleaved order, plus a repeat."""
    table = pq.read_table(f"{source}/web_events.parquet")
    folder = target / "web_events.parquet"
    folder.mkdir(parents=True)
    n = table.num_rows
    reversed_rows = table.take(list(range(n - 1, -1, -1)))
    for i in range(parts):
        pq.write_table(reversed_rows.take(list(range(i, n, parts))), folder / f"part-{i}.parquet")
    pq.write_table(table.slice(0, n // 3), folder / f"part-{parts}-repeat.parquet")


def test_streams_resume_and_stay_exact_over_many_batches(spark, sf0001):
    scratch = Path(tempfile.mkdtemp(prefix="tessera-stream-"))
    data = scratch / "events"
    _split_into_files(sf0001, data, 3)
    hidden = data / "web_events.parquet" / "part-3-repeat.parquet"
    held_back = scratch / "held-back.parquet"
    shutil.copy(hidden, held_back)
    hidden.unlink()
    first = spark_pandas(stream.stream_daily_funnel_job(spark, str(data)))
    assert len(first) > 0
    # a repeated delivery arriving after the first run must change nothing
    shutil.copy(held_back, hidden)
    again = spark_pandas(stream.stream_daily_funnel_job(spark, str(data)))
    assert_frames_match(again, duck(sf0001, stream.DAILY_FUNNEL_SQL), ["event_date"])
    engagement = spark_pandas(stream.stream_visitor_engagement_job(spark, str(data)))
    assert_frames_match(engagement, duck(sf0001, stream.VISITOR_ENGAGEMENT_SQL), ["user_pseudo_id"])


def test_many_small_files_share_a_batch(spark, sf0001):
    data = Path(tempfile.mkdtemp(prefix="tessera-stream-")) / "events"
    _split_into_files(sf0001, data, 6)
    daily, _ = stream.start_daily_funnel(spark, str(data))
    queries, home = stream.start_visitor_engagement(spark, str(data))
    for query in [daily, *queries]:
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
    assert_frames_match(spark_pandas(stream.visitor_engagement_result(spark, home)), duck(sf0001, stream.VISITOR_ENGAGEMENT_SQL), ["user_pseudo_id"])


def test_visitor_engagement_reads_events_once_and_survives_a_replayed_batch(spark, sf0001):
    data = Path(tempfile.mkdtemp(prefix="tessera-stream-")) / "events"
    _split_into_files(sf0001, data, 3)
    queries, home = stream.start_visitor_engagement(spark, str(data), batch_bytes=1)
    for query in queries:
        query.awaitTermination()
    batches = [p for query in queries for p in query.recentProgress if p["numInputRows"]]
    files = len(list((data / "web_events.parquet").glob("*.parquet")))
    assert len(batches) == files
    log = f"{home}/session_parts/output"
    spark.read.parquet(log).where("_batch = 1").write.mode("append").parquet(log)
    assert_frames_match(spark_pandas(stream.visitor_engagement_result(spark, home)), duck(sf0001, stream.VISITOR_ENGAGEMENT_SQL), ["user_pseudo_id"])
