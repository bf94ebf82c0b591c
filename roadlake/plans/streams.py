"""Streaming jobs: landing the feeds, tail and replay, and live analytics.

Without more, a job streams the retained topic messages (``feed_messages``) of ``root`` in one
available-now run into a fresh folder under the shared work folder (``spark.checkpoint.dir``),
and returns what its sink committed. Given a ``Live``, the same job reads any transport, continues
from the checkpoint in the folder named there, and can keep running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadlake import feeds
from roadlake.feeds import ARRIVALS, ENVELOPES, Feed
from roadlake.operators.messages import quarantine
from roadlake.session import new_run_dir
from roadlake.sources.lake import KeyedTable, LakeLayout, SnapshotTable, path_exists
from roadlake.sources.transport import KafkaTransport, ParquetTransport
from roadlake.streaming import ingest, live
from roadlake.streaming.runner import (run_to_end, start_parquet_sink, state_partitions,
                                       with_trigger)

REPLAY_TOPIC = feeds.VEHICLE.topic
# The most recent query of each snapshot job, for inspecting its progress and metrics.
_last_queries: dict = {}


@dataclass(frozen=True)
class Live:
    """Where a live job reads and keeps its table and checkpoint, and how often it runs.

    Without ``processing_time`` a job takes what is there and stops. With it, the job runs on after
    its function has returned the table as written so far; ``spark.streams`` lists its query.
    """

    transport: KafkaTransport | ParquetTransport
    work_dir: str
    processing_time: str | None = None


def topic_transport(root: str) -> ParquetTransport:
    """The retained messages of ``root`` as a topic transport."""
    return ParquetTransport(root, glob=f"{ENVELOPES}.parquet")


def _setting(spark: SparkSession, job: str, root: str | None, run: Live | None) -> Live:
    return run or Live(topic_transport(root), new_run_dir(spark, job))


def _land(spark: SparkSession, root: str, feed_list: tuple[Feed, ...]) -> ingest.FeedPipeline:
    layout = LakeLayout(new_run_dir(spark, "lake"))
    pipeline = ingest.FeedPipeline(spark, topic_transport(root).read_stream, layout, feed_list)
    pipeline.start(available_now=True)
    pipeline.await_termination()
    return pipeline


def ingest_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land all five topics into their lake tables; per topic, rows landed and all-NULL rows."""
    return ingest.landing_summary(_land(spark, root, feeds.FEEDS))


def ingest_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Land topic vehical_data into the vehicle table and return its rows."""
    return _land(spark, root, (feeds.VEHICLE,)).landed(feeds.VEHICLE)


def ingest_gps(spark: SparkSession, root: str) -> DataFrame:
    """Land topic gps_data into the gps table and return its rows."""
    return _land(spark, root, (feeds.GPS,)).landed(feeds.GPS)


def ingest_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Land topic traffic_data into the traffic table and return its rows."""
    return _land(spark, root, (feeds.TRAFFIC,)).landed(feeds.TRAFFIC)


def ingest_weather(spark: SparkSession, root: str) -> DataFrame:
    """Land topic weather_data into the weather table and return its rows."""
    return _land(spark, root, (feeds.WEATHER,)).landed(feeds.WEATHER)


def ingest_emergency(spark: SparkSession, root: str) -> DataFrame:
    """Land topic emergency_data into the emergency table and return its rows."""
    return _land(spark, root, (feeds.EMERGENCY,)).landed(feeds.EMERGENCY)


def _append_run(spark: SparkSession, job: str, root: str | None, run: Live | None, topics: list[str] | None,
                analyse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append what ``analyse`` makes of the topics to a Parquet table, and return the table."""
    run = _setting(spark, job, root, run)
    once, out = run.processing_time is None, f"{run.work_dir}/out"
    df = analyse(run.transport.read_stream(spark, topics))
    query = start_parquet_sink(df, out, f"{run.work_dir}/checkpoint", name=job, available_now=once,
                               processing_time=run.processing_time)
    if once:
        run_to_end(query)
    if not path_exists(spark, out):
        return spark.createDataFrame([], df.schema)
    return spark.read.schema(df.schema).parquet(out)


def topic_replay(spark: SparkSession, root: str | None, topic: str = REPLAY_TOPIC, run: Live | None = None) -> DataFrame:
    """Raw envelopes of one topic from its oldest retained message (or from the checkpoint)."""
    return _append_run(spark, "topic_replay", root, run, [topic], lambda envelopes: envelopes)


def tail_topic_console(spark: SparkSession, root: str | None, topic: str = REPLAY_TOPIC,
                       run: Live | None = None) -> DataFrame:
    """Print key and value of messages arriving after the first start; return those rows.

    Without a ``Live``, the topic holds the retained messages of ``root`` at the first start, and
    its ``arriving_messages`` reach it afterwards.
    """
    if run is None:
        run = Live(ParquetTransport(root, glob=f"{ARRIVALS}.parquet"), new_run_dir(spark, "tail_topic_console"))
        topic_transport(root).fix_start(spark, topic, run.work_dir)
    return ingest.tail_topic(spark, run.transport, topic, run.work_dir, run.processing_time is None,
                             run.processing_time)


def quarantine_bad_messages(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Set aside unreadable, empty and mistyped messages with their raw text."""
    return _append_run(spark, "quarantine", root, run, None, quarantine)


def _snapshot_run(spark: SparkSession, job: str, root: str | None, run: Live | None, topics: list[str] | None,
                  analyse: Callable[[DataFrame], DataFrame], mode: str) -> DataFrame:
    """Run an aggregating stream whose sink replaces a snapshot table on every micro-batch."""
    run = _setting(spark, job, root, run)
    table = SnapshotTable(spark, f"{run.work_dir}/table")
    df = analyse(run.transport.read_stream(spark, topics))

    writer = (df.writeStream.outputMode(mode).foreachBatch(table.publish)
              .option("checkpointLocation", f"{run.work_dir}/checkpoint").queryName(job))
    with state_partitions(spark):
        query = with_trigger(writer, run.processing_time is None, run.processing_time).start()
    _last_queries[job] = query
    if run.processing_time is None:
        run_to_end(query)
    result = table.read(df.schema)
    return result if result is not None else spark.createDataFrame([], df.schema)


def _keyed_run(spark: SparkSession, job: str, run: Live, topics: list[str] | None,
               analyse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep a table with one row per device up to date; each micro-batch writes only those that change."""
    table = KeyedTable(spark, f"{run.work_dir}/table", "device_id")
    df = analyse(run.transport.read_stream(spark, topics))
    writer = (df.writeStream.outputMode("update").foreachBatch(table.update)
              .option("checkpointLocation", f"{run.work_dir}/checkpoint").queryName(job))
    with state_partitions(spark):
        query = with_trigger(writer, run.processing_time is None, run.processing_time).start()
    if run.processing_time is None:
        run_to_end(query)
    return table.read(df.schema)


def streaming_latest_position(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Live table of each vehicle's last known position, upserted per micro-batch."""
    job = "streaming_latest_position"
    return _keyed_run(spark, job, _setting(spark, job, root, run), [feeds.VEHICLE.topic], live.latest_position_updates)


def live_vehicle_board(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Live board of all vehicles: where each is, how fast, at which camera, in what weather, with which incident.

    Without a ``Live``, the job takes the retained messages of ``root``, stops, and resumes when its
    ``arriving_messages`` have joined them.
    """
    job = "live_vehicle_board"
    if run is None:
        first = _setting(spark, job, root, None)
        _keyed_run(spark, job, first, None, live.vehicle_board)
        run = Live(ParquetTransport(root, glob=f"{{{ENVELOPES},{ARRIVALS}}}.parquet"), first.work_dir)
    return _keyed_run(spark, job, run, None, live.vehicle_board)


def streaming_incident_warnings(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Warn each vehicle once when another has reported an active incident shortly ahead of it."""
    job = "streaming_incident_warnings"
    run = _setting(spark, job, root, run)
    table = SnapshotTable(spark, f"{run.work_dir}/table")
    df = live.incident_warnings(run.transport.read_stream(spark, [feeds.VEHICLE.topic, feeds.EMERGENCY.topic]))
    writer = (df.writeStream.foreachBatch(live.WarnOnce(table)).queryName(job)
              .option("checkpointLocation", f"{run.work_dir}/checkpoint"))
    with state_partitions(spark):
        query = with_trigger(writer, run.processing_time is None, run.processing_time).start()
    if run.processing_time is None:
        run_to_end(query)
    written = table.read_all(df.schema)
    return (spark.createDataFrame([], df.schema) if written is None else written).drop("date")


def streaming_delivery_audit(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Running delivered-message counts per topic partition (complete mode); each
    micro-batch's own count is reported as the query metric ``delivered``."""
    return _snapshot_run(spark, "streaming_delivery_audit", root, run, None, live.delivery_counts, "complete")


def streaming_traffic_windows(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Per camera and minute, emitted once the watermark closes the window."""
    return _append_run(spark, "streaming_traffic_windows", root, run, [feeds.TRAFFIC.topic, feeds.VEHICLE.topic], live.traffic_windows)


def streaming_congestion(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Congestion alerts for closed camera-minutes."""
    return _append_run(spark, "streaming_congestion", root, run, [feeds.TRAFFIC.topic, feeds.VEHICLE.topic], live.congestion)


def streaming_weather_windows(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Five-minute weather summaries per condition, emitted once each window closes."""
    return _append_run(spark, "streaming_weather_windows", root, run, [feeds.WEATHER.topic], live.weather_windows)


def streaming_join_feeds(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Ticks reassembled live from the five feed streams."""
    return _append_run(spark, "streaming_join_feeds", root, run, None, live.join_feeds)


def streaming_cut_at_arrival(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Each device's positions up to its first arrival, released once the watermark passes."""
    return _append_run(spark, "streaming_cut_at_arrival", root, run, [feeds.VEHICLE.topic], live.cut_at_arrival)


def streaming_trip_sessions(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Trips closed after five minutes of silence, with points and distance."""
    return _append_run(spark, "streaming_trip_sessions", root, run, [feeds.VEHICLE.topic], live.trip_sessions)


def append_once(spark: SparkSession, df: DataFrame, work_dir: str, name: str, available_now: bool = True,
                processing_time: str | None = None) -> DataFrame:
    """Append a stream of dated rows to the table in ``work_dir``, each id once; return the table.

    Running again with the same folder continues from its checkpoint.
    """
    table = SnapshotTable(spark, f"{work_dir}/table")
    writer = (df.writeStream.foreachBatch(live.AppendOnce(table)).queryName(name)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    query = with_trigger(writer, available_now, processing_time).start()
    if available_now:
        run_to_end(query)
    schema = df.drop("partition", "offset").schema
    written = table.read_all(schema)
    return written.select(*schema.names) if written is not None else spark.createDataFrame([], schema)


def _append_once_run(spark: SparkSession, job: str, root: str | None, run: Live | None, topic: str,
                     analyse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    run = _setting(spark, job, root, run)
    return append_once(spark, analyse(run.transport.read_stream(spark, [topic])), run.work_dir, job,
                       run.processing_time is None, run.processing_time)


def streaming_dedup_feed(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Curated vehicle rows landed by date as they stream."""
    return _append_once_run(spark, "streaming_dedup_feed", root, run, feeds.VEHICLE.topic, live.dedup_feed)


def streaming_active_incidents(spark: SparkSession, root: str | None, run: Live | None = None) -> DataFrame:
    """Alert feed of active incidents of a real type."""
    return _append_once_run(spark, "streaming_active_incidents", root, run, feeds.EMERGENCY.topic,
                            live.active_incidents).drop("date")
