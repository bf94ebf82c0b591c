"""Batch jobs over the retained topic messages and the producer's delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake import feeds
from roadlake.operators import messages as ops
from roadlake.sources.tables import read_delivery_reports, read_envelopes, read_feed


def payload_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: empty, unreadable, mistyped messages and those lacking id or event time."""
    return ops.payload_quality_report(read_envelopes(spark, root))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages that reached the broker more than 2 minutes after their event time."""
    return ops.late_message_report(read_envelopes(spark, root))


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once to a topic, and whether the copies agree."""
    return ops.duplicate_message_report(read_envelopes(spark, root))


def hourly_feed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Messages, active devices and late messages per topic and event hour."""
    return ops.hourly_feed_volume(read_envelopes(spark, root))


def feed_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: latest event time and the 2-minute event-time watermark."""
    return ops.feed_watermarks(read_envelopes(spark, root))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered to each topic partition."""
    return ops.delivery_audit(read_envelopes(spark, root))


def undelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the producer tried to send that never reached their topic."""
    return ops.undelivered_records(read_delivery_reports(spark, root), read_envelopes(spark, root))


def lake_topic_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: record ids in both lake and topic, only in the lake, only in the topic."""
    lake = {f.topic: read_feed(spark, root, f) for f in feeds.FEEDS}
    return ops.lake_topic_reconciliation(lake, read_envelopes(spark, root))


def recover_camera_id(spark: SparkSession, root: str) -> DataFrame:
    """Camera of every traffic message, recovered where it was keyed by its own value."""
    return ops.recover_camera_id(read_envelopes(spark, root))


def approx_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices per topic and event hour (HyperLogLog++)."""
    return ops.approx_distinct_devices(read_envelopes(spark, root))


def approx_top_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices sending at least 1 % of all messages, with their message counts."""
    return ops.approx_top_devices(read_envelopes(spark, root))


def ingest_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and event hour: median, 95th percentile and maximum broker delay."""
    return ops.ingest_latency_percentiles(read_envelopes(spark, root))
