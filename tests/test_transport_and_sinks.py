"""Transports and sinks: Kafka options, console output and observed delivery metrics."""

import json
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from roadlake.plans import lake, streams
from roadlake.sources.tables import read_envelopes
from roadlake.sources.transport import KafkaTransport, ParquetTransport, offsets_json
from roadlake.streaming.runner import run_to_end, start_console_sink


def test_kafka_reader_options():
    kafka = KafkaTransport("broker:9092", {"kafka.security.protocol": "SSL"})
    opts = kafka.reader_options(["vehical_data", "gps_data"], max_offsets_per_trigger=1000)
    assert opts == {"kafka.bootstrap.servers": "broker:9092",
                    "subscribe": "vehical_data,gps_data", "startingOffsets": "earliest",
                    "failOnDataLoss": "true", "kafka.security.protocol": "SSL",
                    "maxOffsetsPerTrigger": "1000"}
    assert kafka.reader_options(["t"], starting="latest")["startingOffsets"] == "latest"
    assert offsets_json([(0, 41), (3, 7)], "t") == '{"t": {"0": 42, "3": 8}}'


def test_console_sink_prints_batches(spark, data_root):
    root = f"{data_root}/sf0.001"
    df = streams.topic_transport(root).read_stream(spark, ["weather_data"])
    query = run_to_end(start_console_sink(df.select(F.col("key").cast("string")),
                                          tempfile.mkdtemp(prefix="console-")))
    progress = [p for p in query.recentProgress if p["numInputRows"]]
    assert "Console" in progress[0]["sink"]["description"]
    expected = read_envelopes(spark, root).count()  # the file source counts rows before the topic filter
    assert sum(p["numInputRows"] for p in progress) == expected


def test_delivery_metrics_are_observed(spark, data_root):
    root = f"{data_root}/sf0.001"
    streams.streaming_delivery_audit(spark, root)
    query = streams._last_queries["streaming_delivery_audit"]
    delivered = sum(p["observedMetrics"]["delivered"]["messages"]
                    for p in query.recentProgress if "delivered" in p.get("observedMetrics", {}))
    assert delivered == read_envelopes(spark, root).count()


def test_parquet_transport_offsets_continue(spark, data_root):
    path = tempfile.mkdtemp(prefix="topics-")
    transport = ParquetTransport(path)
    msgs = read_envelopes(spark, f"{data_root}/sf0.001").select("topic", "key", "value")
    transport.write(msgs)
    transport.write(msgs)
    log = transport.read_batch(spark)
    assert log.count() == 2 * msgs.count()
    assert log.select("topic", "partition", "offset").distinct().count() == log.count()


def test_kafka_tail_starts_at_the_latest_offset(monkeypatch):
    asked = {}
    monkeypatch.setattr(KafkaTransport, "read_stream", lambda self, spark, topics, **how: asked.update(how, topics=topics))
    KafkaTransport("broker:9092").read_new(None, "gps_data", "/work")
    assert asked == {"starting": "latest", "topics": ["gps_data"]}


def test_published_messages_carry_their_rows(spark, data_root):
    root = f"{data_root}/odd"
    sent = [(r["topic"], r["key"], r["value"]) for r in lake.publish_feed(spark, root).collect()]
    payloads = [(r["topic"], r["value"]) for r in lake.encode_feed_json(spark, root).collect()]
    assert Counter((t, v.decode()) for t, _, v in sent) == Counter(payloads)
    assert all((k.decode() if k is not None else None) == json.loads(v).get("id") for _, k, v in sent)
