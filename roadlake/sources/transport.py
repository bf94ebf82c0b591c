"""Topic transports with one envelope schema.

``KafkaTransport`` talks to a broker through Spark's Kafka connector. ``ParquetTransport``
keeps the same envelopes in a Parquet folder, which Spark's file source streams
incrementally; it serves backfills from a lake copy of the topics and environments without
a broker. Both return envelope DataFrames, so every operator works on either.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.feeds import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, FEEDS
from roadlake.sources.lake import SnapshotTable, path_exists


@dataclass
class KafkaTransport:
    """Kafka topics via ``format("kafka")`` (needs the spark-sql-kafka package)."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self, topics: list[str], starting: str = "earliest",
                       max_offsets_per_trigger: int | None = None) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers,
                "subscribe": ",".join(topics), "startingOffsets": starting,
                "failOnDataLoss": "true", **self.options}
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return opts

    def read_stream(self, spark: SparkSession, topics: list[str] | None = None, starting: str = "earliest",
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
        """Envelopes of ``topics``, or of every feed's topic."""
        topics = topics or [f.topic for f in FEEDS]
        reader = spark.readStream.format("kafka")
        for k, v in self.reader_options(topics, starting, max_offsets_per_trigger).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)

    def read_new(self, spark: SparkSession, topic: str, work_dir: str) -> DataFrame:
        """Messages that arrive after the first start; the query's checkpoint keeps that place."""
        return self.read_stream(spark, [topic], starting="latest")

    def read_batch(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        reader = spark.read.format("kafka")
        for k, v in self.reader_options(topics).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)

    def write(self, messages: DataFrame) -> None:
        """Send ``(topic, key, value)`` rows; the sink batches sends (at least once)."""
        writer = messages.select("topic", "key", "value").write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).save()


@dataclass
class ParquetTransport:
    """Envelopes kept as Parquet under ``path``; ``glob`` selects the files of the topic log."""

    path: str
    glob: str | None = None

    def _reader(self, spark: SparkSession, streaming: bool):
        reader = spark.readStream if streaming else spark.read
        reader = reader.schema(ENVELOPE_SCHEMA)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        return reader

    def read_stream(self, spark: SparkSession, topics: list[str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self._reader(spark, True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(self.path).select(*ENVELOPE_COLUMNS)
        return df.where(F.col("topic").isin(topics)) if topics else df

    def read_batch(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        df = self._reader(spark, False).parquet(self.path).select(*ENVELOPE_COLUMNS)
        return df.where(F.col("topic").isin(topics)) if topics else df

    def fix_start(self, spark: SparkSession, topic: str, work_dir: str) -> SnapshotTable:
        """Keep the topic's last offsets in ``work_dir``, unless an earlier start has done so."""
        positions = SnapshotTable(spark, f"{work_dir}/start_positions")
        if positions.current_version() is None:
            positions.publish(self.read_batch(spark, [topic]).groupBy("partition")
                              .agg(F.max("offset").alias("start_offset")), 0)
        return positions

    def read_new(self, spark: SparkSession, topic: str, work_dir: str) -> DataFrame:
        """Messages that arrive after the first start, whose place is kept in ``work_dir``."""
        positions = self.fix_start(spark, topic, work_dir)
        # One row per topic partition: bounded by the topic configuration, safe to broadcast.
        start = F.broadcast(positions.read("partition int, start_offset bigint"))
        return (self.read_stream(spark, [topic]).join(start, "partition", "left")
                .where(F.col("offset") > F.coalesce("start_offset", F.lit(-1))).select(*ENVELOPE_COLUMNS))

    def write(self, messages: DataFrame, broker_time=None) -> None:
        """Append ``(topic, key, value)`` rows as envelopes of partition 0.

        Their offsets are unique and follow those already in the log, with gaps.
        """
        spark = messages.sparkSession
        last = self.read_batch(spark).agg(F.max("offset")).first()[0] if path_exists(spark, self.path) else None
        (messages.withColumn("partition", F.lit(0))
         .withColumn("offset", F.monotonically_increasing_id() + (0 if last is None else last + 1))
         .withColumn("timestamp", F.current_timestamp() if broker_time is None else broker_time)
         .withColumn("timestampType", F.lit(0)).select(*ENVELOPE_COLUMNS)
         .write.mode("append").parquet(self.path))


def offsets_json(rows: list[tuple[int, int]], topic: str) -> str:
    """Kafka ``startingOffsets`` JSON for explicit per-partition positions."""
    return json.dumps({topic: {str(p): o + 1 for p, o in rows}})
