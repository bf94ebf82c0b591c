"""Starting, watching and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[int]:
    """Start stateful queries inside this block to fix their state-store partition count.

    A stateful query keeps the shuffle partition count of its first start for its whole
    life (it is recorded in the checkpoint), and adaptive execution does not resize state.
    The default is one partition per core of the cluster (``defaultParallelism``), which
    grows with the cluster instead of the fixed session default. The session setting is
    restored when the block ends; running queries keep their own.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield n
    finally:
        spark.conf.set(key, previous)


def with_trigger(writer: DataStreamWriter, available_now: bool = True,
                 processing_time: str | None = None) -> DataStreamWriter:
    """``availableNow`` processes what is there and stops (backfills, scheduled runs);
    ``processing_time`` keeps running micro-batches; neither runs batches back to back."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def await_all(spark: SparkSession, queries: list[StreamingQuery],
              timeout_s: float | None = None) -> None:
    """Block until every query ends; if any fails, stop the others and raise its error."""
    import time

    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    pending = list(queries)
    while pending:
        remaining = None if deadline is None else max(0.0, deadline - time.monotonic())
        try:
            spark.streams.awaitAnyTermination(None if remaining is None else max(remaining, 0.001))
        except StreamingQueryException:
            pass  # the sweep below finds the failed query and stops the others
        for q in list(pending):
            if not q.isActive:
                pending.remove(q)
                error = q.exception()
                if error is not None:
                    for other in pending:
                        other.stop()
                    raise error
        spark.streams.resetTerminated()
        if deadline is not None and time.monotonic() >= deadline and pending:
            raise TimeoutError(f"{len(pending)} streaming queries still running")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_parquet_sink(df: DataFrame, output: str, checkpoint: str, name: str | None = None,
                       partition_by: list[str] | None = None, available_now: bool = True,
                       processing_time: str | None = None,
                       state_partitions_count: int | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with its own checkpoint (exactly once per file sink).

    Stateful streams start with ``state_partitions_count`` state partitions (see
    ``state_partitions``)."""
    from roadlake.sources.lake import guard_sink

    guard_sink(df.sparkSession, output, checkpoint)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(df.sparkSession, state_partitions_count):
        return with_trigger(writer, available_now, processing_time).start()


def start_console_sink(df: DataFrame, checkpoint: str, rows_per_batch: int = 2 ** 31 - 1,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Print each micro-batch of an append stream to the driver's console."""
    writer = (df.writeStream.format("console").outputMode("append")
              .option("checkpointLocation", checkpoint).option("numRows", str(rows_per_batch))
              .option("truncate", "false"))
    return with_trigger(writer, available_now, processing_time).start()
