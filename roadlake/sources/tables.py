"""Batch readers for the lake (landed feed tables, topic envelopes, delivery reports) and tables between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.feeds import DELIVERY_REPORTS, ENVELOPES, Feed
from roadlake.session import new_run_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of Parquet files)."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """A landed feed table, columns as the ingestion job lands them."""
    return read_table(spark, root, feed.table).select(*feed.columns)


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The retained topic messages as Kafka-style envelopes."""
    return read_table(spark, root, ENVELOPES)


def read_delivery_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DELIVERY_REPORTS)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps then start from files that survive lost executors, and what precedes them is
    computed once. The files stay until the work folder is cleared.
    """
    path = new_run_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
