"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names for intermediate tables (``spark.checkpoint.dir``).

    A local session without that setting, as in tests, gets a temporary folder of its own. A cluster's
    executors couldn't read such a folder, so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.getCheckpointDir():
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every node can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-"))
    return (root or spark.sparkContext.getCheckpointDir()).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Later steps then start from files that survive lost executors, and what precedes them is
    computed once. The files stay until the shared folder is cleared.
    """
    path = f"{shared_folder(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exact(name: str) -> Column:
    """A column of ids as text, in which pandas keeps every digit even where others are null."""
    return F.col(name).cast("string").alias(name)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Turn ids that went through pandas as text back into numbers."""
    return df.withColumn(name, F.col(name).cast("long"))


def add_columns(df: DataFrame, make: Callable[[pa.RecordBatch], list[pa.Array]], columns: str, keep: list[str],
                at_once: int = 256) -> DataFrame:
    """``keep`` and new ``columns``, which ``make`` finds from the rows of ``df``.

    It sees few rows at a time, so long ones need little memory. Kept values don't pass through
    Python and stay exact.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), at_once):
                part = batch.slice(at, at_once)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), *make(part)], names=names)

    kept = df.select(*keep).schema
    schema = kept.fromDDL(columns)
    names = [*keep, *schema.names]
    return df.mapInArrow(rows, type(kept)([*kept.fields, *schema.fields]))


def join_spread(rows: DataFrame, small: DataFrame, on: list[str], parts: int = 16) -> DataFrame:
    """Inner join with a table that has one row for each key, where many ``rows`` may share one.

    The rows of a key are dealt over ``parts`` tasks, each of which gets a copy of the other
    table's row. Null keys are equal to each other.
    """
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    copies = small.select(*[F.col(c).alias(f"__{c}") for c in on], *[c for c in small.columns if c not in on],
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("__copy"))
    match = F.col("__part") == F.col("__copy")
    for c in on:
        match &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    return rows.join(copies, match).drop("__part", "__copy", *[f"__{c}" for c in on])
