"""Lake layout and file sinks.

Each feed lands under ``<root>/data/<topic>`` with its checkpoint under
``<root>/checkpoints/<topic>``; the root may be any Hadoop URI (``file:``, ``hdfs:``,
``s3a:``). A streaming file sink remembers the batches it committed in the output folder,
so a new checkpoint on an old output would silently skip data: the guard refuses that.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class LakeLayout:
    root: str

    def data_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/data/{name}"

    def checkpoint_path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, path)


def _has_files(spark: SparkSession, path: str) -> bool:
    if not _fs_exists(spark, path):
        return False
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(fs.listStatus(hpath)) > 0


def guard_sink(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse an output and a checkpoint that don't belong together.

    A new checkpoint on an output that has files, of a stream or a batch job, would hide or skip
    rows. A used checkpoint whose output is gone would never write the missing rows again.
    """
    started = _fs_exists(spark, f"{checkpoint.rstrip('/')}/commits/0")
    if _has_files(spark, output) and not _fs_exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise RuntimeError(
            f"output {output} was written by another checkpoint or job; starting a new checkpoint "
            f"({checkpoint}) there would lose data. Use the checkpoint that wrote it, or a new output.")
    if started and not _fs_exists(spark, output):
        raise RuntimeError(f"checkpoint {checkpoint} has written to an output that is gone ({output}). "
                           f"Restore the output, or start with a new checkpoint.")


def read_sink(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a file sink's committed output (the sink log hides uncommitted files)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (metadata only, no data is read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


class SnapshotTable:
    """A Parquet table replaced by whole versions, written once and never modified.

    Each version is a complete folder ``v=<n>-<token>``; Spark writes ``_SUCCESS`` into it
    when the write job commits. The current version is the greatest ``n`` with a complete
    folder, so a reader sees the table before or after a change, never in between.
    Publishing version ``n`` again when a complete copy exists does nothing, so replaying a
    step with the same number is harmless. Nothing is deleted here; retiring superseded
    versions is left to the storage's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _complete_versions(self) -> dict[int, str]:
        jvm = self.spark.sparkContext._jvm
        Path = jvm.org.apache.hadoop.fs.Path
        root = Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        found: dict[int, str] = {}
        for status in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(Path(status.getPath(), "_SUCCESS")):
                found.setdefault(int(name[2:].split("-")[0]), status.getPath().toString())
        return found

    def current_version(self) -> int | None:
        versions = self._complete_versions()
        return max(versions) if versions else None

    def version_path(self, version: int) -> str | None:
        return self._complete_versions().get(version)

    def read(self, schema=None) -> DataFrame | None:
        versions = self._complete_versions()
        if not versions:
            return None
        return read_sink(self.spark, versions[max(versions)], schema)

    def read_all(self, schema=None) -> DataFrame | None:
        """Every complete version together (for tables that grow by one version per step)."""
        versions = self._complete_versions()
        if not versions:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        # With the table as base path, Spark takes the versions' folders for a partition column "v".
        return reader.option("basePath", self.path).parquet(*[versions[v] for v in sorted(versions)]).drop("v")

    def publish(self, df: DataFrame, version: int,
                partition_by: list[str] | None = None) -> str:
        """Write ``df`` as ``version`` (once) and return the folder holding it."""
        existing = self.version_path(version)
        if existing is not None:
            return existing
        target = f"{self.path}/v={version:012d}-{uuid.uuid4().hex[:12]}"
        if partition_by:  # few files for each date, several for a large one
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.version_path(version) or target


class DatedTable:
    """A Parquet table with one row for each ``id``, kept by ``date``; a merge rewrites only dates that change.

    Every version is a short list of dates and the folder that holds each. Writes go to new folders,
    and the list is replaced once they are complete, so a reader sees the table before or after a
    merge. One job at a time may merge. Superseded folders stay for readers of earlier versions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.versions = SnapshotTable(spark, f"{self.path}/versions")

    def folders(self) -> dict[date, str]:
        """The folder of each date's rows."""
        listed = self.versions.read("date date, folder string")
        return {} if listed is None else dict(listed.collect())

    def read(self, dates: list[date] | None = None) -> DataFrame:
        """The current rows, of all dates or of some."""
        return self._rows(self.folders(), dates)

    def _rows(self, listed: dict[date, str], dates: Collection[date] | None = None) -> DataFrame:
        folders = [f"{self.path}/rows/{folder}" for day, folder in listed.items() if dates is None or day in dates]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # Spark takes the folders of single writes for a partition column of their own.
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*folders)
        return rows.select(*self.schema.names)

    def _replace(self, rows: DataFrame, kept: dict[date, str], version: int) -> dict[date, str]:
        """Publish ``rows`` beside the folders of the dates that are ``kept``, and return the new list of folders."""
        write = f"write={uuid.uuid4().hex}"
        rows.hint("rebalance", "date").write.partitionBy("date").parquet(f"{self.path}/rows/{write}")
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/rows/{write}")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
        folders = kept | {date.fromisoformat(name.removeprefix("date=")): f"{write}/{name}" for name in names}
        self.versions.publish(self.spark.createDataFrame(sorted(folders.items()), "date date, folder string").coalesce(1), version)
        return folders

    def merge(self, batch: DataFrame) -> list[date]:
        """Upsert rows with distinct ids and return the dates that changed.

        Rows equal to those in the table change nothing, so a repeated merge writes nothing. Known ids
        are mostly found under the batch's own dates, whose rows are compared in any case; of all other
        dates, only the ids are read to find those that moved.
        """
        batch = batch.select(*self.schema.names)
        version = self.versions.current_version()
        if version is None:  # the batch is read once, so it needs no cache
            return sorted(self._replace(batch, {}, 0))
        folders = self.folders()
        batch = batch.persist()
        try:
            ids = batch.select("id")
            dates = {r["date"] for r in batch.select("date").distinct().collect()}
            if others := [day for day in folders if day not in dates]:
                moved = self._rows(folders, others).select("id", "date").join(ids, "id", "left_semi").select("date")
                dates |= {r["date"] for r in moved.distinct().collect()}
            old = self._rows(folders, dates).join(ids, "id", "left_semi").select("id", F.col("date").alias("old_date"),
                                                                                 F.struct(*self.schema.names).alias("old"))
            changes = (batch.join(old, "id", "left").where(~F.struct(*self.schema.names).eqNullSafe(F.col("old")))
                       .select(*self.schema.names, "old_date").persist())
            try:
                touched = [r[0] for r in changes.select(F.explode(F.array("date", "old_date")).alias("date"))
                           .where("date IS NOT NULL").distinct().collect()]
                if touched:
                    kept = self._rows(folders, touched).join(changes.select("id"), "id", "left_anti").select(*self.schema.names)
                    self._replace(kept.union(changes.drop("old_date")), {day: f for day, f in folders.items() if day not in touched},
                                  version + 1)
                return sorted(touched)
            finally:
                changes.unpersist()
        finally:
            batch.unpersist()


class KeyedTable:
    """A table with one row for each key, written as the rows that change in each step of a stream.

    After every ``full_every`` steps it is written whole, and later reads start there. So a step costs
    as much as its changes, however long the stream has run. Writing a step again changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, full_every: int = 100):
        self.path, self.key, self.full_every = path.rstrip("/"), key, full_every
        self.spark, self.whole = spark, SnapshotTable(spark, f"{self.path}/whole")

    def _changes(self, period: int) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.path}/changes/{period}")

    def read(self, schema: T.StructType) -> DataFrame:
        """The latest row of each key."""
        period = self.whole.current_version() or 0
        stepped = T.StructType([*schema.fields, T.StructField("step", T.LongType())])
        parts = [rows for rows in (self.whole.read(stepped), self._changes(period).read_all(stepped)) if rows is not None]
        if not parts:
            return self.spark.createDataFrame([], schema)
        latest = reduce(DataFrame.union, parts).groupBy(self.key).agg(F.max_by(F.struct(*schema.names), "step").alias("row"))
        return latest.select("row.*")

    def update(self, changes: DataFrame, step: int) -> None:
        """Write the rows that ``step`` adds or replaces; steps count up from 0."""
        period = step // self.full_every
        if period and self.whole.version_path(period) is None:
            self.whole.publish(self.read(changes.schema).withColumn("step", F.lit(-1).cast("long")), period)
        self._changes(period).publish(changes.withColumn("step", F.lit(step).cast("long")), step)


def compact(table: SnapshotTable, target_file_bytes: int = 128 * 1024 * 1024,
            partition_by: list[str] | None = None) -> int:
    """Rewrite the current version of ``table`` into files near ``target_file_bytes``.

    The file count comes from the stored size (metadata only). Rows are redistributed
    round-robin, so every output file gets a fair share whatever the keys; with ``partition_by``,
    each date's rows go together instead and large dates are split. The new version
    becomes current when its write commits, and readers of the old version are never
    disturbed (its files stay until retention removes them). Returns the new version.
    """
    version = table.current_version()
    if version is None:
        raise ValueError(f"{table.path} has no current version")
    source = table.version_path(version)
    size = folder_bytes(table.spark, source)
    files = max(1, -(-size // target_file_bytes))
    df = table.spark.read.parquet(source)
    table.publish(df if partition_by else df.repartition(files), version + 1, partition_by)
    return version + 1
