"""Tables stored as plain Parquet folders written by Spark.

Writes never modify existing files. A write that replaces rows goes to a new folder, ``<table>/<label>.v<number>``, and
is committed once Spark adds the ``_SUCCESS`` marker. A job that fails midway therefore leaves the table unchanged.
Each table supports only one writer at a time.
"""

import re
import secrets
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from pollscope.operators.joins import IdRangeFilter, join_null_safe, union_all
from pollscope.session import (
    create_local_dataframe,
    small_shuffle_partitions,
    unless_set,
)

# Version kinds: a full snapshot, a patch of changed rows, or a rollup of all patches since the last snapshot.
WHOLE, PATCH, ROLLUP = "", ".patch", ".rollup"

_VERSION_FOLDER = re.compile(
    r"(?P<path>.*/(?P<label>[^/]+?)(?P<kind>\.patch|\.rollup|)\.v(?P<number>\d+))(/_SUCCESS)?"
)


class MissingTableError(LookupError):
    """Raised when a table is read before it has been published."""


class Version(NamedTuple):
    """Metadata for a single write to a table."""

    number: int
    label: str
    kind: str
    path: str


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark supports."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def _glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer with a random attempt id, so it cannot commit task files left behind by a killed job."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))


def _write_partitions(
    df: DataFrame, partition_col: str, path: str, mode: str = "errorifexists"
) -> None:
    """Write partitioned Parquet, rebalancing so small partitions get one file and large ones span many tasks."""
    # The cost of small partitions depends on file count rather than size, so avoid coalescing them into one task.
    with small_shuffle_partitions(df.sparkSession):
        _create_writer(df.hint("rebalance", partition_col)).parquet(
            path, mode, partitionBy=partition_col
        )


def _read_partitions(
    spark: SparkSession, schema: str, root: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read some or all partitions under ``root``, listing them in one task per core rather than one per folder."""
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with unless_set(spark, conf):
        return (
            spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*(folders or [root]))
        )


class VersionedFolder:
    """A table folder with one versioned subfolder per write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _versions(self, pattern: str) -> list[Version]:
        matches = filter(
            None, map(_VERSION_FOLDER.fullmatch, _glob(self.spark, self.path, pattern))
        )
        return sorted(
            Version(int(m["number"]), m["label"], m["kind"], m["path"]) for m in matches
        )

    def _new_folder(self, label: object, kind: str = WHOLE) -> str:
        next_number = (
            max((version.number for version in self._versions("*")), default=0) + 1
        )
        return f"{self.path}/{label}{kind}.v{next_number:06d}"

    def live_versions(self) -> list[Version]:
        """Return the latest snapshot and its patches, or an empty list if nothing has been published."""
        live = []
        for version in self._versions("*/_SUCCESS"):
            retained = {WHOLE: [], ROLLUP: live[:1], PATCH: live}[version.kind]
            live = [*retained, version]
        return live

    def _required_versions(self) -> list[Version]:
        versions = self.live_versions()
        if not versions:
            raise MissingTableError(f"Nothing has been published at {self.path}.")
        return versions

    def last_label(self) -> str | None:
        """Return the label of the last committed write, such as its run day, or None if there is none."""
        versions = self.live_versions()
        return versions[-1].label if versions else None

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need. Deletion is left to the storage retention policy."""
        live = self.live_versions()
        return [
            version.path
            for version in self._versions("*")
            if live and version < live[-1] and version not in live
        ]


class Table(VersionedFolder):
    """A table that is fully replaced by each ``publish``."""

    def publish(
        self, df: DataFrame, label: object, compression: str | None = None
    ) -> str:
        """Write ``df`` as a new snapshot and return its folder."""
        folder = self._new_folder(label)
        _create_writer(df).parquet(folder, compression=compression)
        return folder

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        snapshot, *patches = self._required_versions()
        if patches:
            raise ValueError(
                f"{self.path} has patches; read it as the KeyedTable or DailyTable that wrote them."
            )
        return self.spark.read.parquet(snapshot.path)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upsert cost is proportional to the number of changed rows."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_patches: int = 30
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_patches = max_patches

    def upsert(self, changes: DataFrame, label: object) -> None:
        """Insert or replace rows. ``changes`` must have one row per key.

        Patches are compacted into one when their count reaches ``max_patches``. The full table is only rewritten once
        the patches hold at least a quarter as many rows as the snapshot.
        """
        _create_writer(changes).parquet(
            self._new_folder(label, PATCH if self.live_versions() else WHOLE)
        )
        snapshot, *patches = self.live_versions()
        if len(patches) < self.max_patches:
            return
        base_df = self.spark.read.parquet(snapshot.path)
        if 4 * self._patch_rows(base_df, patches).count() >= base_df.count():
            self.publish(self.read(), label)
        else:
            _create_writer(self._latest(self._patch_rows(base_df, patches))).parquet(
                self._new_folder(label, ROLLUP)
            )

    def _patch_rows(self, base_df: DataFrame, patches: Sequence[Version]) -> DataFrame:
        reader = self.spark.read.schema(base_df.schema)
        return union_all(
            reader.parquet(patch.path).withColumn("_version", lit(patch.number))
            for patch in patches
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return (
            changes.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", "_version")
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot, *patches = self._required_versions()
        base_df = self.spark.read.parquet(snapshot.path)
        if not patches:
            return base_df
        changes = self._patch_rows(base_df, patches)
        unchanged = join_null_safe(base_df, changes.select(*self.key), self.key, "anti")
        return unchanged.unionByName(
            self._latest(changes) if len(patches) > 1 else changes.drop("_version")
        )


class SortedLog(VersionedFolder):
    """An append-only log whose files are sorted by one column, enabling data skipping for filters on it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: str,
        max_patches: int = 30,
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.order = order
        self.max_patches = max_patches

    def _write(self, df: DataFrame, label: object, kind: str) -> None:
        _create_writer(df.sortWithinPartitions(self.order)).parquet(
            self._new_folder(label, kind)
        )

    def _rows_of(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def append(self, df: DataFrame, label: object) -> None:
        """Append rows atomically. Earlier appends are compacted first, using the same policy as ``KeyedTable``."""
        versions = self.live_versions()
        if len(versions) > self.max_patches:
            is_full_rewrite = (
                4 * self._rows_of(versions[1:]).count()
                >= self._rows_of(versions[:1]).count()
            )
            compacted = self._rows_of(
                versions if is_full_rewrite else versions[1:]
            ).repartitionByRange(self.order)
            self._write(
                compacted, versions[-1].label, WHOLE if is_full_rewrite else ROLLUP
            )
        self._write(df, label, PATCH if versions else WHOLE)

    def last_added(self) -> DataFrame:
        """Read the rows of the last committed ``append``."""
        return self._rows_of(self._required_versions()[-1:])

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._rows_of(self._required_versions())


class DailyTable(VersionedFolder):
    """A table partitioned by day (``ds``) that supports overwriting any date range."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, max_patches: int = 100
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.max_patches = max_patches

    def publish(self, df: DataFrame, label: object) -> None:
        """Replace all partitions."""
        _write_partitions(df, "ds", self._new_folder(label))

    def replace_days(self, df: DataFrame, first_day: date, last_day: date) -> None:
        """Atomically replace the partitions in an inclusive date range. Days without new rows become empty.

        After ``max_patches`` replacements, the table is compacted into a new snapshot to keep reads cheap.
        """
        versions = self._required_versions()
        in_range = df.filter(col("ds").between(first_day, last_day))
        _write_partitions(
            in_range, "ds", self._new_folder(f"{first_day}_{last_day}", PATCH)
        )
        if len(versions) >= self.max_patches:
            self.publish(self.read(), versions[0].label)

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Filters on ``ds`` benefit from partition pruning."""
        snapshot, *patches = self._required_versions()
        df = _read_partitions(self.spark, self.schema, snapshot.path)
        for patch in patches:
            is_replaced = col("ds").between(
                *map(date.fromisoformat, patch.label.split("_"))
            )
            df = df.filter(~is_replaced).unionByName(
                _read_partitions(self.spark, self.schema, patch.path)
            )
        return df


class AppendTable:
    """An append-only table with unique keys, stored in a single partitioned Parquet folder."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, partition_col: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.partition = partition_col

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been appended yet."""
        if not self._partition_folders():
            return create_local_dataframe(self.spark, [], self.schema)
        return _read_partitions(self.spark, self.schema, self.path)

    def _partition_folders(self) -> list[str]:
        return _glob(self.spark, self.path, f"{self.partition}=*")

    def append_new(
        self, df: DataFrame, partitions: Sequence[object] | None = None
    ) -> None:
        """Append only rows with new keys, which makes retries idempotent. ``df`` must have one row per key.

        If the keys can only occur in certain partitions, pass them as ``partitions`` to skip the rest. Existing keys
        are filtered to the id ranges of the incoming keys before any shuffle.
        """
        folders = self._partition_folders()
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if folder.rpartition("=")[2] in partition_values
            ]
        if folders:
            existing_keys = _read_partitions(
                self.spark, self.schema, self.path, folders
            ).select(self.key)
            df = df.join(
                IdRangeFilter(df.select(self.key)).narrow(existing_keys, self.key),
                self.key,
                "anti",
            )
        _write_partitions(df, self.partition, self.path, "append")
