"""Spark session defaults, the shared checkpoint directory, and materialisation and concurrency helpers."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs to its session, so all sessions can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("pollscope").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower AQE's default minimum partition size so compute-heavy work on small inputs uses all cores."""
    return unless_set(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for compute-heavy work whose cost AQE would underestimate from its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pollscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(purpose: str) -> str:
    """Generate a unique directory or database name prefixed with ``purpose``."""
    return f"{purpose}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{unique_name(purpose)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` rather than truncating if they exceed ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data as a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` to run independent Spark jobs concurrently, waiting for all even if one fails."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def call_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Call zero-argument functions through ``run_concurrently`` and return their results in order."""
    return run_concurrently(spark, lambda func: func(), funcs)
