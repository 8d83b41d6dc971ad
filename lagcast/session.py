"""Spark session setup and helpers for checkpointing, size limits and parallelism."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A task that groups this many rows needs a few hundred megabytes, even if every key is distinct.
GROUPED_ROWS_PER_TASK = 250_000

RECOMMENDED_SETTINGS = {
    # Jobs checkpoint intermediate DataFrames; have Spark delete the files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of each column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A class loader per streaming session, or the default 100-entry cache, forces generated code to be recompiled.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loading ICU case mappings stalls each new executor for seconds; the JVM's are sufficient for watchlist matching.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Spark's default timestamp encoding (INT96) prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    # Keep streaming aggregation state off-heap and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The Spark UI is disabled, so avoid generating verbose descriptions for every stage of a wide plan.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def start_session(
    name: str = "lagcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Using this helper is optional; jobs work with any session.
    """
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    if _is_local(spark) and not sc.getConf().contains(_SHUFFLE_SETTING):
        # Streaming queries keep a state store per partition, and the default of 200 is far too many for one machine.
        spark.conf.set(_SHUFFLE_SETTING, sc.defaultParallelism)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lagcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory for a job with no explicit output location."""
    return f"{get_shared_dir(spark)}/lagcast/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark clean up the upstream shuffle files immediately.

    Otherwise they remain until the next garbage collection, and disk usage accumulates across a job's large steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_RELEASE_SETTING)
    conf.set(_RELEASE_SETTING, "true")
    try:
        # A query captures this setting when it is created, so no other query is affected.
        cleanup_df = rows.select("*")
    finally:
        conf.set(_RELEASE_SETTING, previous_value)
    return materialize(cleanup_df)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so small jobs share the cluster, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins and unions with it are optimized away."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).filter(F.lit(False)).select(*columns)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_SETTING))


def repartition_across_cores(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` into one partition per core.

    Adaptive query execution (AQE) sizes partitions by bytes, so it would coalesce small but compute-intensive
    groups, such as a forest's training set, into a single task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def grouping_tasks(rows: DataFrame) -> int:
    """Return the number of partitions for grouping ``rows`` by a high-cardinality key.

    The result scales with the row count to bound partition size, whereas the session's shuffle partition count is
    fixed and AQE can only lower it. Triggers a count, which reads no columns for a plain scan.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / GROUPED_ROWS_PER_TASK),
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
