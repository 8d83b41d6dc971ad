"""Batch and streaming readers with schema validation, for catalog tables and Parquet files or directories."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lagcast.sources import files
from lagcast.sources.schemas import align_columns, check_values

# Maximum micro-batch size when processing a backlog. A single larger file can exceed it.
MAX_BATCH_BYTES = 16 << 30


def is_path(location: str) -> bool:
    """Return whether ``location`` is a path (it has a slash or a Parquet suffix) rather than a catalog table name."""
    return "/" in location or location.endswith(".parquet")


def get_table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, which holds one Parquet file or directory per table."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession, location: str, schema: StructType, verify: bool = False
) -> DataFrame:
    """Read a table by name or path, validate it against ``schema`` and select the expected columns.

    A value that does not fit its expected type fails the job that reads it, or fails this call if ``verify`` is set.
    """
    df = spark.read.parquet(location) if is_path(location) else spark.table(location)
    if verify:
        check_values(df, schema, location)
    return align_columns(df, schema, location)


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, aligned to ``schema``.

    Existing files are validated first, because the Parquet reader would otherwise silently fill a missing column
    with nulls. The micro-batch size, and therefore the work lost on restart, is limited by ``files_per_batch`` if
    given, otherwise by ``MAX_BATCH_BYTES``.
    """
    # By default Spark skips files modified over a week before the newest one, which could drop late-arriving files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if not is_path(location):
        return align_columns(reader.table(location), schema, location)
    # The file source requires a directory or a glob, so express a single file as a glob.
    folder, slash, name = location.rpartition("/")
    source_path = (
        f"{folder}{slash}{{{name}}}" if files.is_file(spark, location) else location
    )
    return align_columns(
        reader.schema(_infer_schema(spark, location) or schema).parquet(source_path),
        schema,
        location,
    )


def _infer_schema(spark: SparkSession, path: str) -> StructType | None:
    """Infer the schema of the files at ``path``, or return ``None`` if there are no files yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
