"""A directory of plain Parquet tables with atomic commits.

Jobs must be safe to interrupt and rerun, but ``mode("overwrite")`` deletes the old table before the new one
exists. Instead, a commit writes to new ``<table>/<commit>/`` directories and then creates the empty marker file
``_commits/<commit>``. Readers ignore directories without a marker. Existing files are never modified or deleted;
cleaning up superseded directories is left to the storage owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagcast.session import run_concurrently, empty_dataframe
from lagcast.sources import files

# Write a full snapshot every N upserts to limit the number of directories a reader must merge.
FULL_SNAPSHOT_INTERVAL = 32

_VERSION_COLUMN = "row_version"


class TableStore:
    """The committed tables in an output directory, as of when it was opened plus any commits made by this instance.

    Only one job may write to a directory at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._commits = files.list_names(spark, f"{self.path}/_commits")
        self._folders: dict[str, list[str]] = {}

    @property
    def labels(self) -> list[str]:
        """The labels of all completed commits, oldest first."""
        return [commit.split("-", 2)[2] for commit in self._commits]

    @contextmanager
    def commit(self, label: str = "run") -> Iterator[Commit]:
        """Open a commit whose writes become visible atomically when the block exits, or not at all if it fails.

        For idempotency, a job can identify its load or micro-batch in ``label`` and check :attr:`labels`
        before processing it.
        """
        if not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a label may hold only letters, digits, '-' and '_'; got {label!r}"
            )
        sequence_number = f"{len(self._commits):010d}"
        # The random component prevents a retry from colliding with files left by a failed attempt.
        commit = Commit(self, f"{sequence_number}-{uuid.uuid4().hex[:12]}-{label}")
        yield commit
        if files.glob_exists(self.spark, f"{self.path}/_commits/{sequence_number}-*"):
            raise RuntimeError(
                f"another job has written to {self.path} in the meantime"
            )
        updated_folders = {
            table: [*self.folders(table), folder]
            for table, folder in commit.written.items()
        }
        files.touch(self.spark, f"{self.path}/_commits/{commit.name}")
        self._commits.append(commit.name)
        self._folders.update(updated_folders)

    def folders(self, table: str) -> list[str]:
        """Return the committed Parquet directories of ``table``, oldest first."""
        if table not in self._folders:
            committed = set(
                files.list_names(self.spark, f"{self.path}/{table}")
            ).intersection(self._commits)
            self._folders[table] = [
                f"{self.path}/{table}/{commit}" for commit in sorted(committed)
            ]
        return self._folders[table]

    def __contains__(self, table: str) -> bool:
        return bool(self.folders(table))

    def latest(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table that is fully rewritten on each write."""
        return self._read(table, start=-1)

    def appended(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read an append-only table. If ``schema`` is given, a table with no commits is read as empty."""
        if schema is None:
            return self._read(table, start=0)
        return self._read_folders(self.folders(table), schema)

    def around_dates(
        self, table: str, dates: Iterable[date], schema: StructType
    ) -> DataFrame:
        """Read the month partitions of an append-only table that cover ``dates``. All other partitions are pruned."""
        months = ",".join({day.replace(day=1).isoformat() for day in dates})
        partitions = files.glob_paths(
            self.spark, f"{self.path}/{table}/*/month={{{months}}}"
        )
        committed = set(self._commits)
        return self._read_folders(
            [folder for folder in partitions if folder.split("/")[-2] in committed],
            schema,
        )

    def upserted(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Read an upserted table, returning the latest row per key. Null is treated as a regular key value."""
        upserts_since_snapshot = (len(self.folders(table)) - 1) % FULL_SNAPSHOT_INTERVAL
        df = self._read(table, start=-1 - upserts_since_snapshot)
        return (_get_latest_per_key(df, keys) if upserts_since_snapshot else df).drop(
            _VERSION_COLUMN
        )

    def _read_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return (
            _recursive_reader(self.spark).schema(schema).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, schema)
        )

    def _read(self, table: str, start: int) -> DataFrame:
        if table not in self:
            raise FileNotFoundError(f"{self.path} has no committed table {table}")
        return _recursive_reader(self.spark).parquet(*self.folders(table)[start:])


class Commit:
    """A pending commit to a :class:`TableStore`."""

    def __init__(self, store: TableStore, name: str) -> None:
        self.store = store
        self.name = name
        self.written: dict[str, str] = {}

    def folder(self, table: str) -> str:
        """Register and return the new directory for ``table``. The caller must write to it before the commit ends."""
        return self.written.setdefault(table, f"{self.store.path}/{table}/{self.name}")

    def write(
        self,
        table: str,
        df: DataFrame,
        dated_by: Column | None = None,
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` to ``table`` in this commit and return the rows read back from storage.

        If ``dated_by`` is given, the output is partitioned by its month and each file is sorted by ``sorted_by``.
        """
        writer = df.write
        if dated_by is not None:
            with_month = df.withColumn("month", F.trunc(dated_by, "month"))
            writer = with_month.sortWithinPartitions(
                "month", *sorted_by
            ).write.partitionBy("month")
        writer.parquet(self.folder(table))
        return (
            _recursive_reader(self.store.spark)
            .schema(df.schema)
            .parquet(self.folder(table))
        )

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently with :meth:`write`."""
        return run_concurrently(
            self.store.spark, *[partial(self.write, *table) for table in tables.items()]
        )

    def upsert(self, table: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``updates``, which must have one row per key, into ``table`` and return them read back from storage."""
        version = len(self.store.folders(table))
        df = updates.withColumn(_VERSION_COLUMN, F.lit(version))
        if version and version % FULL_SNAPSHOT_INTERVAL == 0:
            existing = self.store.upserted(table, keys).withColumn(
                _VERSION_COLUMN, F.lit(version - 1)
            )
            df = _get_latest_per_key(df.unionByName(existing), keys)
        return (
            self.write(table, df)
            .filter(F.col(_VERSION_COLUMN) == version)
            .drop(_VERSION_COLUMN)
        )


def export_table(df: DataFrame, output_path: str, table: str) -> DataFrame:
    """Commit ``df`` as the new snapshot of ``table`` under ``output_path`` and return it read back from storage."""
    with TableStore(df.sparkSession, output_path).commit() as commit:
        return commit.write(table, df)


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    version_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(_VERSION_COLUMN))
    )
    return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
