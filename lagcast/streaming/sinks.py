"""Exactly-once streaming sinks for appends, upserts and incremental aggregation."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType

from lagcast.operators.joins import null_safe_join, union_by_name
from lagcast.session import empty_dataframe
from lagcast.sources import files
from lagcast.sources.store import Commit, TableStore

_CHECKPOINT_DIR = "_checkpoint"

BatchWriter = Callable[[DataFrame, Commit], object]


@dataclass(frozen=True)
class Output:
    """Output location and trigger settings for a stream.

    Set ``every`` to a trigger interval, such as ``"10 seconds"``, to run until stopped. Otherwise the stream
    processes the available input and terminates.
    """

    folder: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, checkpointing in the output folder so that the checkpoint and tables stay paired."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/{_CHECKPOINT_DIR}")
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class RunningStream:
    """A started streaming ``query`` and a ``read`` function that returns its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def append_rows(
    stream_df: DataFrame, output: Output, table: str, partition_by: Sequence[str] = ()
) -> RunningStream:
    """Append a stream to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
    spark = stream_df.sparkSession
    path = f"{output.folder}/{table}"
    writer = stream_df.writeStream.format("parquet").option("path", path)

    def read() -> DataFrame:
        if not files.glob_exists(spark, f"{path}/_spark_metadata/*"):
            return empty_dataframe(spark, stream_df.schema)
        return spark.read.schema(stream_df.schema).parquet(path)

    return RunningStream(
        output.start(writer.partitionBy(*partition_by) if partition_by else writer),
        read,
    )


def commit_batches(
    writer: DataStreamWriter, store: TableStore, write_batch: BatchWriter
) -> DataStreamWriter:
    """Write each micro-batch as one idempotent commit to ``store``, so replaying a committed batch has no effect."""
    if "batch_0" in store.labels and not files.glob_exists(
        store.spark, f"{store.path}/{_CHECKPOINT_DIR}"
    ):
        # Without the checkpoint, batch IDs would restart and new batches would be mistaken for replays.
        raise FileNotFoundError(
            f"{store.path} has a stream's tables but not its checkpoint; use a new folder"
        )

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch_{batch_id}"
        if label in store.labels:
            # Stateful operators save their state only if the batch is executed, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(label) as commit:
            write_batch(batch_df, commit)

    return writer.foreachBatch(commit_once)


def start_append_stream(
    stream_df: DataFrame,
    output: Output,
    write_batch: BatchWriter,
    tables: Sequence[str],
    like: DataFrame,
) -> RunningStream:
    """Start a stream that appends each micro-batch with ``write_batch``.

    Its output is the union of ``tables``, read with the schema of ``like``.
    """
    store = TableStore(stream_df.sparkSession, output.folder)
    query = output.start(commit_batches(stream_df.writeStream, store, write_batch))
    return RunningStream(
        query,
        lambda: union_by_name(
            *(store.appended(table, like.schema) for table in tables)
        ),
    )


def upsert_aggregates(
    aggregates_df: DataFrame, output: Output, table: str, keys: Sequence[str]
) -> RunningStream:
    """Materialize a streaming aggregation, upserting only the rows that each micro-batch changes."""
    store = TableStore(aggregates_df.sparkSession, output.folder)
    writer = commit_batches(
        aggregates_df.writeStream.outputMode("update"),
        store,
        lambda batch_df, commit: commit.upsert(table, batch_df, keys),
    )
    return RunningStream(
        output.start(writer), _make_upsert_reader(store, table, keys, aggregates_df)
    )


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregation that merges per-batch results by ``keys`` into ``table``, which is its only state.

    ``combine`` maps each column to the function that merges its stored and new values, such as ``F.sum`` for a count.
    If ``time_key`` names a date or timestamp key, stored files holding only data older than the batch are skipped.
    """

    table: str
    keys: Sequence[str]
    combine: Mapping[str, Callable[[str], Column]]
    time_key: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        output: Output,
        write_batch: BatchWriter,
        like: DataFrame,
    ) -> RunningStream:
        """Start a stream that merges each micro-batch with ``write_batch``.

        Until the first commit, its output is empty and has the schema of ``like``.
        """
        store = TableStore(stream_df.sparkSession, output.folder)
        query = output.start(commit_batches(stream_df.writeStream, store, write_batch))
        return RunningStream(
            query, _make_upsert_reader(store, self.table, self.keys, like)
        )

    def merge(
        self,
        updates_df: DataFrame,
        commit: Commit,
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert merged totals for the keys in ``updates_df``. ``finish`` may add columns derived from the totals."""

        def upsert(partials_df: DataFrame) -> None:
            totals_df = partials_df.groupBy(*self.keys).agg(
                *[agg_func(name).alias(name) for name, agg_func in self.combine.items()]
            )
            commit.upsert(
                self.table, finish(totals_df) if finish else totals_df, self.keys
            )

        if self.table not in commit.store:
            upsert(updates_df)
            return
        with cached(updates_df):
            stored_df = commit.store.upserted(self.table, self.keys)
            if self.time_key:
                stored_df = stored_df.filter(
                    F.col(self.time_key) >= _min_time_literal(updates_df, self.time_key)
                )
            upsert(
                union_by_name(
                    null_safe_join(
                        stored_df, updates_df.select(*self.keys), self.keys, "left_semi"
                    ),
                    updates_df,
                )
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Partitions lost to executor failure are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _min_time_literal(rows: DataFrame, time_col: str) -> Column:
    """Return a column's earliest date or timestamp as a literal, to allow predicate pushdown."""
    if isinstance(rows.schema[time_col].dataType, DateType):
        return F.lit(rows.agg(F.min(time_col)).first()[0])
    return F.timestamp_micros(
        F.lit(rows.agg(F.unix_micros(F.min(time_col))).first()[0]).cast("long")
    )


def _make_upsert_reader(
    store: TableStore, table: str, keys: Sequence[str], like: DataFrame
) -> Callable[[], DataFrame]:
    return lambda: (
        store.upserted(table, keys)
        if table in store
        else empty_dataframe(store.spark, like.schema)
    )
