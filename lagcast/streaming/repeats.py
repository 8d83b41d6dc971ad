"""Stream deduplication backed by a table rather than unbounded streaming state. Handles arbitrarily late duplicates.

A duplicate has the same event time as the original row, so each batch is compared only with stored rows from the
same dates, and its cost does not grow with the age of the stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from lagcast.functions.calendar import utc_date
from lagcast.operators.joins import null_safe_join
from lagcast.sources.store import Commit, TableStore
from lagcast.streaming.sinks import cached


@dataclass(frozen=True)
class DeduplicationState:
    """A ``table`` of seen rows, keyed by ``keys`` and partitioned by the month of the date or timestamp column ``time``."""

    table: str
    keys: tuple[str, ...] = ("frame_id",)
    time: str = "ts"

    @contextmanager
    def unseen(self, df: DataFrame, store: TableStore) -> Iterator[DataFrame]:
        """Yield the rows of ``df`` not added by an earlier batch, for use inside the block. ``df`` must be deduplicated."""
        if self.table not in store:
            yield df
            return
        with cached(df):
            event_time = F.col(self.time)
            if self._is_dated(df):
                dates = df.agg(F.collect_set(event_time)).first()[0]
                time_filter = event_time.isin(dates)
            else:
                bound_exprs = F.unix_micros(F.min(event_time)), F.unix_micros(
                    F.max(event_time)
                )
                dates, *time_range = df.agg(
                    F.collect_set(utc_date(event_time)), *bound_exprs
                ).first()
                time_filter = event_time.between(
                    *(
                        F.timestamp_micros(F.lit(bound).cast("long"))
                        for bound in time_range
                    )
                )
            seen = store.around_dates(self.table, dates, df.schema).filter(time_filter)
            yield null_safe_join(df, seen.select(*self.keys), self.keys, "left_anti")

    def add(self, df: DataFrame, commit: Commit) -> DataFrame:
        """Append new rows, sorted by event time so scans can skip other dates, and return them read back from storage."""
        return commit.write(
            self.table, df, dated_by=self.date_of(df), sorted_by=[self.time]
        )

    def add_unseen(self, df: DataFrame, commit: Commit) -> DataFrame:
        """Deduplicate ``df``, append the rows not seen before, and return them read back from storage."""
        with self.unseen(df.dropDuplicates(list(self.keys)), commit.store) as new_rows:
            return self.add(new_rows, commit)

    def date_of(self, df: DataFrame) -> Column:
        """Return the UTC date expression that determines each row's partition."""
        return F.col(self.time) if self._is_dated(df) else utc_date(self.time)

    def _is_dated(self, df: DataFrame) -> bool:
        return isinstance(df.schema[self.time].dataType, DateType)
