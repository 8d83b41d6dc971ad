"""Publish date-partitioned tables to the session catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lagcast.functions.calendar import utc_date
from lagcast.session import run_concurrently, get_shuffle_partitions
from lagcast.sources import files
from lagcast.sources.store import TableStore

EVENT_DATE = "event_date"


def publish_by_date(
    spark: SparkSession, tables: Mapping[str, DataFrame], time: str, output: str
) -> None:
    """Publish each table under its name, partitioned by ``event_date``, the UTC date of ``time``.

    Data is written to new directories under ``output``, and the catalog is updated only after all writes succeed.
    An interrupted job either leaves the old tables intact or can safely be rerun, and no files are deleted. Raises
    ``ValueError`` if a name refers to a view or to a managed table, whose files would be deleted when it is dropped.
    """
    for name in tables:
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} exists and is not an external table; choose another name"
            )
    dated_tables = {
        name: df.withColumn(EVENT_DATE, utc_date(time)) for name, df in tables.items()
    }
    with TableStore(spark, output).commit() as commit:
        run_concurrently(
            spark,
            *[
                partial(_write_partitioned, df, time, commit.folder(name))
                for name, df in dated_tables.items()
            ],
        )
    for name, df in dated_tables.items():
        # The catalog would resolve a relative path against its warehouse directory.
        location = files.qualify_path(spark, commit.folder(name)).replace("'", "\\'")
        table_ddl = f"({df.schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({EVENT_DATE})"
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) {table_ddl} LOCATION '{location}'",
            {"name": name},
        )
        spark.catalog.recoverPartitions(name)


def _write_partitioned(rows: DataFrame, time: str, folder: str) -> None:
    """Write ``rows`` as Parquet, partitioned by event date.

    Range partitioning on ``time`` keeps the file count per date low and spreads skewed dates across several tasks.
    """
    repartitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), time, *rows.columns[:1]
    )
    repartitioned_df.write.partitionBy(EVENT_DATE).parquet(folder)
