"""Ingestion jobs that load the extracts of both periods into one table per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import AMOUNT, EXTRACT, TIME
from lagcast.config import FeatureSettings
from lagcast.functions.numeric import money_sum
from lagcast.operators.joins import union_by_name
from lagcast.operators.payments import flag_cancellations
from lagcast.session import materialize
from lagcast.sources.catalog import EVENT_DATE, publish_by_date
from lagcast.sources.extracts import Extracts
from lagcast.sources.store import export_table


def load_payments(spark: SparkSession, extracts: Extracts, output: str) -> DataFrame:
    """Validate both payment extracts, align their schemas and publish them as ``payments`` without deduplicating."""
    return export_table(extracts.payments(spark, verify=True), output, "payments")


def load_card_status(
    spark: SparkSession,
    extracts: Extracts,
    output: str,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Validate both card-status extracts and publish their rows with dates and cancellation flags."""
    return export_table(
        _read_flagged_status(spark, extracts, settings), output, "card_status"
    )


def load_into_catalog(
    spark: SparkSession,
    extracts: Extracts,
    payments_table: str,
    status_table: str,
    output: str,
) -> DataFrame:
    """Publish both datasets as date-partitioned catalog tables, and summarise those tables by date and extract."""
    if payments_table.lower() == status_table.lower():
        raise ValueError("the two tables need different names")
    tables = {
        payments_table: extracts.payments(spark, verify=True),
        status_table: _read_flagged_status(spark, extracts, FeatureSettings()),
    }
    publish_by_date(spark, tables, TIME, output)
    table_names = {"payments": payments_table, "card_status": status_table}
    published_df = union_by_name(
        *(
            spark.table(name).withColumn("dataset", F.lit(dataset))
            for dataset, name in table_names.items()
        )
    )
    report_df = published_df.groupBy("dataset", EVENT_DATE, EXTRACT).agg(
        F.count("*").alias("row_count"),
        F.min(TIME).alias("first_at"),
        F.max(TIME).alias("last_at"),
        money_sum(AMOUNT).alias("total_amount"),
    )
    # Materialize now, because a later run may point the same table names at different data.
    return materialize(report_df)


def _read_flagged_status(
    spark: SparkSession, extracts: Extracts, settings: FeatureSettings
) -> DataFrame:
    flagged_df = flag_cancellations(extracts.card_status(spark), settings)
    return flagged_df.select(
        *[name for name in flagged_df.columns if name != EXTRACT], EXTRACT
    )
