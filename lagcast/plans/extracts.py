"""Validation and loading of the card extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagcast.columns import EXTRACT
from lagcast.config import Periods
from lagcast.jobs.loads import load_card_status, load_into_catalog, load_payments
from lagcast.jobs.refresh import DailyTable
from lagcast.operators.quality import count_check_failures, summarize_duplicates_by_day
from lagcast.plans import inputs
from lagcast.session import new_output_path
from lagcast.sources.extracts import Extracts, union_periods


def load_transaction_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate both payment extracts, align their schemas and write them as one table."""
    return load_payments(
        spark,
        Extracts.in_folder(data_dir),
        output or new_output_path(spark, "payments"),
    )


def load_card_status_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate both card-status extracts and write them as one table with status dates and cancellation flags."""
    return load_card_status(
        spark,
        Extracts.in_folder(data_dir),
        output or new_output_path(spark, "card-status"),
    )


def publish_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    payments_table: str = "lagcast_payments",
    status_table: str = "lagcast_card_status",
) -> DataFrame:
    """Load both datasets into date-partitioned catalog tables and return daily row counts, time ranges and amounts."""
    output = output or new_output_path(spark, "catalog")
    return load_into_catalog(
        spark, Extracts.in_folder(data_dir), payments_table, status_table, output
    )


def extract_quality_report(
    spark: SparkSession, data_dir: str, periods: Periods = Periods()
) -> DataFrame:
    """Count data quality failures that would silently distort the features, by extract and check."""
    train_failures = count_check_failures(
        inputs.read_training_payments(spark, data_dir), periods.train
    )
    oos_failures = count_check_failures(
        inputs.read_oos_payments(spark, data_dir), periods.test
    )
    return union_periods(train_failures, oos_failures).select(
        EXTRACT, "check_name", "failed_rows", "total_rows"
    )


def double_counted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from redelivery and overlapping extracts inflate daily volume and loss."""
    return summarize_duplicates_by_day(Extracts.in_folder(data_dir).payments(spark))


def daily_table_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a daily table from the training extract, then refresh it incrementally with each out-of-sample month."""
    table = DailyTable(spark, output or new_output_path(spark, "daily-table"))
    table.apply("train", inputs.read_training_payments(spark, data_dir))
    table.apply_monthly("oos", inputs.read_oos_payments(spark, data_dir))
    return table.read()
