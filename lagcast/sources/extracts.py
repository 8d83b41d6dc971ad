"""Readers for the four card extracts: training and out-of-sample payments and card-status changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.columns import EXTRACT
from lagcast.sources.schemas import CARD_STATUS, PAYMENTS
from lagcast.sources.tables import scan_table, stream_table, get_table_path


def union_periods(train_df: DataFrame, oos_df: DataFrame) -> DataFrame:
    """Union both periods by column name, keeping duplicates and tagging each row with its source extract."""
    return train_df.withColumn(EXTRACT, F.lit("train")).unionByName(
        oos_df.withColumn(EXTRACT, F.lit("oos"))
    )


@dataclass(frozen=True)
class Extracts:
    """Extract locations, each a catalog table, a Parquet file or a directory of Parquet files."""

    train: str
    oos: str
    status_train: str
    status_oos: str

    @classmethod
    def in_folder(cls, data_dir: str) -> Extracts:
        """Resolve the extract locations from their default table names in ``data_dir``."""
        names = ("card_tx_train", "card_tx_oos", "card_status_train", "card_status_oos")
        return cls(*(get_table_path(data_dir, name) for name in names))

    def payments(self, spark: SparkSession, verify: bool = False) -> DataFrame:
        """Read and validate the payments from both periods; see :func:`scan_table` for ``verify``."""
        return union_periods(
            *(
                scan_table(spark, location, PAYMENTS, verify)
                for location in (self.train, self.oos)
            )
        )

    def card_status(self, spark: SparkSession) -> DataFrame:
        """Read and validate the card-status changes from both periods."""
        locations = (self.status_train, self.status_oos)
        return union_periods(
            *(scan_table(spark, location, CARD_STATUS) for location in locations)
        )

    def payment_stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the payments from both periods as a single stream."""
        locations = (self.train, self.oos)
        return union_periods(
            *(
                stream_table(spark, location, PAYMENTS, files_per_batch)
                for location in locations
            )
        )

    def card_status_stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the card-status changes from both periods as a single stream."""
        locations = (self.status_train, self.status_oos)
        return union_periods(
            *(
                stream_table(spark, location, CARD_STATUS, files_per_batch)
                for location in locations
            )
        )
