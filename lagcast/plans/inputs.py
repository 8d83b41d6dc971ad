"""Load and prepare the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lagcast.columns import MCC
from lagcast.config import FeatureSettings
from lagcast.operators.payments import label_payments
from lagcast.operators.risk import build_risk_dimension
from lagcast.sources import schemas
from lagcast.sources.extracts import Extracts
from lagcast.sources.tables import scan_table, get_table_path

FRAMES_TABLE = "camera_frames"
DETECTIONS_TABLE = "frame_detections"


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label the payments from both extracts, keeping duplicates."""
    return label_payments(Extracts.in_folder(data_dir).payments(spark))


def read_training_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label the payments from the training extract."""
    return label_payments(
        scan_table(spark, Extracts.in_folder(data_dir).train, schemas.PAYMENTS)
    )


def read_oos_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label the payments from the out-of-sample extract."""
    return label_payments(
        scan_table(spark, Extracts.in_folder(data_dir).oos, schemas.PAYMENTS)
    )


def card_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card-status changes from both extracts."""
    return Extracts.in_folder(data_dir).card_status(spark)


def build_category_risk(train_df: DataFrame) -> DataFrame:
    """Build the merchant category risk dimension with the default high-risk threshold."""
    return build_risk_dimension(train_df, MCC, FeatureSettings().high_risk_quantile)


def detector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the detector's class lookup table."""
    return scan_table(
        spark, get_table_path(data_dir, "detector_classes"), schemas.DETECTOR_CLASSES
    )
