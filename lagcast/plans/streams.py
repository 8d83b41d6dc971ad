"""Streaming jobs. Each processes all available input in the data directory and returns its output table.

Rerunning a job with the same ``output`` resumes it, processing only new files. Each micro-batch reads at most
``max_files`` files per source, or a bounded number of bytes if ``max_files`` is not set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lagcast.columns import LOSS
from lagcast.config import MERCHANT_DAY_FEATURES, MERCHANT_DAY_FOREST, Periods
from lagcast.kernels.detectors import BrightRegions
from lagcast.operators.daily import build_merchant_daily_features
from lagcast.operators.detection import ClassCounter
from lagcast.operators.payments import label_payments, filter_by_period
from lagcast.operators.pooled_forest import PooledForest, fit_pooled_forest
from lagcast.plans import inputs
from lagcast.plans.inputs import DETECTIONS_TABLE, FRAMES_TABLE
from lagcast.session import new_output_path, materialize, empty_dataframe
from lagcast.sources.extracts import Extracts
from lagcast.sources.schemas import DETECTIONS, FRAMES, PAYMENTS
from lagcast.sources.tables import stream_table, get_table_path
from lagcast.streaming import cameras, payments
from lagcast.streaming.collector import FrameCollector
from lagcast.streaming.scoring import stream_merchant_predictions
from lagcast.streaming.sinks import Output

_MERCHANT_PREDICTIONS = "merchant_name string, transaction_date date, total_tx long, actual double, predicted double"


def daily_volume_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally aggregate daily payment counts, total amount and distinct cards from the payment stream."""
    return payments.stream_daily_volume(
        _read_payment_stream(spark, data_dir, max_files), _resolve_output(spark, output)
    ).finish()


def late_label_totals_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update daily label counts and known loss as labels arrive."""
    return payments.stream_label_totals(
        _read_payment_stream(spark, data_dir, max_files), _resolve_output(spark, output)
    ).finish()


def known_history_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Update each day's point-in-time loss lags and rolling sums as late data arrives."""
    return payments.stream_point_in_time_history(
        _read_payment_stream(spark, data_dir, max_files), _resolve_output(spark, output)
    ).finish()


def cancellation_load_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Count daily payments and card cancellations from the payment and card-status streams."""
    card_status = Extracts.in_folder(data_dir).card_status_stream(spark, max_files)
    stream = _read_payment_stream(spark, data_dir, max_files)
    return payments.stream_cancellation_load(
        stream, card_status, _resolve_output(spark, output)
    ).finish()


def merchant_registry_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Seed the merchant registry from the training extract and merge in the out-of-sample payment stream."""
    train_df = inputs.read_training_payments(spark, data_dir)
    stream = _read_oos_payment_stream(spark, data_dir, max_files)
    return payments.stream_merchant_registry(
        train_df, stream, _resolve_output(spark, output)
    ).finish()


def high_risk_payment_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Filter the out-of-sample payment stream to categories rated high-risk on the training data."""
    risk_df = inputs.build_category_risk(inputs.read_training_payments(spark, data_dir))
    return payments.screen_payments(
        _read_oos_payment_stream(spark, data_dir, max_files),
        risk_df,
        _resolve_output(spark, output),
    ).finish()


def stored_model_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Score streamed test-period merchant-days with a saved forest, fitted once on the training extract."""
    sink = _resolve_output(spark, output)
    periods = Periods()
    model_path = f"{sink.folder}/model"
    if not PooledForest.is_stored(spark, model_path):
        daily_df = build_merchant_daily_features(
            filter_by_period(
                inputs.read_training_payments(spark, data_dir), periods.train
            )
        )
        model = fit_pooled_forest(
            materialize(daily_df.fillna({LOSS: 0})),
            MERCHANT_DAY_FEATURES,
            LOSS,
            MERCHANT_DAY_FOREST,
        )
        if model is None:
            return empty_dataframe(spark, StructType.fromDDL(_MERCHANT_PREDICTIONS))
        model.save(model_path)
    stream = filter_by_period(
        _read_oos_payment_stream(spark, data_dir, max_files), periods.test
    )
    return stream_merchant_predictions(stream, model_path, sink).finish()


def live_surfer_counter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Count the surfers in each streamed frame using the bright-region detector."""
    frames = stream_table(
        spark, get_table_path(data_dir, FRAMES_TABLE), FRAMES, max_files
    )
    classes = inputs.detector_classes(spark, data_dir)
    return cameras.stream_object_counts(
        frames, BrightRegions, classes, _resolve_output(spark, output)
    ).finish()


def live_labelled_boxes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Return the bright-region detector's labelled high-confidence boxes and object count for each streamed frame."""
    frames = stream_table(
        spark, get_table_path(data_dir, FRAMES_TABLE), FRAMES, max_files
    )
    classes = inputs.detector_classes(spark, data_dir)
    return cameras.stream_object_counts(
        frames, BrightRegions, classes, _resolve_output(spark, output), with_boxes=True
    ).finish()


def frame_collector(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Sample, zoom and number one streamed frame per camera per five-second interval."""
    return (
        FrameCollector()
        .start(
            spark,
            get_table_path(data_dir, FRAMES_TABLE),
            _resolve_output(spark, output),
            max_files,
        )
        .finish()
    )


def crowd_per_minute_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Compute the mean and maximum surfer count per camera and minute from the detection stream."""
    detections = stream_table(
        spark, get_table_path(data_dir, DETECTIONS_TABLE), DETECTIONS, max_files
    )
    counter = ClassCounter.named(inputs.detector_classes(spark, data_dir))
    return cameras.stream_crowd_per_minute(
        detections, counter, _resolve_output(spark, output)
    ).finish()


def _read_payment_stream(
    spark: SparkSession, data_dir: str, max_files: int | None
) -> DataFrame:
    return label_payments(Extracts.in_folder(data_dir).payment_stream(spark, max_files))


def _read_oos_payment_stream(
    spark: SparkSession, data_dir: str, max_files: int | None
) -> DataFrame:
    return label_payments(
        stream_table(spark, Extracts.in_folder(data_dir).oos, PAYMENTS, max_files)
    )


def _resolve_output(spark: SparkSession, folder: str | None) -> Output:
    return Output(folder or new_output_path(spark, "stream"))
