"""The command line: one subcommand for each job, and ``query`` for the ready-made queries."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lagcast import config
from lagcast.jobs.forecast import run_forecast, run_scoring
from lagcast.jobs.loads import load_card_status, load_into_catalog, load_payments
from lagcast.jobs.refresh import DailyTable
from lagcast.kernels.detectors import BrightRegions, Detector
from lagcast.operators.detection import (
    detect_and_deduplicate,
    make_onnx_detector_factory,
)
from lagcast.operators.payments import label_payments
from lagcast.plans import (
    baselines,
    cameras,
    daily,
    delays,
    dimensions,
    extracts,
    forecasts,
    history,
    streams,
    training_sets,
    transactions,
)
from lagcast.session import start_session
from lagcast.sources import schemas
from lagcast.sources.extracts import Extracts
from lagcast.sources.frames import scan_frames
from lagcast.sources.store import export_table
from lagcast.sources.tables import scan_table, stream_table
from lagcast.streaming.cameras import stream_object_counts, ingest_frames
from lagcast.streaming.collector import FrameCollector
from lagcast.streaming.scoring import stream_merchant_predictions
from lagcast.streaming.sinks import Output

_QUERY_MODULES = (
    extracts,
    transactions,
    dimensions,
    daily,
    history,
    delays,
    training_sets,
    forecasts,
    baselines,
    cameras,
    streams,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Bad settings and unreadable or malformed tables end it with a message and status 1."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(start_session(f"lagcast {args.command}"), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"lagcast {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of :mod:`lagcast.plans` that need nothing but a session and a data folder, by name."""

    def required(function: Callable) -> list[str]:
        parameters = inspect.signature(function).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and required(function) == ["spark", "data_dir"]
    }


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune and fit the daily forest, and publish it with its tables, predictions and errors."""
    settings = config.ForecastSettings(
        periods=_periods_from_args(args),
        grid=config.build_forest_grid(
            **{name: getattr(args, name) for name in config.GRID_CHOICES}
        ),
        leak_free_folds=args.leak_free_folds,
        report=config.ReportSettings(
            tuple(args.horizons), args.under_weight, args.over_weight
        ),
    )
    forecast = run_forecast(spark, _extracts_from_args(args), args.output, settings)
    forecast.feature_ranking.filter("is_top").drop("is_top").orderBy("score_rank").show(
        truncate=False
    )
    forecast.error_report.orderBy("horizon").show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the training and test days with a stored model, without training."""
    run_scoring(
        spark,
        _extracts_from_args(args),
        args.model,
        args.output,
        config.ForecastSettings(periods=_periods_from_args(args)),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the four extracts and store them as one table of payments and one of card-status changes."""
    load_payments(spark, _extracts_from_args(args), args.output)
    load_card_status(spark, _extracts_from_args(args), args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the four extracts and publish them as two date-partitioned tables in the catalog."""
    load_into_catalog(spark, _extracts_from_args(args), *args.names, args.output)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep each merchant's predicted daily loss current from a stored model as payments land."""
    payments = label_payments(
        stream_table(spark, args.source, schemas.PAYMENTS, args.files_per_batch)
    )
    stream_merchant_predictions(
        payments, args.model, Output(args.output, args.every)
    ).query.awaitTermination()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one load of payments into a stored daily table."""
    payments = label_payments(scan_table(spark, args.source, schemas.PAYMENTS))
    applied = DailyTable(spark, args.output).apply(args.name, payments)
    print(
        f"{args.name}: {'applied' if applied else 'already applied, nothing changed'}"
    )


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a detector over an archive of frames and store each frame's boxes."""
    export_table(
        detect_and_deduplicate(
            scan_frames(spark, args.source), _build_detector_factory(spark, args)
        ),
        args.output,
        "detections",
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pick up frame files as they land, and store good and broken frames apart."""
    ingest_frames(
        _read_frame_stream(spark, args), Output(args.output, args.every)
    ).query.awaitTermination()


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream frames through a detector and publish how many objects of one class each shows."""
    detector = _build_detector_factory(spark, args)
    classes = scan_table(spark, args.classes, schemas.DETECTOR_CLASSES)
    rule = {
        "class_name": args.class_name,
        "min_confidence": args.min_confidence,
        "with_boxes": args.boxes,
    }
    running = stream_object_counts(
        _read_frame_stream(spark, args),
        detector,
        classes,
        Output(args.output, args.every),
        **rule,
    )
    running.query.awaitTermination()


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one streamed frame of each camera per gap, zoom into it, number it and store it."""
    collector = FrameCollector(
        timedelta(seconds=args.gap), config.CropFractions(*args.crop)
    )
    collector.start(
        spark, args.source, Output(args.output, args.every), args.files_per_batch
    ).query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder and show its first rows. A stream resumes from its output folder."""
    query = get_builtin_queries()[args.name]
    if "output" in inspect.signature(query).parameters:
        result = query(spark, args.data, output=args.output)
    elif args.output:
        result = export_table(query(spark, args.data), args.output, args.name)
    else:
        result = query(spark, args.data)
    result.show()


def _extracts_from_args(args: argparse.Namespace) -> Extracts:
    return Extracts.in_folder(args.data) if args.data else Extracts(*args.tables)


def _periods_from_args(args: argparse.Namespace) -> config.Periods:
    return config.Periods(
        config.Period(*args.train_period),
        config.Period(*args.test_period),
        args.extracted_on,
    )


def _build_detector_factory(
    spark: SparkSession, args: argparse.Namespace
) -> Callable[[], Detector]:
    if args.model is None:
        return BrightRegions
    return make_onnx_detector_factory(
        spark,
        args.model.read_bytes(),
        min_confidence=args.min_confidence,
        swap_red_and_blue=args.bgr,
    )


def _read_frame_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_table(spark, args.source, schemas.FRAMES, args.files_per_batch)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lagcast",
        epilog="A TABLE is a catalog name, or a Parquet file or folder given with a slash in its path.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        options.add_argument(
            "--output",
            required=run is not _query,
            metavar="FOLDER",
            help="where to publish",
        )
        for add_options in option_groups:
            add_options(options)
        return options

    command(_forecast, _extract_options, _period_options, _tuning_options)
    score = command(_score, _extract_options, _period_options)
    score.add_argument(
        "--model",
        required=True,
        metavar="FOLDER",
        help="the output folder of a forecast",
    )
    command(_load, _extract_options)
    publish = command(_publish, _extract_options)
    publish.add_argument(
        "--names",
        required=True,
        nargs=2,
        metavar=("PAYMENTS", "STATUS"),
        help="the tables' names",
    )
    monitor = command(_monitor, _source_option, _stream_options)
    monitor.add_argument(
        "--model",
        required=True,
        metavar="FOLDER",
        help="a stored forest of merchant days",
    )
    refresh = command(_refresh, _source_option)
    refresh.add_argument(
        "--name", required=True, help="the load's name; a name is applied only once"
    )
    command(_detect, _source_option, _detector_options)
    command(_ingest, _source_option, _stream_options)
    count = command(_count, _source_option, _stream_options, _detector_options)
    count.add_argument(
        "--classes", required=True, metavar="TABLE", help="the detector's class list"
    )
    count.add_argument(
        "--class-name", default=config.COUNTED_CLASS, help="the class to count"
    )
    count.add_argument(
        "--boxes",
        action="store_true",
        help="also publish every confident box with its label",
    )
    collect = command(_collect, _source_option, _stream_options)
    collect.add_argument(
        "--gap", type=float, default=config.FRAME_GAP.total_seconds(), metavar="SECONDS"
    )
    collect.add_argument(
        "--crop",
        type=float,
        nargs=4,
        default=(),
        metavar=("TOP", "BOTTOM", "LEFT", "RIGHT"),
    )
    query = command(_query)
    query.add_argument(
        "name",
        choices=list(get_builtin_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--data", required=True, metavar="FOLDER", help="a folder with the input tables"
    )
    return parser


def _extract_options(options: argparse.ArgumentParser) -> None:
    where = options.add_mutually_exclusive_group(required=True)
    where.add_argument(
        "--data",
        metavar="FOLDER",
        help="a folder with the four extracts under their usual names",
    )
    where.add_argument(
        "--tables", nargs=4, metavar=("TRAIN", "OOS", "STATUS_TRAIN", "STATUS_OOS")
    )


def _period_options(options: argparse.ArgumentParser) -> None:
    periods = config.Periods()
    for name, period in (
        ("--train-period", periods.train),
        ("--test-period", periods.test),
    ):
        ends = (period.first, period.last)
        options.add_argument(
            name,
            type=date.fromisoformat,
            nargs=2,
            default=ends,
            metavar=("FIRST", "LAST"),
        )
    options.add_argument(
        "--extracted-on",
        type=date.fromisoformat,
        default=periods.extracted_on,
        metavar="DATE",
    )


def _tuning_options(options: argparse.ArgumentParser) -> None:
    for name, values in config.GRID_CHOICES.items():
        flag = "--" + name.replace("_", "-")
        options.add_argument(
            flag,
            type=type(values[0]),
            nargs="+",
            default=values,
            help="default: %(default)s",
        )
    options.add_argument(
        "--leak-free-folds",
        action="store_true",
        help="cut the folds before copying peak days",
    )
    report = config.ReportSettings()
    options.add_argument(
        "--horizons", type=int, nargs="+", default=report.horizons, metavar="DAYS"
    )
    options.add_argument(
        "--under-weight", type=float, default=report.under_weight, metavar="WEIGHT"
    )
    options.add_argument(
        "--over-weight", type=float, default=report.over_weight, metavar="WEIGHT"
    )


def _source_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--source", required=True, metavar="TABLE", help="the input rows"
    )


def _stream_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else end when done",
    )
    options.add_argument(
        "--files-per-batch",
        type=int,
        metavar="COUNT",
        help="the most files in one batch",
    )


def _detector_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--model",
        type=Path,
        metavar="FILE",
        help="a trained ONNX network; else bright regions",
    )
    options.add_argument(
        "--bgr", action="store_true", help="the frames' channels are blue, green, red"
    )
    options.add_argument(
        "--min-confidence", type=float, default=config.MIN_CONFIDENCE, metavar="SCORE"
    )
