"""Readers for frame archives, in which rows with the same ``frame_id`` are duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.operators.joins import fits_broadcast
from lagcast.operators.key_filter import BloomFilter
from lagcast.sources.schemas import FRAMES, align_columns
from lagcast.sources.store import TableStore
from lagcast.sources.tables import scan_table

ROW_LOCATION = "place"

_ROW_KEY = ["frame_id", ROW_LOCATION]


def scan_frames(spark: SparkSession, location: str) -> DataFrame:
    """Read a frame table without deduplicating. ``location`` may also be the ``frames`` output of an ingest job."""
    folder, _, table = location.rstrip("/").rpartition("/")
    if folder and (store := TableStore(spark, folder)).labels and table in store:
        return align_columns(store.appended(table), FRAMES, location)
    return scan_table(spark, location, FRAMES)


def read_frames(spark: SparkSession, location: str) -> DataFrame:
    """Read a frame archive and deduplicate it by ``frame_id``."""
    return deduplicate_frames(scan_frames(spark, location))


def deduplicate_frames(frames: DataFrame) -> DataFrame:
    """Return one row per ``frame_id``.

    ``dropDuplicates`` would shuffle all pixel data to remove a few duplicates. Instead, an id-only scan builds a Bloom
    filter of the duplicated ids, and only the frames that match it are shuffled. If a job reduces frames to small rows,
    it is cheaper still to use :func:`scan_frames` and deduplicate afterwards.
    """
    duplicate_filter = BloomFilter(
        frames.groupBy("frame_id").count().filter("count > 1"), "frame_id"
    )
    return duplicate_filter.treat_suspects(
        frames, lambda candidates: candidates.dropDuplicates(["frame_id"])
    )


def with_row_location(frames: DataFrame) -> DataFrame:
    """Add ``place``, a hash of the file path and row index that distinguishes duplicates and is stable across scans."""
    return frames.withColumn(
        ROW_LOCATION, F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def select_frames(frames: DataFrame, selected: DataFrame) -> DataFrame:
    """Inner join ``frames`` to ``selected`` on ``frame_id`` and ``place``, keeping the columns of both.

    Broadcasts ``selected`` if it is small enough. Otherwise only the frames that match its Bloom filter are shuffled.
    """
    if fits_broadcast(selected):
        return frames.join(F.broadcast(selected), _ROW_KEY)
    return BloomFilter(selected, ROW_LOCATION).suspects(frames).join(selected, _ROW_KEY)


def exclude_frames(frames: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join version of :func:`select_frames`, for when most frames are kept. Shuffles only Bloom filter matches."""
    if fits_broadcast(excluded):
        return frames.join(F.broadcast(excluded), _ROW_KEY, "left_anti")
    return BloomFilter(excluded, ROW_LOCATION).treat_suspects(
        frames, lambda df: df.join(excluded, _ROW_KEY, "left_anti")
    )
