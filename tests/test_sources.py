"""Test the schema-validating readers and the load jobs that use them."""

from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from lagcast.jobs.loads import load_card_status, load_into_catalog, load_payments
from lagcast.operators.key_filter import BloomFilter
from lagcast.plans import cameras
from lagcast.sources import files
from lagcast.sources.extracts import Extracts
from lagcast.sources.frames import (
    ROW_LOCATION,
    select_frames,
    read_frames,
    exclude_frames,
    with_row_location,
)
from lagcast.sources.schemas import (
    CARD_STATUS,
    FRAMES,
    PAYMENTS,
    SchemaError,
    align_columns,
)
from lagcast.sources.store import TableStore
from lagcast.sources.tables import scan_table, stream_table, get_table_path
from lagcast.streaming.sinks import Output, append_rows
from tests.compare import (
    collect_column,
    get_executed_plan,
    collect_rows,
    count_shuffled_rows,
)
from tests.tables import (
    to_arrow_table,
    make_frame,
    make_payment,
    make_status_change,
    to_dataframe,
    write_tables,
)

ROW = make_payment(
    "2024-01-01T23:30:00.000001",
    "12.50",
    1,
    "1969-12-31T23:59:59.5",
    authorisation_response_cde="55",
)


def test_columns_resolve_by_name_regardless_of_order_case_and_source_type(
    spark, tmp_path
):
    arrow_table = to_arrow_table([ROW], PAYMENTS)
    type_overrides = {
        "id": pa.int32(),
        "transaction_datetime": pa.timestamp("us"),
        "fraud_classification_datetime": pa.timestamp("us"),
        "operation_amount": pa.float64(),
        "authorisation_response_cde": pa.int16(),
    }
    columns = {
        f.name.upper(): arrow_table[f.name].cast(type_overrides.get(f.name, f.type))
        for f in list(arrow_table.schema)[::-1]
    }
    path = str(tmp_path / "payments.parquet")
    pq.write_table(pa.table({**columns, "instalments": [3]}), path)

    assert collect_rows(scan_table(spark, path, PAYMENTS)) == [ROW]
    stream = append_rows(
        stream_table(spark, path, PAYMENTS), Output(str(tmp_path / "out")), "payments"
    )
    assert collect_rows(stream.finish()) == [ROW]


def test_schema_error_lists_all_invalid_columns(spark):
    df = to_dataframe(spark, [ROW], PAYMENTS)
    invalid_df = (
        df.drop("fraud_sp")
        .withColumns({"mcc": df.id, "operation_amount": df.mcc})
        .select("*", "id")
    )
    with pytest.raises(SchemaError) as exc_info:
        align_columns(invalid_df, PAYMENTS, "extract")
    for message in (
        "id is ambiguous",
        "amount has type string",
        "mcc has type bigint",
        "fraud_sp is missing",
    ):
        assert message in str(exc_info.value)


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    pq.write_table(
        to_arrow_table([make_frame(1, 0)], FRAMES).drop_columns("pixels"),
        tmp_path / "part.parquet",
    )
    with pytest.raises(SchemaError, match="pixels"):
        stream_table(spark, str(tmp_path), FRAMES)


def test_stream_starts_on_empty_directory(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    frames = stream_table(spark, str(tmp_path / "landing"), FRAMES)
    assert (
        collect_rows(
            append_rows(frames, Output(str(tmp_path / "out")), "frames").finish()
        )
        == []
    )


@pytest.mark.parametrize(
    "load, table, schema, column",
    [
        (load_payments, "card_tx_oos", PAYMENTS, "mcc"),
        (load_card_status, "card_status_oos", CARD_STATUS, "pan_encrypted"),
    ],
)
def test_load_writes_nothing_if_column_is_missing(
    spark, tmp_path, load, table, schema, column
):
    input_dir = write_tables(tmp_path / "data")
    pq.write_table(
        to_arrow_table([], schema).drop_columns(column),
        f"{input_dir}/{table}.parquet/part-000.parquet",
    )
    with pytest.raises(SchemaError, match=f"{table}.*{column}"):
        load(spark, Extracts.in_folder(input_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_loads_read_catalog_tables_and_are_idempotent(spark, tmp_path):
    to_dataframe(spark, [ROW, ROW], PAYMENTS).createOrReplaceTempView(
        "payments_in_catalog"
    )
    to_dataframe(
        spark, [make_status_change("2024-01-01", "06")], CARD_STATUS
    ).createOrReplaceTempView("status_in_catalog")
    file_extracts = Extracts.in_folder(
        write_tables(tmp_path / "data", card_tx_oos=[make_payment("2025-01-01", "1")])
    )
    extracts = Extracts(
        "payments_in_catalog",
        file_extracts.oos,
        "status_in_catalog",
        file_extracts.status_oos,
    )
    for _ in range(2):
        load_payments(spark, extracts, str(tmp_path / "payments"))
        load_card_status(spark, extracts, str(tmp_path / "status"))

    payments = TableStore(spark, tmp_path / "payments").latest("payments")
    assert collect_column(payments, "operation_amount", "source_extract") == [
        1,
        Decimal("12.5"),
        Decimal("12.5"),
    ]
    assert collect_column(
        TableStore(spark, tmp_path / "status").latest("card_status"), "is_cancellation"
    ) == [1]


@pytest.mark.parametrize(
    "column, stored",
    [
        (
            "operation_amount",
            pa.array([Decimal("1.230"), Decimal("1.235")], pa.decimal128(18, 3)),
        ),
        ("operation_amount", pa.array([19.99, 1.235])),
        ("operation_amount", pa.array([None, float("nan")], pa.float64())),
        ("fraud_sp", pa.array([1, 1 << 40])),
    ],
)
def test_lossy_cast_fails_job_before_writing(spark, tmp_path, column, stored):
    extracts = Extracts.in_folder(write_tables(tmp_path / "data"))
    arrow_table = (
        to_arrow_table([ROW, ROW], PAYMENTS)
        .drop_columns(column)
        .append_column(column, stored)
    )
    pq.write_table(arrow_table, f"{extracts.oos}/part-000.parquet")
    error_pattern = f"(?i)card_tx_oos.*column {column} holds {stored[1]}"
    with pytest.raises(SchemaError, match=error_pattern):
        load_payments(spark, extracts, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    with pytest.raises(SparkRuntimeException, match=error_pattern):
        extracts.payments(spark).collect()


def test_catalog_tables_are_registered_prune_partitions_and_survive_failed_rerun(
    spark, tmp_path, monkeypatch
):
    extracts = Extracts.in_folder(
        write_tables(
            tmp_path / "data", card_tx_train=[ROW, ROW, make_payment("2024-01-02")]
        )
    )
    job = partial(
        load_into_catalog,
        spark,
        extracts,
        "default.paid",
        "changed",
        str(tmp_path / "out"),
    )
    job()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda *_: 1 / 0)
        job()
    assert spark.table("paid").count() == 3
    assert collect_column(job(), "row_count", "event_date") == [2, 1]

    single_day_df = spark.table("paid").filter("event_date = DATE '2024-01-01'")
    assert collect_rows(single_day_df.select(PAYMENTS.names)) == [ROW, ROW]
    assert "FileIndex(1 paths)" in get_executed_plan(
        single_day_df
    ) and "PartitionFilters: [isnotnull" in get_executed_plan(single_day_df)
    spark.range(1).write.saveAsTable("managed_elsewhere")
    with pytest.raises(ValueError, match="not an external table"):
        load_into_catalog(
            spark, extracts, "managed_elsewhere", "changed", str(tmp_path / "out")
        )


@pytest.mark.parametrize("parts, broadcast", [(2, "10MB"), (40, "-1")])
def test_read_frames_deduplicates_and_shuffles_only_duplicates(
    spark, session_setting, tmp_path, parts, broadcast
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", broadcast)
    for part in range(parts):
        frame_ids = (0, 0, part // 2, *range(1000 + 10 * part, 1010 + 10 * part))
        rows = [
            make_frame(frame_id, frame_id, boxes=[{"confidence": 0.5}])
            for frame_id in frame_ids
        ]
        input_dir = write_tables(tmp_path, camera_frames=rows, frame_detections=rows)

    frame_ids = [*range(parts // 2), *range(1000, 1000 + 10 * parts)]
    frames = read_frames(spark, get_table_path(input_dir, "camera_frames"))
    assert collect_rows(frames, "frame_id") == [
        make_frame(frame_id, frame_id) for frame_id in frame_ids
    ]
    assert (
        0
        < count_shuffled_rows(cameras.zoomed_frames(spark, input_dir), "binary")
        <= 2 * parts
    )
    assert (
        0
        < count_shuffled_rows(cameras.confident_boxes(spark, input_dir), "array")
        <= 2 * parts
    )
    assert count_shuffled_rows(cameras.detect_objects(spark, input_dir), "binary") == 0


@pytest.mark.parametrize("broadcast, shuffled", [("10MB", 0), ("-1", 10)])
def test_select_and_exclude_shuffle_only_matching_frames(
    spark, session_setting, tmp_path, broadcast, shuffled
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", broadcast)
    input_dir = write_tables(
        tmp_path, camera_frames=[make_frame(i, i) for i in range(100)] * 2
    )
    frames = with_row_location(
        scan_table(spark, get_table_path(input_dir, "camera_frames"), FRAMES)
    )
    frame_keys = (
        frames.filter("frame_id < 10")
        .groupBy("frame_id")
        .min(ROW_LOCATION)
        .toDF("frame_id", ROW_LOCATION)
    )
    selected = select_frames(frames, frame_keys)
    remaining = exclude_frames(frames, frame_keys)
    assert collect_column(selected, "frame_id", "frame_id") == list(range(10))
    assert collect_column(remaining, "frame_id", "frame_id") == sorted(
        [*range(100), *range(10, 100)]
    )
    assert (
        count_shuffled_rows(selected, "binary")
        == count_shuffled_rows(remaining, "binary")
        == shuffled
    )


def test_undersized_bloom_filter_has_false_positives_but_no_false_negatives(spark):
    candidates = BloomFilter(spark.range(0, 3000, 3), "id", max_words=100).suspects(
        spark.range(3000)
    )
    assert candidates.filter("id % 3 = 0").count() == 1000 < candidates.count() < 1300
