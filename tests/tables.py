"""Builders for small test input tables. All cards, merchants, payments and frames are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lagcast.operators.payments import label_payments
from lagcast.sources import schemas

SCHEMAS = {
    "card_tx_train": schemas.PAYMENTS,
    "card_tx_oos": schemas.PAYMENTS,
    "card_status_train": schemas.CARD_STATUS,
    "card_status_oos": schemas.CARD_STATUS,
    "camera_frames": schemas.FRAMES,
    "frame_detections": schemas.DETECTIONS,
    "detector_classes": schemas.DETECTOR_CLASSES,
}

RECORDING_START = datetime(2025, 3, 1, 23, 58, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")


def january(day: int) -> date:
    return date(2024, 1, day)


def to_utc_timestamp(value: str | date | None) -> datetime | None:
    if value is None or isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value)).replace(tzinfo=UTC)


def make_payment(
    event_time, amount="10", fraud=None, labelled=None, **overrides
) -> dict:
    return {
        "id": 1,
        "transaction_datetime": to_utc_timestamp(event_time),
        "operation_amount": None if amount is None else Decimal(amount),
        "pan_encrypted": "card",
        "merchant_name": "shop",
        "mcc": "5411",
        "response_status_cde": "ACCP",
        "authorisation_response_cde": "00",
        "fraud_acceptor_cde": "POS",
        "fraud_sp": fraud,
        "fraud_classification_datetime": to_utc_timestamp(labelled),
        **overrides,
    }


def make_status_change(event_time, status, card="card") -> dict:
    return {
        "transaction_datetime": to_utc_timestamp(event_time),
        "pan_encrypted": card,
        "new_card_status": status,
    }


def make_frame(frame_id, second, image=None, camera=1, delay=0.0, **overrides) -> dict:
    image = (
        np.full((2, 4, 1), frame_id % 200, np.uint8)
        if image is None
        else np.asarray(image, np.uint8)
    )
    height, width, channels = image.shape
    captured_at = RECORDING_START + timedelta(seconds=second)
    return {
        "frame_id": frame_id,
        "camera_id": camera,
        "ts": captured_at,
        "arrived_at": captured_at + timedelta(seconds=delay),
        "width": width,
        "height": height,
        "channels": channels,
        "pixels": image.tobytes(),
        **overrides,
    }


def to_arrow_table(rows: list[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def to_dataframe(spark, rows: list[dict], schema):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def make_labelled_payments(spark, *rows: dict):
    return label_payments(to_dataframe(spark, list(rows), schemas.PAYMENTS))


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet part file to each table in `data_dir`. Omitted tables get a file with no rows."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(to_arrow_table(rows_by_table.get(name, []), schema), part_path)
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build randomly ordered tables with many nulls, ties, duplicates, near matches and boundary values."""
    rng = random.Random(7)
    train = _make_edge_case_payments(rng, date(2024, 11, 10), days=53) + [
        make_payment("2023-05-31T23:59:59.999999", "7", 1, "2023-06-01"),
        make_payment("2023-06-01", "8", 0, "2023-06-01", merchant_name="only once"),
        make_payment("1969-12-31T23:59:59.5", "9", 1, "1970-01-01T23:59:59.25"),
        _make_null_payment("2024-11-05"),
    ]
    oos = (
        _make_edge_case_payments(rng, date(2024, 12, 28), days=45)
        + train[200:230]
        + [
            make_payment("2024-11-01", "3", merchant_name="shop 3"),
            make_payment(
                "2025-04-29",
                "40",
                1,
                "2025-05-01",
                mcc="9999",
                merchant_name="new in test",
            ),
            make_payment("2025-04-30T23:59:59.999999", "50", 1, None, mcc="9999"),
            make_payment("2025-06-01", "60", 1, "2025-06-02"),
            make_payment("2025-06-09", "70", 1, "2025-06-09"),
            _make_null_payment("2025-03-01"),
            _make_null_payment("2025-06-10"),
        ]
    )
    statuses = ["06", "09", "06", "01", "6", "09 ", None]
    status_changes = [
        make_status_change(
            to_utc_timestamp("2024-11-01") + timedelta(hours=rng.randrange(24 * 110)),
            rng.choice(statuses),
            rng.choice(["a", "A", "", None]),
        )
        for _ in range(300)
    ]
    class_names = ["Surfer", "Swimmer", "Surfer", "Kite Surfer", "surfer"]
    rows_by_table = {
        "card_tx_train": train,
        "card_tx_oos": oos,
        "card_status_train": status_changes[:170],
        "card_status_oos": status_changes[150:],
        "camera_frames": _make_edge_case_frames(rng),
        "frame_detections": _make_edge_case_detections(rng),
    }
    for rows in rows_by_table.values():
        rows += rng.sample(rows, len(rows) // 10) + [rows[5]] * 3
        rng.shuffle(rows)
    classes = [
        {"class_index": index, "class_name": name}
        for index, name in enumerate(class_names)
    ]
    return {**rows_by_table, "detector_classes": classes}


def make_tables_with_fraud_signal() -> dict[str, list[dict]]:
    """Build the edge-case tables, drop large amounts, and add one fraud per day in MCC 6051 as a predictive signal."""
    rng = random.Random(11)
    rows_by_table = make_edge_case_tables()
    for name in ("card_tx_train", "card_tx_oos"):
        rows_by_table[name] = [
            row for row in rows_by_table[name] if (row["operation_amount"] or 0) < 1000
        ]
    for offset in range(230):
        day = date(2024, 7, 15) + timedelta(offset)
        amount = 120_000 if offset % 25 == 0 else rng.randrange(40_000)
        fraud = make_payment(
            day,
            str(amount),
            1,
            day + timedelta(offset % 140),
            mcc="6051",
            merchant_name="exchange",
        )
        rows_by_table["card_tx_train" if day.year == 2024 else "card_tx_oos"].append(
            fraud
        )
    return rows_by_table


def _make_null_payment(event_time: str) -> dict:
    null_columns = (
        "pan_encrypted",
        "merchant_name",
        "mcc",
        "authorisation_response_cde",
        "fraud_acceptor_cde",
    )
    return make_payment(event_time, None, 1, event_time, **dict.fromkeys(null_columns))


def _make_edge_case_payments(
    rng: random.Random, start_date: date, days: int
) -> list[dict]:
    merchants = [
        None,
        "",
        "c",
        "b_c",
        "a_b",
        "Café",
        "Café",
        "café ",
        "x" * 1200,
        "TROVESTA faldramp",
        "Trovésta",
        "BETMORLA PT",
        "Betmorla PT",
        "BETMORLA PT ",
        "www.Zendrovex.Example",
        "zendrovexXexample",
    ]
    response_codes = ["00", "65", "61", "14", "55", "82", "055", " 61", "+14\t"]
    response_codes += ["-55", "55.0", "N7", "", "9" * 20, "\x0182", None]
    amounts = [
        "0",
        "-12.50",
        "0.01",
        "19.99",
        "250",
        "1033.33",
        "100000",
        "100000.01",
        None,
    ]
    label_delays = [
        None,
        -86401,
        -1,
        0,
        1,
        3600,
        86399,
        86400,
        *(86400 * n for n in (2, 6, 7, 8, 14, 15, 40, 150)),
    ]
    rows = []
    for _ in range(12 * days):
        day = start_date + timedelta(
            rng.choice([offset for offset in range(days) if offset % 11 != 4])
        )
        event_time = to_utc_timestamp(day) + timedelta(
            seconds=rng.choice([0, 0.75, 43200, 86399.999999])
        )
        label_delay = rng.choice(label_delays)
        rows.append(
            make_payment(
                event_time,
                rng.choice(amounts),
                rng.choice([None, None, None, 0, -1, 1, 3]),
                (
                    None
                    if label_delay is None
                    else event_time
                    + timedelta(seconds=label_delay - rng.choice([0, 0.5]))
                ),
                id=rng.randrange(400),
                pan_encrypted=rng.choice(
                    [None, "", "a", "a", "a_b", "A", f"card {rng.randrange(30)}"]
                ),
                merchant_name=rng.choice(
                    [*merchants, *[f"shop {rng.randrange(90)}"] * 4]
                ),
                mcc=rng.choice(
                    [
                        None,
                        "",
                        "6051",
                        "4829",
                        "7995",
                        "0742",
                        "742",
                        str(3000 + rng.randrange(33)),
                    ]
                ),
                response_status_cde=rng.choice(
                    ["ACCP", "ACCP", "ACCP", "RJCT", "accp", "ACCP ", None]
                ),
                authorisation_response_cde=rng.choice(response_codes),
                fraud_acceptor_cde=rng.choice(
                    ["REMOTE", "REMOTE-WEB", " REMOTE", "remote", "POS", None]
                ),
            )
        )
    return rows


def _make_edge_case_timings(rng: random.Random, count: int) -> list[dict]:
    """Generate frame IDs, times and delays for three cameras, skewed to one, with ties, boundary gaps and long pauses."""
    elapsed_by_camera = {1: 0.0, 2: 30.0, 3: 0.0}
    timings = []
    for frame_id in rng.sample(range(10 * count), count):
        camera = rng.choice([1, 1, 1, 2, 3])
        elapsed_by_camera[camera] += rng.choices(
            [0, 0.25, 1, 2.5, 4.999999, 5, 3000], [2, 5, 8, 4, 1, 1, 0.15]
        )[0]
        delay = rng.choices(
            [0, 0.5, 30, 60, 60.000001, 2000, -20], [8, 8, 3, 1, 1, 1, 0.5]
        )[0]
        timings.append(
            {
                "frame_id": frame_id,
                "second": elapsed_by_camera[camera],
                "camera": camera,
                "delay": delay,
            }
        )
    return timings


def _make_edge_case_frames(rng: random.Random) -> list[dict]:
    pixel_rng = np.random.default_rng(7)
    invalid_overrides = [
        {"pixels": None},
        {"pixels": b""},
        {"pixels": b"cut"},
        {"width": None},
        {"height": 0},
        {"channels": None},
        {"width": 1, "height": 3, "channels": 1, "pixels": b"one"},
        {"width": 3, "height": -1, "channels": -1, "pixels": b"neg"},
        dict.fromkeys(("width", "height", "channels"), 2**31 - 1),
    ]
    rows = []
    for timing in _make_edge_case_timings(rng, 400):
        shape = rng.choice([(1, 2, 1), (3, 3, 2), (5, 7, 3), (6, 12, 1), (4, 100, 4)])
        image = pixel_rng.choice(np.array([0, 90, 199, 200, 255], np.uint8), shape)
        rows.append(
            make_frame(
                image=image,
                **timing,
                **(rng.choice(invalid_overrides) if rng.random() < 0.12 else {}),
            )
        )
    return rows


def _make_edge_case_detections(rng: random.Random) -> list[dict]:
    def make_box() -> dict | None:
        coordinates = [
            None,
            NAN,
            INFINITY,
            1e12,
            -0.75,
            -3.5,
            108.0,
            108.0,
            300.99,
            531.0,
            531.0,
            700.2,
        ]
        box = {
            "class_index": rng.choice([0, 0, 1, 2, 3, 4, 9, None]),
            "confidence": rng.choice(
                [
                    None,
                    NAN,
                    0.05,
                    0.1,
                    0.10000001,
                    0.125,
                    0.165,
                    0.375,
                    0.675,
                    0.995,
                    1.0,
                ]
            ),
            **{field: rng.choice(coordinates) for field in ("x1", "y1", "x2", "y2")},
        }
        return None if rng.random() < 0.05 else box

    return [
        make_frame(
            **timing,
            width=rng.choice([640, 640, 1920, 0, None]),
            boxes=(
                None
                if rng.random() < 0.1
                else [make_box() for _ in range(rng.randrange(7))]
            ),
        )
        for timing in _make_edge_case_timings(rng, 400)
    ]
