"""Test that the stored daily table matches a full rebuild after incremental loads, replays and failures."""

import pytest

from lagcast.jobs.refresh import DailyTable
from lagcast.plans.extracts_sql import DAILY_TABLE_REFRESH
from lagcast.sources import files
from lagcast.sources.store import TableStore
from tests.compare import assert_matches_sql, collect_column, collect_rows
from tests.tables import january, make_labelled_payments, make_payment, write_tables


def test_incremental_load_updates_only_affected_dates(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    table.apply(
        "first",
        make_labelled_payments(
            spark,
            *[make_payment(january(day), merchant_name=None) for day in (5, 5, 6, 7)]
        ),
    )
    late_payments = make_labelled_payments(
        spark,
        make_payment(january(3), merchant_name=None),
        make_payment(january(6), "4", 1, pan_encrypted="card"),
    )
    assert table.apply("late", late_payments)
    assert not table.apply("late", late_payments)

    assert [
        tuple(row.values()) for row in collect_rows(table.read(), "transaction_date")
    ] == [
        (january(3), 1, 1, 1, 0),
        (january(5), 2, 1, 0, 0),
        (january(6), 2, 1, 1, 4),
        (january(7), 1, 1, 0, 0),
    ]
    rewritten_dates = collect_column(
        TableStore(spark, tmp_path).latest("days"),
        "transaction_date",
        "transaction_date",
    )
    assert rewritten_dates == [january(3), january(5), january(6)]


def test_failed_refresh_resumes_from_last_committed_load(spark, tmp_path, monkeypatch):
    rows = [
        make_payment(day, "2", 1)
        for day in ("2024-12-31T23:59:59.999999", "2025-01-01", "2025-01-01")
    ]
    payments = make_labelled_payments(spark, *rows)
    original_touch = files.touch

    def fail_january_commit(spark, marker_path):
        if marker_path.endswith("2025-01"):
            raise OSError("made-up crash")
        original_touch(spark, marker_path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", fail_january_commit)
        DailyTable(spark, str(tmp_path / "out")).apply_monthly("oos", payments)
    assert TableStore(spark, tmp_path / "out").labels == ["oos-2024-12"]

    table = DailyTable(spark, str(tmp_path / "out"))
    table.apply("empty", payments.filter("id < 0"))
    table.apply_monthly("oos", payments)
    assert_matches_sql(
        table.read(),
        DAILY_TABLE_REFRESH,
        write_tables(tmp_path / "data", card_tx_oos=rows),
    )
