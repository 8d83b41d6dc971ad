"""Reading results, and comparing them with DuckDB's."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tests.tables import SCHEMAS


def collect_rows(result, *order: str) -> list[dict]:
    table = result.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pylist()


def collect_column(result, name: str, *order: str) -> list:
    return [row[name] for row in collect_rows(result, *order)]


def get_reference_sql(query) -> str | None:
    """The SQL that stands beside a query, if any."""
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql: str, folder: str) -> None:
    """The same columns, types and rows in any order. Only doubles may differ, by rounding errors."""
    actual, expected = result.toArrow(), run_sql(sql, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact_first = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in exact_first])
        for table in (actual, expected)
    )
    for field in actual.schema:
        found = actual[field.name]
        wanted = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert found.is_null().equals(wanted.is_null()), field.name
            np.testing.assert_allclose(
                found.to_numpy(),
                wanted.to_numpy(),
                rtol=1e-11,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not found.equals(wanted):
            assert found.to_pylist() == wanted.to_pylist(), field.name


def get_executed_plan(result) -> str:
    """The physical plan as it was finally run."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def count_shuffled_rows(result, holding: str) -> int:
    """How many rows ``holding`` a column of some type crossed a shuffle when the result was run."""

    def below(node) -> int:
        kind = node.getClass().getSimpleName()
        children = node.children()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        is_counted = (
            kind == "ShuffleExchangeExec" and holding in node.schema().simpleString()
        )
        own = node.metrics().apply("shuffleRecordsWritten").value() if is_counted else 0
        return own + sum(
            below(children.apply(place)) for place in range(children.size())
        )

    result.collect()
    return below(result._jdf.queryExecution().executedPlan())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]
