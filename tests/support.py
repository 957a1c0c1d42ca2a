"""Test helpers for building small inputs, computing expected results with DuckDB, and comparing tables."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leadloom.catalog import expand_sql, named_queries
from leadloom.sources.schemas import TABLES
from leadloom.storage.folders import Folder

MARCH_10 = date(2025, 3, 10)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def send(key, day=MARCH_10, **cells):
    defaults = {"master_campaign_name": "M", "channel": "Email", "sent": 1}
    return {"utm_campaign_name": key, "sent_date": day} | defaults | cells


def lead(key, lead_id, day="2025-03-10", **cells):
    return {
        "final_utm_campaign": key,
        "lead_id": lead_id,
        "lead_created_at": day,
        "marketing_source": "email",
    } | cells


def line(key, number, amount, day="2025-03-10", model="X", **cells):
    invoice_fields = {
        "invoice_number": number,
        "invoice_model_number": model,
        "invoice_billing_amount": str(amount),
    }
    return (
        {"final_utm_campaign": key, "date_of_invoice": day, "marketing_source": "email"}
        | invoice_fields
        | cells
    )


def large_data_session(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled to force large-data plans, and a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


def _arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_input_dataframe(
    spark: SparkSession, table_name: str, *rows: dict
) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted fields are null."""
    return spark.createDataFrame(
        _arrow_table(table_name, list(rows)), TABLES[table_name]
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir`. The query can include the library's SQL files as `$name`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(expand_sql(sql)).to_arrow_table()


def _to_naive_utc(table: pa.Table | DataFrame) -> pa.Table:
    """Return an Arrow table with timestamps cast to naive UTC, matching the output of the SQL files."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def rows(df, *columns) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def rows_by_key(table: pa.Table | DataFrame, *key: str) -> dict:
    """Return the rows as dictionaries indexed by the key columns, asserting that the key is unique."""
    records = _to_naive_utc(table).to_pylist()
    records_by_key = {itemgetter(*key)(record): record for record in records}
    assert len(records_by_key) == len(records), f"{key} is not unique"
    return records_by_key


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _cells_equal(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else left == right
    )


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = _to_naive_utc(actual)
    expected = _to_naive_utc(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n\nis not\n\n{expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_cells_equal, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\nis not\n{expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def _crash_at(table_name: str, published: bool) -> AbstractContextManager:
    original_write_json = Folder.write_json

    def write_or_crash(folder: Folder, name: str, value) -> None:
        should_crash = folder.path.endswith(f"/{table_name}/versions")
        if published or not should_crash:
            original_write_json(folder, name, value)
        if should_crash:
            raise SimulatedCrash(table_name)

    return patch.object(Folder, "write_json", write_or_crash)


def crash_before_publishing(table_name: str) -> AbstractContextManager:
    return _crash_at(table_name, published=False)


def crash_after_publishing(table_name: str) -> AbstractContextManager:
    return _crash_at(table_name, published=True)


@contextmanager
def results_in_advance(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[str, str], pa.Table]]:
    """Run the queries for a module's selected tests concurrently, since each is too small to saturate the machine.

    Tests must be parametrized with `query` and `data`, where `data` names a data directory fixture.
    Queries on the edge-case dataset (`awkward_dir`) use the large-data plans.
    """
    spark = request.getfixturevalue("spark")

    def run_query(query_name: str, fixture_name: str, folder: str) -> pa.Table:
        session = (
            large_data_session(spark)
            if fixture_name == "awkward_dir"
            else spark.newSession()
        )
        return named_queries()[query_name](session, folder).toArrow()

    futures: dict[tuple[str, str], Future] = {}
    with ThreadPoolExecutor(6) as pool:
        for item in request.session.items:
            parameters = (
                item.callspec.params
                if item.module is request.module and hasattr(item, "callspec")
                else {}
            )
            case = parameters.get("query"), parameters.get("data")
            if all(case) and case not in futures:
                futures[case] = pool.submit(
                    run_query, *case, request.getfixturevalue(case[1])
                )
        yield lambda *case: futures[case].result()
        pool.shutdown(cancel_futures=True)
