"""Helpers for building test data, comparing results and simulating job crashes."""

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide import schemas
from clicktide.operators.dictionaries import Dictionaries
from clicktide.sources.files import Location
from clicktide.sources.tables import table_path

NOON = datetime(2025, 3, 4, 12, tzinfo=UTC)


def at(seconds: float = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(seconds=seconds, microseconds=micros)


def make_event(**overrides) -> dict:
    """Build a default stored event with optional field overrides."""
    defaults = dict(
        src=1,
        dest=0,
        method="GET",
        ts=NOON,
        key=0,
        size=10,
        referral=2,
        agent=0,
        cluster=0,
    )
    return defaults | overrides


def make_click(seq: int, **overrides) -> dict:
    """Build a valid raw click that uses ``seq`` as its key, with optional field overrides."""
    defaults = dict(
        src=1,
        dest="a.test",
        method="GET",
        ts=NOON,
        key=seq,
        size=10,
        referral="",
        agent="Agent/1",
    )
    return {"seq": seq, "received_at": NOON} | defaults | overrides


def make_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[dict], schema: StructType = schemas.EVENTS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_table(data_dir: Path, name: str, records: Iterable[dict]) -> None:
    pq.write_table(
        make_arrow_table(records, schemas.TABLES[name]), table_path(data_dir, name)
    )


def make_small_dictionaries(spark: SparkSession, **options) -> Dictionaries:
    """Build lookup tables for :func:`make_click`: two URLs, the empty referrer and one user agent."""
    dests = [
        {"id": dest_id, "url": url}
        for dest_id, url in enumerate(["a.test", "b.test", "", None])
    ]
    agents = [{"id": 0, "name": "Agent/1"}]
    return Dictionaries(
        make_df(spark, dests, schemas.DESTS),
        make_df(spark, agents, schemas.AGENTS),
        **options,
    )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as a sorted list of tuples, with timestamps as timezone-aware UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        _cast_to_utc(table.column(name)).to_pylist()
        for name in columns or table.column_names
    )
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: Path | str, expected_sql: str
) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_tables_equal(actual, connection.sql(expected_sql).to_arrow_table())


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(store: str = "", after: int = 0) -> Iterator[None]:
    """Inject a crash between writing and renaming a store's pending directory, and expect the block to raise."""
    original_move_to = Location.move_to
    commit_counter = itertools.count()

    def move_or_crash(pending: Location, target: Location) -> None:
        is_commit = Path(pending.path).name.startswith("_pending")
        if (
            is_commit
            and Path(target.path).parent.name.endswith(store)
            and next(commit_counter) >= after
        ):
            raise SimulatedCrash("a made-up crash")
        original_move_to(pending, target)

    with patch.object(Location, "move_to", move_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="a made-up crash"
        ):
            yield


def uncommit_last_batch(root: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = root / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (name, str(_cast_to_utc(table.column(name)).type))
        for name in table.column_names
    ]


def _sort_key(row: tuple) -> list:
    """Build a null-safe sort key that excludes floats, so rounding errors cannot affect row order."""
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(ours, theirs) -> bool:
    both_doubles = isinstance(ours, float) and isinstance(theirs, float)
    return math.isclose(ours, theirs, rel_tol=1e-9) if both_doubles else ours == theirs
