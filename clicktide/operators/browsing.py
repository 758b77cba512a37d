"""Queries on the event table: sender counter lookups, pagination and ad hoc SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.ordering import top_k, number_rows, values_at_ranks
from clicktide.schemas import EVENT_KEY

EVENTS_VIEW = "events"

# Use Spark's top-k operator for up to this many rows, and a distributed sort for more.
_TOP_K_ROWS = 10_000


def filter_by_key(events: DataFrame, key: int) -> DataFrame:
    """Return events with the given sender counter. Counters are not unique across senders."""
    return events.filter(F.col("key") == key)


def key_above(events: DataFrame, lower_bound: int) -> DataFrame:
    """Return events whose sender counter is strictly greater than ``lower_bound``."""
    return events.filter(F.col("key") > lower_bound)


def sorted_by_key(events: DataFrame) -> DataFrame:
    """Add a row number (``place``) ordered by sender counter, timestamp and user."""
    return number_rows(events, ["key", "ts", "src"])


def top_by_src(events: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` events with the highest packed IP address, breaking ties by earliest timestamp."""
    return top_k(events, [F.desc("src"), "ts", "key"], limit)


def get_page(
    events: DataFrame, offset: int, size: int, top_k_rows: int = _TOP_K_ROWS
) -> DataFrame:
    """Return ``size`` events after the first ``offset`` in event key order, with their global row number (``place``).

    Per-second counts locate the page, so only the seconds it spans are fully read and sorted.
    """
    if offset < 0 or size < 1:
        raise ValueError(
            "a page needs an offset of at least 0 and a size of at least 1"
        )
    ranks = {
        "first": lambda total: F.lit(offset + 1),
        "last": lambda total: F.least(total, F.lit(offset + size)),
    }
    bounds = {
        row.label: row
        for row in values_at_ranks(
            events, F.unix_seconds("ts"), ranks, value_bits=40
        ).collect()
    }
    if "first" not in bounds:
        return events.limit(0).select(F.lit(0).cast("long").alias("place"), "*")

    start, end = (
        F.timestamp_seconds(F.lit(second))
        for second in (bounds["first"].value, bounds["last"].value + 1)
    )
    candidates = events.filter((F.col("ts") >= start) & (F.col("ts") < end))
    rows_before = bounds["first"].below
    limit = offset + size - rows_before
    numbered = (
        top_k(candidates, EVENT_KEY, limit)
        if limit <= top_k_rows
        else number_rows(candidates, EVENT_KEY)
    )
    globally_numbered = numbered.withColumn(
        "place", F.col("place").cast("long") + rows_before
    )
    return globally_numbered.filter(F.col("place").between(offset + 1, offset + size))


def run_sql(
    events: DataFrame,
    statement: str,
    args: Mapping | Sequence | None = None,
    view: str = EVENTS_VIEW,
) -> DataFrame:
    """Register the events as a temp view and run a SQL statement. Arguments are bound, never interpolated."""
    events.createOrReplaceTempView(view)
    params = dict(args) if isinstance(args, Mapping) else list(args or ())
    return events.sparkSession.sql(statement, args=params)
