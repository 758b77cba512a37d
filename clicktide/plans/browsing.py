"""Queries for browsing the event table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import browsing
from clicktide.sources.tables import read_table

_TRAFFIC_BY_DEST = """
SELECT dest, count(*) AS counttotal, count(DISTINCT src) AS countdistinct, min(src) AS min_src, max(src) AS max_src
FROM events WHERE method = :method AND key > :bound GROUP BY dest"""
_TRAFFIC_ARGS = {"method": "GET", "bound": 98}


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = _TRAFFIC_BY_DEST,
    args: Mapping = _TRAFFIC_ARGS,
) -> DataFrame:
    """Run parameterized SQL against the ``events`` view. Defaults to GET traffic per destination."""
    return browsing.run_sql(
        read_table(spark, data_dir, "stored_events"), statement, args
    )


GET_TRAFFIC_BY_DEST_SQL = """
SELECT dest, count(*) AS counttotal, count(DISTINCT src) AS countdistinct, min(src) AS min_src, max(src) AS max_src
FROM stored_events WHERE method = 'GET' AND key > 98 GROUP BY dest"""


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events."""
    return read_table(spark, data_dir, "stored_events").agg(
        F.count("*").alias("counttotal")
    )


COUNT_EVENTS_SQL = "SELECT count(*) AS counttotal FROM stored_events"


def count_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users in the stored events."""
    return read_table(spark, data_dir, "stored_events").agg(
        F.count_distinct("src").alias("countdistinct")
    )


COUNT_USERS_SQL = "SELECT count(DISTINCT src) AS countdistinct FROM stored_events"


def src_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum packed source address in the stored events."""
    events = read_table(spark, data_dir, "stored_events")
    return events.agg(F.min("src").alias("min_src"), F.max("src").alias("max_src"))


SRC_RANGE_SQL = "SELECT min(src) AS min_src, max(src) AS max_src FROM stored_events"


def filter_key_above(
    spark: SparkSession, data_dir: str, threshold: int = 7
) -> DataFrame:
    """Return the events whose ``key`` (the sender counter) is greater than ``threshold``."""
    return browsing.key_above(read_table(spark, data_dir, "stored_events"), threshold)


FILTER_KEY_ABOVE_SQL = "SELECT * FROM stored_events WHERE key > 7"


def lookup_key(spark: SparkSession, data_dir: str, key: int = 7) -> DataFrame:
    """Return all events with the given ``key`` (the sender counter)."""
    return browsing.filter_by_key(read_table(spark, data_dir, "stored_events"), key)


LOOKUP_KEY_SQL = "SELECT * FROM stored_events WHERE key = 7"


def events_sorted_by_key(
    spark: SparkSession, data_dir: str, threshold: int = 98
) -> DataFrame:
    """Return the events whose ``key`` is greater than ``threshold``, with global row numbers in ``key`` order."""
    return browsing.sorted_by_key(filter_key_above(spark, data_dir, threshold))


EVENTS_SORTED_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY key, ts, src) AS place, * FROM stored_events WHERE key > 98"""


def top_events_by_src(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the ``k`` events with the highest packed source address."""
    return browsing.top_by_src(read_table(spark, data_dir, "stored_events"), k)


TOP_EVENTS_BY_SRC_SQL = """
SELECT row_number() OVER (ORDER BY src DESC, ts, key)::INT AS place, * FROM stored_events QUALIFY place <= 15"""


def page_events(
    spark: SparkSession, data_dir: str, offset: int | None = None, page_size: int = 100
) -> DataFrame:
    """Return one page of the event table in event key order. ``offset`` defaults to a third of the row count."""
    events = read_table(spark, data_dir, "stored_events")
    return browsing.get_page(
        events, events.count() // 3 if offset is None else offset, page_size
    )


PAGE_EVENTS_SQL = """
SELECT row_number() OVER (ORDER BY ts, key, src) AS place, * FROM stored_events
QUALIFY place - count(*) OVER () // 3 BETWEEN 1 AND 100"""
