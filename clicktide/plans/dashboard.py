"""Queries for rollups, dashboard panels and historical panel snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.jobs import dashboard
from clicktide.operators import history, panels, rollups
from clicktide.operators.dictionaries import with_urls
from clicktide.operators.panels import Refresh
from clicktide.plans import sql_parts as sql
from clicktide.plans.inputs import (
    FEED_END,
    SNAPSHOT_TIME,
    read_accepted_clicks,
    load_current_scorer,
    read_dictionaries,
)
from clicktide.sources.scratch import create_scratch_dir
from clicktide.sources.summary_store import SummaryStore
from clicktide.sources.tables import read_table

_SNAPSHOT_REFRESH = Refresh(SNAPSHOT_TIME.replace(microsecond=900_000))
_PAST_MINUTE_FILTER = "ts >= TIMESTAMPTZ '2025-03-04 11:59:00+00'"


def events_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per second and user."""
    return rollups.per_second(read_table(spark, data_dir, "stored_events"), "src")


EVENTS_BY_SECOND_SQL = f"""
SELECT {sql.time_bucket_start("ts")} AS second_ts, src, count(*) AS count_values FROM stored_events GROUP BY ALL"""


def dests_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per second and destination id."""
    return rollups.per_second(read_table(spark, data_dir, "stored_events"), "dest")


DESTS_BY_SECOND_SQL = f"""
SELECT {sql.time_bucket_start("ts")} AS second_ts, dest, count(*) AS count_values FROM stored_events GROUP BY ALL"""


def events_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per second and stored segment, excluding events without a segment."""
    return rollups.per_second(read_table(spark, data_dir, "stored_events"), "cluster")


EVENTS_BY_CLUSTER_SQL = f"""
SELECT {sql.time_bucket_start("ts")} AS second_ts, cluster, count(*) AS count_values
FROM stored_events WHERE cluster IS NOT NULL GROUP BY ALL"""


def events_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click count and latest timestamp for each (user, destination) pair."""
    return rollups.per_pair(read_table(spark, data_dir, "stored_events"))


EVENTS_SESSIONS_SQL = "SELECT src, dest, count(*) AS counts, max(ts) AS last_ts FROM stored_events GROUP BY ALL"


def recent_urls_by_second(
    spark: SparkSession, data_dir: str, refresh: Refresh = _SNAPSHOT_REFRESH
) -> DataFrame:
    """Count clicks per second and URL within the dashboard window. This series backs the destinations panel."""
    counts = rollups.ROLLUPS["dest"].merge(
        _read_recent_counts(spark, data_dir, "dest", refresh)
    )
    return with_urls(counts, read_table(spark, data_dir, "dests")).select(
        "second_ts", "dest", "url", "count_values"
    )


RECENT_URLS_BY_SECOND_SQL = f"""
SELECT {sql.time_bucket_start("ts")} AS second_ts, dest, url, count(*) AS count_values
FROM stored_events JOIN dests ON id = dest WHERE {_PAST_MINUTE_FILTER} GROUP BY ALL"""


def top_users(
    spark: SparkSession, data_dir: str, refresh: Refresh = _SNAPSHOT_REFRESH
) -> DataFrame:
    """Return the most active users in the past minute, with dotted-quad IP addresses."""
    return panels.top_users(
        _read_recent_counts(spark, data_dir, "src", refresh), refresh
    )


TOP_USERS_SQL = f"""
SELECT place, {sql.DOTTED_QUAD} AS src, counts FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, src)::INT AS place, src, count(*) AS counts
    FROM stored_events WHERE {_PAST_MINUTE_FILTER} GROUP BY src QUALIFY place <= 10)"""


def top_dests(
    spark: SparkSession, data_dir: str, refresh: Refresh = _SNAPSHOT_REFRESH
) -> DataFrame:
    """Return the most visited URLs in the past minute."""
    dests = read_table(spark, data_dir, "dests")
    return panels.top_dests(
        _read_recent_counts(spark, data_dir, "dest", refresh), dests, refresh
    )


TOP_DESTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, url NULLS FIRST)::INT AS place, url, count(*) AS counts
FROM stored_events JOIN dests ON id = dest WHERE {_PAST_MINUTE_FILTER} GROUP BY url QUALIFY place <= 10"""


def cluster_distribution(
    spark: SparkSession, data_dir: str, refresh: Refresh = _SNAPSHOT_REFRESH
) -> DataFrame:
    """Count events per segment in the past minute."""
    return panels.segment_distribution(
        _read_recent_counts(spark, data_dir, "cluster", refresh), refresh
    )


CLUSTER_DISTRIBUTION_SQL = f"""
SELECT row_number() OVER (ORDER BY cluster)::INT AS place, cluster, count(*) AS counts
FROM stored_events WHERE {_PAST_MINUTE_FILTER} AND cluster IS NOT NULL GROUP BY cluster"""


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, refresh: Refresh = Refresh(FEED_END)
) -> DataFrame:
    """Build the three dashboard panels from the raw feed: clean, encode, score, aggregate and rank."""
    return dashboard.ingest_and_refresh_dashboard(
        read_table(spark, data_dir, "raw_clicks"),
        read_dictionaries(spark, data_dir),
        load_current_scorer(spark, data_dir),
        create_scratch_dir(spark, "dashboard"),
        refresh,
        batch="feed",
    )


FEED_TO_DASHBOARD_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}, kept AS (SELECT *, nearest.id AS cluster FROM {sql.with_nearest_centre("first_valid")})
SELECT * FROM ({sql.panels("kept", "2025-03-04 12:29:00")})"""


def merge_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's accepted clicks into the stored per-second destination counts and return the result."""
    return _merge_feed_into_summary(
        spark, data_dir, rollups.ROLLUPS["dest"], "count_values"
    )


_STORED_AND_ACCEPTED_SQL = """
(SELECT src, dest, ts, 0 AS is_new FROM stored_events UNION ALL SELECT src, dest, ts, 1 FROM accepted)"""

MERGE_ROLLUPS_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}
SELECT {sql.time_bucket_start("ts")} AS second_ts, dest, count(*) AS count_values, sum(is_new)::BIGINT AS added
FROM {_STORED_AND_ACCEPTED_SQL} GROUP BY ALL"""


def merge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert accepted clicks into the pair summary and label each pair as inserted, updated or unchanged."""
    added = F.col("added")
    outcome = (
        F.when(added == 0, "unchanged")
        .when(added == F.col("counts"), "inserted")
        .otherwise("updated")
    )
    return (
        _merge_feed_into_summary(spark, data_dir, rollups.PAIRS, "counts")
        .withColumn("outcome", outcome)
        .drop("added")
    )


MERGE_SESSIONS_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}
SELECT src, dest, count(*) AS counts, max(ts) AS last_ts,
       CASE WHEN min(is_new) = 1 THEN 'inserted' WHEN max(is_new) = 1 THEN 'updated' ELSE 'unchanged' END AS outcome
FROM {_STORED_AND_ACCEPTED_SQL} GROUP BY ALL"""


def top_users_history(
    spark: SparkSession, data_dir: str, interval_seconds: int = 10
) -> DataFrame:
    """Return a snapshot of the top-users panel for each refresh."""
    return history.top_users(
        read_table(spark, data_dir, "stored_events"), interval_seconds
    )


TOP_USERS_HISTORY_SQL = f"""
SELECT refresh_ts, row_number() OVER (PARTITION BY refresh_ts ORDER BY count(*) DESC, src)::INT AS place,
       {sql.DOTTED_QUAD} AS address, count(*) AS counts
FROM {sql.events_per_refresh(10)} GROUP BY refresh_ts, src QUALIFY place <= 10"""


def top_dests_history(
    spark: SparkSession, data_dir: str, interval_seconds: int = 5
) -> DataFrame:
    """Return a snapshot of the top-destinations panel for each refresh, with each URL's previous rank."""
    events, dests = (
        read_table(spark, data_dir, name) for name in ("stored_events", "dests")
    )
    return history.top_dests(events, dests, interval_seconds)


TOP_DESTS_HISTORY_SQL = f"""
WITH listed AS (
    SELECT refresh_ts,
           row_number() OVER (PARTITION BY refresh_ts ORDER BY count(*) DESC, url NULLS FIRST)::INT AS place,
           url, count(*) AS counts
    FROM {sql.events_per_refresh(5)} JOIN dests ON id = dest GROUP BY refresh_ts, url QUALIFY place <= 10)
SELECT shown.*, earlier.place AS previous_place
FROM listed shown LEFT JOIN listed earlier
  ON earlier.url IS NOT DISTINCT FROM shown.url AND epoch(earlier.refresh_ts) = epoch(shown.refresh_ts) - 5"""


def cluster_distribution_history(
    spark: SparkSession, data_dir: str, interval_seconds: int = 1
) -> DataFrame:
    """Return a snapshot of the segment distribution for each refresh."""
    return history.segment_distribution(
        read_table(spark, data_dir, "stored_events"), interval_seconds
    )


CLUSTER_DISTRIBUTION_HISTORY_SQL = f"""
SELECT refresh_ts, cluster, count(*) AS counts, count(*) / sum(count(*)) OVER (PARTITION BY refresh_ts) AS share
FROM {sql.events_per_refresh(1)} WHERE cluster IS NOT NULL GROUP BY refresh_ts, cluster"""


def _read_recent_counts(
    spark: SparkSession, data_dir: str, dimension: str, refresh: Refresh
) -> DataFrame:
    """Return rollup rows for the refresh window. Filtering on the raw timestamp lets the scan skip older row groups."""
    return rollups.to_rollup_rows(
        refresh.window(read_table(spark, data_dir, "stored_events"), "ts"), dimension
    )


def _merge_feed_into_summary(
    spark: SparkSession, data_dir: str, spec: rollups.SummarySpec, count_col: str
) -> DataFrame:
    store = SummaryStore(spark, create_scratch_dir(spark, spec.name), [spec])
    store.merge("stored", read_table(spark, data_dir, "stored_events"))
    store.merge("feed", read_accepted_clicks(spark, data_dir))
    return store.read_with_change(spec, "feed", count_col)
