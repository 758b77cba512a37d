"""Audience queries: exact traffic and user reports, and their approximate counterparts."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import sketches, traffic, users
from clicktide.plans import sql_parts as sql
from clicktide.schemas import EVENTS
from clicktide.sources.scratch import create_scratch_dir
from clicktide.sources.summary_store import SummaryStore
from clicktide.sources.tables import read_table


def daily_dest_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks and users per destination across the archive and the event table."""
    archived = read_table(spark, data_dir, "exported_events").select(*EVENTS.names)
    all_events = archived.union(read_table(spark, data_dir, "stored_events"))
    return traffic.aggregate_daily_traffic(
        all_events, read_table(spark, data_dir, "dests")
    )


DAILY_DEST_TRAFFIC_SQL = f"""
SELECT DATE '1970-01-01' + {sql.slot("ts", 86_400)}::INT AS event_day, dest, url,
       count(*) AS counts, count(DISTINCT src) AS users
FROM (SELECT ts, key, src, dest FROM exported_events UNION SELECT ts, key, src, dest FROM stored_events)
LEFT JOIN dests ON id = dest GROUP BY ALL"""


def referral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each destination's traffic by referring URL."""
    return traffic.aggregate_referral_flows(
        read_table(spark, data_dir, "stored_events"),
        read_table(spark, data_dir, "dests"),
    )


REFERRAL_FLOWS_SQL = """
SELECT referral, dest, r.url AS referral_url, d.url AS dest_url, count(*) AS counts, count(DISTINCT src) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY dest) AS share
FROM stored_events JOIN dests r ON r.id = referral JOIN dests d ON d.id = dest GROUP BY 1, 2, 3, 4"""


def range_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per source address range."""
    events, ranges = (
        read_table(spark, data_dir, name)
        for name in ("stored_events", "address_ranges")
    )
    return traffic.aggregate_by_address_range(events, ranges)


RANGE_TRAFFIC_SQL = f"""
SELECT line_no, count(src) AS events, count(DISTINCT src) AS users
FROM (SELECT line_no, {sql.ipv4_to_unsigned("first_ip")} AS low, {sql.ipv4_to_unsigned("last_ip")} AS high FROM address_ranges)
LEFT JOIN (SELECT src::BIGINT & 4294967295 AS src FROM stored_events) ON src BETWEEN low AND high
WHERE low <= high GROUP BY line_no"""


def user_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's busiest one-minute sliding window, as evidence for blocking spammers."""
    return users.compute_peak_rate(read_table(spark, data_dir, "stored_events"))


USER_PEAK_RATE_SQL = f"""
SELECT src, count(*) AS events, max(load) AS peak, to_timestamp(first(tick ORDER BY load DESC, tick)) AS peak_ts
FROM (
    SELECT src, {sql.slot("ts")} AS tick, count(*) OVER (PARTITION BY src ORDER BY tick RANGE 60 PRECEDING) AS load
    FROM stored_events)
GROUP BY src"""


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's archived clicks, using the retention period as the inactivity timeout."""
    return users.sessionize(read_table(spark, data_dir, "exported_events"))


USER_VISITS_SQL = """
WITH marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY src ORDER BY ts)) > 180000000, true) AS opens
    FROM (SELECT DISTINCT ts, key, src FROM exported_events))
SELECT src, visit_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY src ORDER BY ts))::BIGINT AS visit_no FROM marked)
GROUP BY ALL"""


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived user's most frequent and latest segment, and the number of segment changes."""
    return users.summarize_segment_history(
        read_table(spark, data_dir, "exported_events")
    )


USER_SEGMENTS_SQL = """
SELECT src, count(*) AS observations, count(DISTINCT cluster) AS segments,
       first(cluster ORDER BY uses DESC, cluster) AS main_cluster,
       last(cluster ORDER BY ts, key, cluster) AS latest_cluster, count(*) FILTER (cluster <> earlier) AS switches
FROM (
    SELECT *, count(*) OVER (PARTITION BY src, cluster) AS uses,
           lag(cluster) OVER (PARTITION BY src ORDER BY ts, key, cluster) AS earlier
    FROM (SELECT DISTINCT src, ts, key, cluster FROM exported_events WHERE cluster IS NOT NULL))
GROUP BY src"""


def approx_users_by_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write small per-generation summaries, then use them to estimate distinct users per destination."""
    summary_spec = sketches.AUDIENCE_BY_GENERATION
    store = SummaryStore(spark, create_scratch_dir(spark, "audience"), [summary_spec])
    store.merge("archive", read_table(spark, data_dir, "exported_events"))
    return sketches.estimate_users_by_dest(store.read(summary_spec))


EXACT_USERS_BY_DEST_SQL = """
SELECT dest, count(*) AS records, count(DISTINCT generation) AS generations, count(DISTINCT src) AS users
FROM exported_events GROUP BY dest"""


def approx_users_moving(
    spark: SparkSession, data_dir: str, every_seconds: int = 10
) -> DataFrame:
    """Estimate the number of active users in the one-minute sliding window at each dashboard refresh."""
    return sketches.estimate_sliding_window_users(
        read_table(spark, data_dir, "stored_events"), every_seconds
    )


EXACT_USERS_MOVING_SQL = f"""
SELECT refresh_ts, count(*) AS events, count(DISTINCT src) AS users FROM {sql.events_per_refresh(10)} GROUP BY refresh_ts"""


def approx_top_users(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Estimate the most active users in the archive without keeping a count for every address."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "exported_events"), share, error
    )


EXACT_USER_COUNTS_SQL = (
    "SELECT src, count(*) AS counts FROM exported_events GROUP BY src"
)
