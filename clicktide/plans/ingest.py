"""Queries for raw click ingestion and ingestion monitoring."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs.recovery import replay_refused
from clicktide.operators import admission, monitoring
from clicktide.plans import sql_parts as sql
from clicktide.plans.inputs import (
    read_accepted_clicks,
    load_current_scorer,
    read_feed_and_overlapping_events,
    read_dictionaries,
)
from clicktide.schemas import EVENT_KEY
from clicktide.sources.dictionary_store import DictionaryStore
from clicktide.sources.event_store import EventStore
from clicktide.sources.scratch import materialize, create_scratch_dir
from clicktide.sources.tables import read_table


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode raw clicks, dropping those with an unknown URL or user agent."""
    clicks = read_table(spark, data_dir, "raw_clicks").drop("received_at")
    return admission.encode(clicks, read_dictionaries(spark, data_dir))


ENCODE_EVENTS_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}
SELECT seq, src, dest_id AS dest, method, ts, key, size, referral_id AS referral, agent_id AS agent
FROM looked_up WHERE dest_id IS NOT NULL AND referral_id IS NOT NULL AND agent_id IS NOT NULL"""


def ingest_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, encode, score and append the raw clicks, then return the updated event table."""
    store = EventStore(spark, create_scratch_dir(spark, "events"))
    store.start_with(read_table(spark, data_dir, "stored_events"))
    scorer = load_current_scorer(spark, data_dir)
    store.ingest(
        "feed",
        read_table(spark, data_dir, "raw_clicks"),
        read_dictionaries(spark, data_dir),
        scorer,
    )
    return store.events()


INGEST_CLICKS_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}
SELECT {sql.EVENT_COLUMNS} FROM (SELECT *, nearest.id AS cluster FROM {sql.with_nearest_centre("accepted")})
UNION ALL SELECT * FROM stored_events"""


def rejected_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected clicks in their raw form and return the rejection reason for each."""
    clicks, stored_events = read_feed_and_overlapping_events(spark, data_dir)
    dictionaries = read_dictionaries(spark, data_dir)
    flagged_clicks = admission.flag_duplicates(
        admission.validate_clicks(clicks, dictionaries), stored_events
    )
    return materialize(
        admission.get_rejected_clicks(flagged_clicks, dictionaries), "rejected"
    ).select("seq", "reason")


REJECTED_CLICKS_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}
SELECT seq, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN EXISTS (FROM stored_events s WHERE s.ts = c.ts AND s.key = c.key AND s.src = c.src) THEN 'already_stored'
    ELSE 'repeated_key' END AS reason
FROM screened c WHERE seq NOT IN (SELECT seq FROM accepted)"""


def replay_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously invalid clicks that can be ingested once the dictionaries are extended from the new lists."""
    clicks, stored_events = read_feed_and_overlapping_events(spark, data_dir)
    dictionaries = read_dictionaries(spark, data_dir)
    validated_clicks = admission.validate_clicks(clicks, dictionaries)
    existing_keys = stored_events.select(*EVENT_KEY).union(
        admission.get_valid_clicks(validated_clicks).select(*EVENT_KEY)
    )

    scratch_dir = create_scratch_dir(spark, "recovery")
    dictionary_store = DictionaryStore(spark, f"{scratch_dir}/dictionaries")
    dictionary_store.start_with(dictionaries)
    dictionary_store.extend(read_table(spark, data_dir, "dictionary_lines"))
    invalid_clicks = admission.get_rejected_clicks(validated_clicks, dictionaries)
    return replay_refused(
        invalid_clicks,
        dictionary_store.current(),
        existing_keys,
        f"{scratch_dir}/clicks",
    ).drop("received_at")


REPLAY_REJECTED_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES},
urls AS (
    SELECT url FROM dests UNION SELECT entry FROM dictionary_lines WHERE list_name = 'dests' AND length(entry) <= 127),
names AS (
    SELECT name FROM agents
    UNION SELECT entry FROM dictionary_lines WHERE list_name = 'agents' AND length(entry) <= 142)
SELECT seq, src, dest, method, ts, key, size, referral, agent
FROM screened ANTI JOIN stored_events USING (ts, key, src) ANTI JOIN valid USING (ts, key, src)
WHERE dest IN (FROM urls) AND referral IN (FROM urls) AND agent IN (FROM names) AND length(method) <= 3
  AND src IS NOT NULL AND ts IS NOT NULL AND key IS NOT NULL AND size IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY ts, key, src)"""


def ingest_health(
    spark: SparkSession, data_dir: str, interval_seconds: int = 5
) -> DataFrame:
    """Count calls, accepted clicks and failures for each interval of the feed."""
    raw_clicks = read_table(spark, data_dir, "raw_clicks")
    return monitoring.ingest_health(
        raw_clicks, read_accepted_clicks(spark, data_dir), interval_seconds
    )


INGEST_HEALTH_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}
SELECT {sql.time_bucket_start("r.received_at", 5)} AS interval_ts, count(*) AS calls, count(a.seq) AS accepted,
       count(*) - count(a.seq) AS failed, count(*) / 5 AS per_second
FROM raw_clicks r LEFT JOIN accepted a ON a.seq = r.seq GROUP BY 1"""


def click_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay statistics and count clicks too late for the dashboard window or retention period."""
    return monitoring.lateness(read_table(spark, data_dir, "raw_clicks"))


CLICK_LATENESS_SQL = f"""
SELECT {sql.time_bucket_start("received_at", 60)} AS minute_ts, count(*) AS calls,
       count(*) FILTER (delay < 0) AS future_dated,
       count(*) FILTER (delay > 60000000) AS over_60s, count(*) FILTER (delay > 180000000) AS over_180s,
       list(delay ORDER BY delay)[ceil(count(*) / 2)::BIGINT] AS median_us,
       list(delay ORDER BY delay)[ceil(99 * count(*) / 100)::BIGINT] AS p99_us, max(delay) AS max_us
FROM (SELECT received_at, epoch_us(received_at) - epoch_us(ts) AS delay FROM raw_clicks WHERE ts IS NOT NULL)
GROUP BY 1"""


def throughput_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the performance chart's calls-per-second series from polled cumulative counters."""
    return monitoring.throughput(read_table(spark, data_dir, "counter_samples"))


THROUGHPUT_SERIES_SQL = """
SELECT ts_ms, total,
       coalesce((total - lag(total) OVER polls) * 1000 / (ts_ms - lag(ts_ms) OVER polls), 0) AS tps,
       ts_ms >= max(ts_ms) OVER () - 60000 AS in_last_minute
FROM (SELECT ts_ms, sum(invocations)::BIGINT AS total FROM (SELECT DISTINCT * FROM counter_samples) GROUP BY ts_ms)
WINDOW polls AS (ORDER BY ts_ms)"""


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calls per minute by node and procedure, corrected for counter resets, to diagnose throughput drops."""
    return monitoring.counter_rates(read_table(spark, data_dir, "counter_samples"))


COUNTER_RATES_SQL = f"""
SELECT name, {sql.time_bucket_start("make_timestamp(ts_ms * 1000)", 60)} AS minute_ts,
       sum(CASE WHEN step < 0 THEN invocations ELSE coalesce(step, 0) END)::BIGINT AS calls,
       count(*) FILTER (step < 0) AS resets
FROM (
    SELECT *, invocations - lag(invocations) OVER (PARTITION BY name ORDER BY ts_ms) AS step
    FROM (SELECT DISTINCT * FROM counter_samples))
GROUP BY ALL"""
