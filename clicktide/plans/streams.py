"""Query plans that run each streaming job over a stored table until all input is processed.

Jobs whose result does not depend on arrival order stream the table's files directly. Order-sensitive jobs
replay the table in the order they require.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.times import MICROS_PER_SECOND, from_micros, to_micros
from clicktide.operators import admission, rollups, sketches
from clicktide.operators.panels import Refresh
from clicktide.operators.retention import HOT_ROWS
from clicktide.plans import sql_parts as sql
from clicktide.plans.inputs import (
    FEED_END,
    SNAPSHOT_TIME,
    load_current_model,
    load_current_scorer,
    read_dictionaries,
)
from clicktide.schemas import EVENTS, RAW_CLICKS
from clicktide.session import run_concurrently
from clicktide.sources.archive import Archive
from clicktide.sources.commits import new_token
from clicktide.sources.database import EventDatabase, default_url
from clicktide.sources.feeds import FeedReplay, equal_width_batch_id, stream_files
from clicktide.sources.model_store import ModelStore
from clicktide.sources.scratch import create_scratch_dir
from clicktide.sources.tables import read_table, table_path
from clicktide.streaming.centres import SequentialKMeansJob
from clicktide.streaming.click_actions import ClickActionsJob
from clicktide.streaming.hot_table import (
    ArchivingHotTableJob,
    CappedRollupsJob,
    HotTableJob,
)
from clicktide.streaming.ingest import Ingest
from clicktide.streaming.late_cutoff import OnTimeCountsJob
from clicktide.streaming.leaderboards import LeaderboardsJob
from clicktide.streaming.live_views import LiveViewsJob
from clicktide.streaming.loop import LoopSettings, SegmentationLoop
from clicktide.streaming.summaries import Summaries
from clicktide.streaming.warehouse import WarehouseFeed


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the event table and return the reply to each request."""
    dictionaries = read_dictionaries(spark, data_dir)
    scorer = load_current_scorer(spark, data_dir)
    job = Ingest(
        spark, create_scratch_dir(spark, "ingest"), lambda: dictionaries, scorer
    )
    build_feed = partial(_build_feed_replay, spark, data_dir, F.col("seq"))
    seed_table = partial(
        job.store.start_with, read_table(spark, data_dir, "stored_events")
    )
    feed, _ = run_concurrently(spark, [build_feed, seed_table])
    job.replay(feed)
    return job.store.replies()


STREAM_INGEST_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}
SELECT r.seq, a.seq IS NOT NULL AS accepted, CASE WHEN accepted THEN coalesce(nearest.id, -1) END AS decision
FROM raw_clicks r LEFT JOIN {sql.with_nearest_centre("accepted")} a ON a.seq = r.seq"""


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed while models are published, and return each stored click's model and segment."""
    scratch_dir = create_scratch_dir(spark, "model-swap")
    clicks, loads = (
        read_table(spark, data_dir, name) for name in ("raw_clicks", "model_loads")
    )
    dictionaries = read_dictionaries(spark, data_dir)
    model_store = ModelStore(spark, f"{scratch_dir}/models")
    job = Ingest(
        spark,
        f"{scratch_dir}/events",
        lambda: dictionaries,
        model_store.score_on_arrival,
    )

    batch_id_col = equal_width_batch_id(clicks, F.col("seq"))
    batch_ends = dict(
        clicks.groupBy(batch_id_col.alias("batch_no"))
        .agg(F.max(F.unix_micros("received_at")))
        .collect()
    )

    def publish_due_loads(batch_id: int) -> None:
        is_due = F.unix_micros("loaded_at") <= batch_ends[batch_id]
        if previous_ends := [
            end for other_id, end in batch_ends.items() if other_id < batch_id
        ]:
            is_due &= F.unix_micros("loaded_at") > max(previous_ends)
        model_store.apply_loads(f"before-batch-{batch_id}", loads.filter(is_due))

    job.replay(
        FeedReplay(clicks, batch_id_col, f"{scratch_dir}/feed"),
        before_batch=publish_due_loads,
    )
    return job.store.with_origin().select("seq", "load_id", "cluster")


STREAM_MODEL_SWAP_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}, {sql.VALID_LOADS_CTES},
changes AS (SELECT loaded_at, max(load_id) AS load_id FROM sound_loads GROUP BY loaded_at),
matched AS (SELECT v.*, load_id FROM first_valid v ASOF LEFT JOIN changes ON received_at >= loaded_at)
SELECT seq, load_id, nearest.id AS cluster FROM {sql.with_nearest_centre("matched", "load_centres c WHERE c.load_id = e.load_id")}"""


def stream_hot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the capped table of the latest events."""
    job = HotTableJob(spark, create_scratch_dir(spark, "hot-table"))
    job.run(_read_event_stream(spark, data_dir))
    return job.events()


STREAM_HOT_TABLE_SQL = f"SELECT * FROM {sql.latest_events(10_000)}"


def stream_capped_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-second counts and pair summary for the events retained in the capped table."""
    job = CappedRollupsJob(spark, create_scratch_dir(spark, "capped-rollups"))
    job.run(_read_event_stream(spark, data_dir))
    return job.summaries()


STREAM_CAPPED_ROLLUPS_SQL = sql.summaries(sql.latest_events(10_000))


def stream_live_views(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = HOT_ROWS,
    refresh: Refresh = Refresh(FEED_END),
) -> DataFrame:
    """Ingest the feed into a capped table with live views, and return the rollups and pair summary of that table."""
    dictionaries = read_dictionaries(spark, data_dir)
    scorer = load_current_scorer(spark, data_dir)
    job = LiveViewsJob(
        spark,
        create_scratch_dir(spark, "live-views"),
        lambda: dictionaries,
        scorer,
        max_rows,
        lambda: refresh,
    )
    job.replay(_build_feed_replay(spark, data_dir, F.col("seq")))
    return job.summaries()


STREAM_LIVE_VIEWS_SQL = sql.summaries(sql.latest_events(10_000, sql.FEED_EVENTS))


def stream_to_warehouse(
    spark: SparkSession, data_dir: str, url: str | None = None, table: str | None = None
) -> DataFrame:
    """Export the feed's events in batches to a database table (a new one by default) and read it back."""
    dictionaries = read_dictionaries(spark, data_dir)
    scorer = load_current_scorer(spark, data_dir)
    warehouse = EventDatabase(
        spark, url or default_url(spark), table or new_token("feed").replace("-", "_")
    )
    job = WarehouseFeed(
        spark,
        create_scratch_dir(spark, "warehouse-feed"),
        lambda: dictionaries,
        scorer,
        warehouse,
    )
    job.replay(_build_feed_replay(spark, data_dir, F.col("seq")))
    return warehouse.scan()


STREAM_TO_WAREHOUSE_SQL = f"FROM {sql.FEED_EVENTS}"


def stream_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the archive, flagging the events still in the capped table."""
    scratch_dir = create_scratch_dir(spark, "export")
    job = ArchivingHotTableJob(
        spark, f"{scratch_dir}/hot", Archive(spark, f"{scratch_dir}/archive")
    )
    job.run(_read_event_stream(spark, data_dir))
    return job.archived()


def stream_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the per-second counts by user, destination and segment."""
    job = _run_summary_job(spark, data_dir, *rollups.ROLLUPS.values())
    return rollups.union_rollups(
        {name: job.store.read(spec) for name, spec in rollups.ROLLUPS.items()}
    )


STREAM_ROLLUPS_SQL = f"""
SELECT dimension, {sql.time_bucket_start("ts")} AS second_ts, dim_value, count(*) AS count_values
FROM (UNPIVOT stored_events ON src, dest, cluster INTO NAME dimension VALUE dim_value) GROUP BY ALL"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the click count and latest timestamp per (user, destination) pair."""
    return _run_summary_job(spark, data_dir, rollups.PAIRS).store.read(rollups.PAIRS)


STREAM_SESSIONS_SQL = "SELECT src, dest, count(*) AS counts, max(ts) AS last_ts FROM stored_events GROUP BY ALL"


def stream_approx_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the approximate distinct user count per minute and segment."""
    spec = sketches.AUDIENCE_BY_MINUTE
    return sketches.with_user_estimate(
        _run_summary_job(spark, data_dir, spec).store.read(spec)
    )


EXACT_USERS_BY_MINUTE_SQL = f"""
SELECT {sql.time_bucket_start("ts", 60)} AS minute_ts, coalesce(cluster, -1) AS cluster,
       count(*) AS events, count(DISTINCT src) AS users
FROM stored_events GROUP BY 1, 2"""


def stream_leaderboards(
    spark: SparkSession, data_dir: str, refresh: Refresh = Refresh(SNAPSHOT_TIME)
) -> DataFrame:
    """Stream all events and return the live dashboard's panels as of the final refresh."""
    job = LeaderboardsJob(
        spark,
        create_scratch_dir(spark, "leaderboards"),
        dests=lambda: read_table(spark, data_dir, "dests"),
        clock=lambda: refresh.clock,
        seconds=refresh.seconds,
        length=refresh.length,
    )
    job.run(_read_event_stream(spark, data_dir))
    return job.panels()


STREAM_LEADERBOARDS_SQL = sql.panels("stored_events", "2025-03-04 11:59:00")


def stream_rollups_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct on-time clicks per second and user from the raw feed, using bounded state."""
    job = OnTimeCountsJob(spark, create_scratch_dir(spark, "on-time"))
    job.replay(_build_feed_replay(spark, data_dir, F.unix_micros("received_at")))
    return job.counts()


STREAM_ROLLUPS_LATE_CUTOFF_SQL = f"""
SELECT {sql.time_bucket_start("ts")} AS second_ts, src, count(DISTINCT (ts, key)) AS count_values FROM raw_clicks
WHERE src IS NOT NULL AND key IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) <= 180000000 GROUP BY ALL"""


def stream_feed_faults(
    spark: SparkSession, data_dir: str, interval_seconds: int = 5
) -> DataFrame:
    """Stream request counts per arrival interval and validation error type, for alerting on a faulty producer."""
    spec = rollups.build_validation_error_summary(interval_seconds)
    job = Summaries(spark, create_scratch_dir(spark, "faults"), [spec])
    feed = stream_files(spark, table_path(data_dir, "raw_clicks"), RAW_CLICKS)
    job.run(admission.validate_clicks(feed, read_dictionaries(spark, data_dir)))
    return job.store.read(spec)


STREAM_FEED_FAULTS_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES}
SELECT {sql.time_bucket_start("received_at", 5)} AS interval_ts, fault, count(*) AS calls FROM screened GROUP BY ALL"""


def stream_click_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action for each request in the feed: block (user over the rate limit), reject or show an advert."""
    dictionaries = read_dictionaries(spark, data_dir)
    scorer = load_current_scorer(spark, data_dir)
    job = ClickActionsJob(
        spark, create_scratch_dir(spark, "actions"), lambda: dictionaries, scorer
    )
    job.replay(_build_feed_replay(spark, data_dir, F.unix_micros("received_at")))
    return job.actions()


STREAM_CLICK_ACTIONS_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES},
calls AS (
    SELECT r.seq, r.src, v.dest, v.seq IS NOT NULL AS is_valid, nearest.id AS cluster,
           {sql.slot("r.received_at", 60)} AS period,
           count(r.src) OVER (
               PARTITION BY r.src ORDER BY {sql.slot("r.received_at")}
               RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) AS recent_calls
    FROM raw_clicks r LEFT JOIN {sql.with_nearest_centre("valid")} v ON v.seq = r.seq),
favourites AS (
    SELECT period + 1 AS period, cluster, dest AS favourite FROM calls GROUP BY calls.period, cluster, dest
    QUALIFY row_number() OVER (PARTITION BY calls.period, cluster ORDER BY count(*) DESC, dest) = 1),
decided AS (
    SELECT seq, src, cluster, CASE
               WHEN recent_calls > 60 THEN 'block' WHEN NOT is_valid THEN 'reject'
               WHEN favourite IS NULL THEN 'house_advert' ELSE 'advert' END AS action,
           CASE WHEN action = 'advert' THEN favourite END AS advert_dest
    FROM calls LEFT JOIN favourites USING (period, cluster))
SELECT decided.*, url AS advert_url FROM decided LEFT JOIN dests ON id = advert_dest"""


def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the model incrementally, one archive generation at a time, and return it after each update."""
    scratch_dir = create_scratch_dir(spark, "centre-updates")
    model_store = ModelStore(spark, f"{scratch_dir}/models")
    job = SequentialKMeansJob(
        spark,
        f"{scratch_dir}/updates",
        load_current_model(spark, data_dir),
        model_store,
    )
    features = job.prepare(read_table(spark, data_dir, "exported_events"))
    job.replay(FeedReplay(features, F.col("generation"), f"{scratch_dir}/feed"))
    return job.updates()


def segmentation_loop(
    spark: SparkSession, data_dir: str, num_cycles: int = 4, retrain_every: int = 2
) -> DataFrame:
    """Run the full pipeline over the feed, starting from the stored tables, and return a report per cycle.

    The feed's arrival time range is split into ``num_cycles`` cycles. By default the last one scores with a new model.
    """
    dictionaries = read_dictionaries(spark, data_dir)
    stored_events, archived_events = (
        read_table(spark, data_dir, name)
        for name in ("stored_events", "exported_events")
    )
    arrival_micros = F.unix_micros("received_at")
    default_micros = F.lit(to_micros(SNAPSHOT_TIME))
    arrival_bounds = (
        F.nvl(agg_fn(arrival_micros), default_micros) for agg_fn in (F.min, F.max)
    )
    [(start_micros, end_micros)] = (
        read_table(spark, data_dir, "raw_clicks").agg(*arrival_bounds).collect()
    )
    cycle_seconds = (end_micros - start_micros) // MICROS_PER_SECOND // num_cycles + 1
    settings = LoopSettings(retrain_every=retrain_every, cycle_seconds=cycle_seconds)

    loop = SegmentationLoop(
        spark,
        create_scratch_dir(spark, "loop"),
        lambda: dictionaries,
        settings,
        archived_events,
    )
    loop.start_with(
        stored_events, load_current_model(spark, data_dir), from_micros(start_micros)
    )
    loop.replay(_build_feed_replay(spark, data_dir, arrival_micros))
    loop.upkeep()
    return loop.cycles()


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "stored_events"), EVENTS)


def _build_feed_replay(
    spark: SparkSession, data_dir: str, position: Column
) -> FeedReplay:
    clicks = read_table(spark, data_dir, "raw_clicks")
    return FeedReplay(
        clicks,
        equal_width_batch_id(clicks, position),
        create_scratch_dir(spark, "feed"),
    )


def _run_summary_job(
    spark: SparkSession, data_dir: str, *specs: rollups.SummarySpec
) -> Summaries:
    job = Summaries(spark, create_scratch_dir(spark, "summaries"), specs)
    job.run(_read_event_stream(spark, data_dir))
    return job
