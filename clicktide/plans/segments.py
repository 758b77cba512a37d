"""Queries for event scoring, segment profiling and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.plans import sql_parts as sql
from clicktide.plans.inputs import load_current_model
from clicktide.schemas import EVENT_KEY
from clicktide.segmentation import profiles, quality, scoring
from clicktide.segmentation.model import get_active_centres_per_load
from clicktide.sources.model_store import ModelStore
from clicktide.sources.scratch import create_scratch_dir
from clicktide.sources.tables import read_table


def assign_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's nearest centre in the current model, with its squared distance and decision."""
    scored = scoring.with_nearest(
        read_table(spark, data_dir, "stored_events"),
        load_current_model(spark, data_dir),
    )
    return scored.select(
        *EVENT_KEY, "cluster", "score", scoring.decision().alias("decision")
    )


ASSIGN_CLUSTER_SQL = f"""
SELECT ts, key, src, nearest.id AS cluster, nearest.score AS score, coalesce(nearest.id, -1) AS decision
FROM {sql.with_nearest_centre("stored_events")}"""


def centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored event's squared distance to every centre, for soft assignment and diagnostics."""
    events = read_table(spark, data_dir, "stored_events")
    model = load_current_model(spark, data_dir)
    return scoring.explode_centre_distances(events, model).select(
        *EVENT_KEY, "centre_id", "score"
    )


CENTRE_DISTANCES_SQL = f"""
SELECT e.ts, e.key, e.src, c.id AS centre_id, {sql.SQUARED_DISTANCE} AS score FROM stored_events e, clusters c"""


def round_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored segment's centre from its events, rounded to integers."""
    return profiles.centres(read_table(spark, data_dir, "stored_events"))


ROUND_CENTRES_SQL = f"""
SELECT cluster AS id, {sql.rounded_mean("sum(src)", "count(*)")}::INT AS src,
       {sql.rounded_mean("sum(dest)", "count(*)")} AS dest,
       {sql.rounded_mean("sum(referral)", "count(*)")} AS referral,
       {sql.rounded_mean("sum(agent)", "count(*)")} AS agent, count(*) AS members
FROM stored_events WHERE cluster IS NOT NULL GROUP BY cluster"""


def replace_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each model load request atomically and return the active model after each one."""
    requests = read_table(spark, data_dir, "model_loads")
    store = ModelStore(spark, create_scratch_dir(spark, "models"))
    store.apply_loads("requests", requests)
    return get_active_centres_per_load(requests, store.versions())


REPLACE_CLUSTERS_SQL = f"""
WITH {sql.VALID_LOADS_CTES},
states AS (
    SELECT load_id, (
        SELECT s.load_id FROM sound_loads s WHERE (s.loaded_at, s.load_id) <= (m.loaded_at, m.load_id)
        ORDER BY s.loaded_at DESC, s.load_id DESC LIMIT 1) AS live
    FROM model_loads m)
SELECT s.load_id, s.load_id IS NOT DISTINCT FROM live AS applied,
       (count(id) OVER (PARTITION BY s.load_id ORDER BY id))::INT AS place, id, src, dest, referral, agent
FROM states s LEFT JOIN load_centres c ON c.load_id = live"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how archived events would migrate from their stored segments to those of the current model."""
    return quality.compute_segment_migration(
        read_table(spark, data_dir, "exported_events"),
        load_current_model(spark, data_dir),
    )


SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(cluster, -1) AS old_cluster, coalesce(nearest.id, -1) AS new_cluster, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY old_cluster) AS share
FROM {sql.with_nearest_centre("exported_events")} GROUP BY 1, 2"""


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment's size, users, destinations, most common user agent and share of direct traffic."""
    return profiles.profile_segments(
        *(
            read_table(spark, data_dir, name)
            for name in ("stored_events", "dests", "agents")
        )
    )


SEGMENT_PROFILES_SQL = """
WITH profiles AS (
    SELECT coalesce(cluster, -1) AS cluster, count(*) AS events, count(DISTINCT src) AS users,
           count(DISTINCT dest) AS destinations, min(src) AS min_src, max(src) AS max_src,
           first(agent ORDER BY uses DESC, agent) AS top_agent,
           count(*) FILTER (referral IN (SELECT id FROM dests WHERE url = '')) / count(*) AS direct_share
    FROM (SELECT *, count(*) OVER (PARTITION BY coalesce(cluster, -1), agent) AS uses FROM stored_events)
    GROUP BY 1)
SELECT profiles.* EXCLUDE (direct_share), name AS top_agent_name, direct_share
FROM profiles LEFT JOIN agents ON id = top_agent"""


def segment_top_dests(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each segment's top URLs and their lift over the overall click share, for ad targeting."""
    events, dests = (
        read_table(spark, data_dir, name) for name in ("stored_events", "dests")
    )
    return profiles.rank_dests_by_segment(events, dests, top_n)


SEGMENT_TOP_DESTS_SQL = """
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, url NULLS FIRST)::INT AS place,
       url, count(*) AS counts,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster)
           / (sum(count(*)) OVER (PARTITION BY url) / sum(count(*)) OVER ()) AS lift
FROM stored_events JOIN dests ON id = dest WHERE cluster IS NOT NULL GROUP BY cluster, url QUALIFY place <= 10"""


def segment_outliers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Find the users in each segment farthest from its centre, as candidates for abuse review."""
    return quality.find_outliers(
        read_table(spark, data_dir, "stored_events"),
        load_current_model(spark, data_dir),
        top_n,
    )


SEGMENT_OUTLIERS_SQL = f"""
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY score DESC, src)::INT AS place, src, score, events
FROM (
    SELECT nearest.id AS cluster, src, max(nearest.score) AS score, count(*) AS events
    FROM {sql.with_nearest_centre("stored_events")} WHERE nearest IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 10"""


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the stored segments over all assigned events."""
    return quality.silhouette(read_table(spark, data_dir, "stored_events"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail distance quantiles per segment, for setting outlier thresholds."""
    return quality.estimate_distance_quantiles(
        read_table(spark, data_dir, "exported_events"),
        load_current_model(spark, data_dir),
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every published model against each archive generation to detect drift."""
    archived_events, model_loads = (
        read_table(spark, data_dir, name) for name in ("exported_events", "model_loads")
    )
    return quality.compare_models(archived_events, model_loads)


COMPARE_MODELS_SQL = f"""
WITH {sql.VALID_LOADS_CTES},
trials AS (SELECT load_id, exported_events.* FROM exported_events, sound_loads WHERE len(centres) > 0)
SELECT load_id, generation, count(*) AS events, avg(nearest.score) AS mean_score, max(nearest.score) AS max_score,
       count(DISTINCT nearest.id) AS centres_used
FROM {sql.with_nearest_centre("trials", "load_centres c WHERE c.load_id = e.load_id")} GROUP BY ALL"""


def feature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training feature's range and variance, showing how much the IP address dominates the others."""
    return quality.compute_feature_spread(
        read_table(spark, data_dir, "exported_events")
    )


FEATURE_SPREAD_SQL = """
SELECT feature, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean, var_pop(value) AS variance,
       var_pop(value) / nullif(sum(var_pop(value)) OVER (), 0) AS variance_share
FROM (UNPIVOT exported_events ON src, dest, referral, agent INTO NAME feature VALUE value) GROUP BY feature"""
