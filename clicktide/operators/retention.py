"""Retention policies for the operational event table, based on row count and age."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import timestamp_literal
from clicktide.operators.ordering import top_k_per_group, values_at_ranks
from clicktide.operators.overlap import Overlap
from clicktide.operators.panels import Refresh
from clicktide.schemas import EVENT_KEY

HOT_ROWS = 10_000
HISTORY_SECONDS = 180


def shard_id(shards: int) -> Column:
    """Return an event's non-negative shard ID: its packed address modulo ``shards``."""
    return F.pmod("src", F.lit(shards)).alias("shard")


def newest(events: DataFrame, cap: int = HOT_ROWS, shards: int = 1) -> DataFrame:
    """Return the latest ``cap`` events per shard by event key. Reads the input once, as streaming requires."""
    order_by = [F.desc(name) for name in EVENT_KEY]
    if shards == 1:
        return events.orderBy(*order_by).limit(cap)
    sharded = events.select("*", shard_id(shards))
    return top_k_per_group(sharded, ["shard"], order_by, cap).select(*events.columns)


def retain_latest(events: DataFrame, cap: int = HOT_ROWS, shards: int = 1) -> DataFrame:
    """Return the same rows as :func:`newest` plus a ``shard`` column, for tables much larger than the cap.

    Each shard's cutoff time is derived from per-second counts, so older events are never sorted.
    """
    cutoff_ranks = {"oldest": lambda total: F.greatest(total - cap + 1, F.lit(1))}
    cutoffs = values_at_ranks(
        events.select("ts", shard_id(shards)),
        F.unix_seconds("ts"),
        cutoff_ranks,
        ["shard"],
        value_bits=40,
    )
    cutoff_by_shard = dict(cutoffs.select("shard", "value").collect())
    cutoff = F.get(
        F.lit([cutoff_by_shard.get(shard, 0) for shard in range(shards)]),
        shard_id(shards),
    )
    min_cutoff_ts = F.timestamp_seconds(F.lit(min(cutoff_by_shard.values(), default=0)))
    recent_events = events.filter(
        (F.col("ts") >= min_cutoff_ts) & (F.unix_seconds("ts") >= cutoff)
    )
    return newest(recent_events, cap, shards).select(shard_id(shards), "*")


def cap_coverage(
    events: DataFrame, refresh: Refresh, cap: int = HOT_ROWS, shards: int = 1
) -> DataFrame:
    """Report, per shard, the fraction of dashboard-window events a cap retains and the oldest retained timestamp.

    Eviction lowers counts computed from the capped table, so a ``coverage`` below 1 means undercounting.
    """
    window_counts = (
        refresh.window(events, "ts")
        .groupBy(shard_id(shards))
        .agg(F.count("*").alias("window_events"))
    )
    retained_by_shard = retain_latest(events, cap, shards).groupBy("shard")
    retained_stats = retained_by_shard.agg(
        F.count("*").alias("kept_events"), F.min("ts").alias("oldest_kept_ts")
    )
    coverage = F.least(F.col("kept_events") / F.col("window_events"), F.lit(1.0))
    return (
        retained_stats.join(window_counts, "shard", "left")
        .withColumn("coverage", coverage)
        .fillna({"window_events": 0})
    )


def anti_join_on_event_key(events: DataFrame, other_events: DataFrame) -> DataFrame:
    """Return the events whose key is not in ``other_events``, which may be much larger and contain duplicates."""
    other_keys = Overlap.of(events).restrict(other_events.select(*EVENT_KEY)).distinct()
    return events.join(other_keys, list(EVENT_KEY), "left_anti").select(*events.columns)


def is_expired(as_of: datetime, retention_seconds: int = HISTORY_SECONDS) -> Column:
    """Return whether an event is older than the retention period."""
    return F.col("ts") < timestamp_literal(as_of - timedelta(seconds=retention_seconds))
