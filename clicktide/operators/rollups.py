"""Mergeable summaries of the event table, which can be computed on any subset and combined later."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import time_bucket_start, truncate_to_second
from clicktide.schemas import EVENTS


@dataclass(frozen=True, eq=False)
class SummarySpec:
    """Defines how to build a summary from event columns and which aggregate function merges each measure."""

    name: str
    schema: str
    inputs: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    measures: Mapping[str, Callable[[str], Column]]

    def merge(self, partial_summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge partial summaries into one row per key, also computing any ``extra_aggs``."""
        measure_aggs = (
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        )
        return partial_summaries.groupBy(*self.keys).agg(*measure_aggs, *extra_aggs)


def to_rollup_rows(events: DataFrame, dimension: str) -> DataFrame:
    """Map each event with a non-null ``dimension`` to a rollup row with count 1, for consumers that sum them anyway."""
    non_null_events = events.filter(F.col(dimension).isNotNull())
    return non_null_events.select(
        truncate_to_second("ts").alias("second_ts"),
        dimension,
        F.lit(1).alias("count_values"),
    )


def per_second(events: DataFrame, dimension: str) -> DataFrame:
    """Count events per second and non-null value of ``dimension``."""
    return (
        to_rollup_rows(events, dimension)
        .groupBy("second_ts", dimension)
        .agg(F.count("*").alias("count_values"))
    )


def per_pair(events: DataFrame) -> DataFrame:
    """Return the event count and latest timestamp for each user and destination pair."""
    return events.groupBy("src", "dest").agg(
        F.count("*").alias("counts"), F.max("ts").alias("last_ts")
    )


def _per_second_summary(name: str, dimension: str) -> SummarySpec:
    return SummarySpec(
        name=name,
        schema=f"second_ts timestamp, {dimension} {EVENTS[dimension].dataType.simpleString()}, count_values long",
        inputs=("ts", dimension),
        build=partial(per_second, dimension=dimension),
        keys=("second_ts", dimension),
        measures={"count_values": F.sum},
    )


ROLLUPS = {
    "src": _per_second_summary("events_by_second", "src"),
    "dest": _per_second_summary("dests_by_second", "dest"),
    "cluster": _per_second_summary("events_by_cluster", "cluster"),
}

PAIRS = SummarySpec(
    name="events_sessions",
    schema="src int, dest long, counts long, last_ts timestamp",
    inputs=("ts", "src", "dest"),
    build=per_pair,
    keys=("src", "dest"),
    measures={"counts": F.sum, "last_ts": F.max},
)


def union_rollups(rollups: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-second rollups, identifying each by a ``dimension`` column."""
    rollup_dfs = (
        rollup.select(
            F.lit(dimension).alias("dimension"),
            "second_ts",
            F.col(dimension).cast("long").alias("dim_value"),
            "count_values",
        )
        for dimension, rollup in rollups.items()
    )
    return reduce(DataFrame.union, rollup_dfs)


def all_summaries(events: DataFrame) -> DataFrame:
    """Compute the three per-second rollups and the pair summary in one scan, with a common schema."""
    grouped = _explode_summary_groups(
        events, pair=(F.col("src"), F.col("dest"))
    ).groupBy("summary", "group_a", "group_b")
    return grouped.agg(F.count("*").alias("counts"), F.max("ts").alias("last_ts"))


def to_all_rollup_rows(events: DataFrame) -> DataFrame:
    """Like :func:`to_rollup_rows`, but for all three rollups in one scan, in the :func:`all_summaries` format."""
    return _explode_summary_groups(events).drop("ts").withColumn("counts", F.lit(1))


def split_rollups(summaries: DataFrame) -> dict[str, DataFrame]:
    """Split a table in the :func:`all_summaries` format into the three per-second rollups with their own schemas."""
    return {
        dimension: summaries.filter(F.col("summary") == dimension).select(
            F.timestamp_seconds("group_b").alias("second_ts"),
            F.col("group_a").cast(EVENTS[dimension].dataType).alias(dimension),
            F.col("counts").alias("count_values"),
        )
        for dimension in ROLLUPS
    }


def build_validation_error_summary(interval_seconds: int) -> SummarySpec:
    """Build a summary spec that counts calls per arrival interval and error reason, which is null for valid clicks."""

    def count_calls(validated_clicks: DataFrame) -> DataFrame:
        keys = time_bucket_start("received_at", interval_seconds).alias(
            "interval_ts"
        ), F.col("reason").alias("fault")
        return validated_clicks.groupBy(*keys).agg(F.count("*").alias("calls"))

    schema = "interval_ts timestamp, fault string, calls long"
    return SummarySpec(
        "faults",
        schema,
        ("received_at", "reason"),
        count_calls,
        ("interval_ts", "fault"),
        {"calls": F.sum},
    )


def _explode_summary_groups(
    events: DataFrame, **extra_groupings: tuple[Column, Column]
) -> DataFrame:
    """Explode each event into one row per summary group it belongs to, keeping its ``ts``."""
    groupings = {
        dimension: (F.col(dimension), F.unix_seconds("ts")) for dimension in ROLLUPS
    } | extra_groupings
    group_structs = [
        F.struct(
            F.lit(name).alias("summary"),
            key_a.cast("long").alias("group_a"),
            key_b.alias("group_b"),
        )
        for name, (key_a, key_b) in groupings.items()
    ]
    return events.select("ts", F.inline(F.array(*group_structs))).filter(
        F.col("group_a").isNotNull()
    )
