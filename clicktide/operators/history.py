"""Sliding-window aggregations that recompute the dashboard for every past refresh.

A refresh occurs every ``slide_seconds`` and covers the whole seconds from ``window_seconds`` before the refresh
time through the refresh time, inclusive. Events are pre-aggregated per pane (a time range covered by the same
set of windows), so only the partial aggregates are replicated for each refresh.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import floor_div
from clicktide.functions.ipv4 import format_address
from clicktide.operators.dictionaries import with_urls
from clicktide.operators.ordering import top_k_per_group
from clicktide.operators.panels import LIST_LENGTH, WINDOW_SECONDS


def aggregate_by_pane(
    events: DataFrame,
    slide_seconds: int,
    window_seconds: int,
    keys: Sequence[str],
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate events by ``keys`` and by the first and last refresh whose window contains them."""
    second = F.unix_seconds("ts")
    tick_bounds = {
        "first_tick": floor_div(second + slide_seconds - 1, slide_seconds),
        "last_tick": floor_div(second + window_seconds, slide_seconds),
    }
    in_window = events.withColumns(tick_bounds).filter(
        F.col("first_tick") <= F.col("last_tick")
    )
    return in_window.groupBy(*tick_bounds, *keys).agg(*agg_exprs)


def explode_refreshes(panes: DataFrame, slide_seconds: int) -> DataFrame:
    """Explode each pane row into one row per ``refresh_ts`` whose window contains it."""
    return (
        panes.withColumn("tick", F.explode(F.sequence("first_tick", "last_tick")))
        .withColumn("refresh_ts", F.timestamp_seconds(F.col("tick") * slide_seconds))
        .drop("first_tick", "last_tick", "tick")
    )


def top_users(
    events: DataFrame,
    slide_seconds: int,
    window_seconds: int = WINDOW_SECONDS,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return the most active users at each refresh."""
    # A user has at most one row per pane. Repartition before exploding to avoid shuffling a copy per refresh.
    totals = _sum_by_refresh(
        _pane_counts(events, slide_seconds, window_seconds, "src").repartition("src"),
        slide_seconds,
        "src",
    )
    ranked = top_k_per_group(totals, ["refresh_ts"], [F.desc("counts"), "src"], limit)
    return ranked.select(
        "refresh_ts", "place", format_address(F.col("src")).alias("address"), "counts"
    )


def top_dests(
    events: DataFrame,
    dests: DataFrame,
    slide_seconds: int,
    window_seconds: int = WINDOW_SECONDS,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return the most visited URLs at each refresh, along with their rank at the previous refresh."""
    totals = _sum_by_refresh(
        with_urls(_pane_counts(events, slide_seconds, window_seconds, "dest"), dests),
        slide_seconds,
        "url",
    )
    ranked = top_k_per_group(totals, ["refresh_ts"], [F.desc("counts"), "url"], limit)

    # Copy each row to the next refresh to avoid a self-join, which would compute the ranking twice.
    exploded = ranked.withColumn("delay", F.explode(F.lit([0, slide_seconds])))
    is_current = F.col("delay") == 0
    return (
        exploded.groupBy(
            F.timestamp_seconds(F.unix_seconds("refresh_ts") + F.col("delay")).alias(
                "refresh_ts"
            ),
            "url",
        )
        .agg(
            F.max(F.when(is_current, F.col("place"))).alias("place"),
            F.max(F.when(is_current, F.col("counts"))).alias("counts"),
            F.max(F.when(~is_current, F.col("place"))).alias("previous_place"),
        )
        .filter(F.col("place").isNotNull())
        .select("refresh_ts", "place", "url", "counts", "previous_place")
    )


def segment_distribution(
    events: DataFrame, slide_seconds: int, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the event count and share of each active segment at each refresh."""
    segmented = events.filter(F.col("cluster").isNotNull())
    totals = _sum_by_refresh(
        _pane_counts(segmented, slide_seconds, window_seconds, "cluster"),
        slide_seconds,
        "cluster",
    )
    return totals.withColumn(
        "share",
        F.col("counts") / F.sum("counts").over(Window.partitionBy("refresh_ts")),
    )


def _pane_counts(
    events: DataFrame, slide_seconds: int, window_seconds: int, key: str
) -> DataFrame:
    return aggregate_by_pane(
        events, slide_seconds, window_seconds, [key], F.count("*").alias("counts")
    )


def _sum_by_refresh(panes: DataFrame, slide_seconds: int, key: str) -> DataFrame:
    return (
        explode_refreshes(panes, slide_seconds)
        .groupBy("refresh_ts", key)
        .agg(F.sum("counts").alias("counts"))
    )
