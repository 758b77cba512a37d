"""Approximate aggregations using bounded-size sketches, for when exact per-user state is too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.ipv4 import format_address
from clicktide.functions.times import MINUTE, time_bucket_start
from clicktide.operators.history import aggregate_by_pane, explode_refreshes
from clicktide.operators.panels import WINDOW_SECONDS
from clicktide.operators.rollups import SummarySpec
from clicktide.segmentation.scoring import decision

# An HLL sketch has 2**14 registers: at most 16 KiB, with a standard error of 0.8%.
_HLL_PRECISION = 14

# The error of a frequent-items sketch is at most this factor times the row count, divided by the items tracked.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_BUCKETS = 256

_MERGE_AGGREGATES = {"events": F.sum, "sketch": F.hll_union_agg}


def _audience_aggregates() -> tuple[Column, Column]:
    return F.count("*").alias("events"), F.hll_sketch_agg("src", _HLL_PRECISION).alias(
        "sketch"
    )


AUDIENCE_BY_GENERATION = SummarySpec(
    name="audience_by_generation",
    schema="generation long, dest long, events long, sketch binary",
    inputs=("generation", "dest", "src"),
    build=lambda archived: archived.groupBy("generation", "dest").agg(
        *_audience_aggregates()
    ),
    keys=("generation", "dest"),
    measures=_MERGE_AGGREGATES,
)

AUDIENCE_BY_MINUTE = SummarySpec(
    name="audience_by_minute",
    schema="minute_ts timestamp, cluster long, events long, sketch binary",
    inputs=("ts", "cluster", "src"),
    build=lambda events: events.groupBy(
        time_bucket_start("ts", MINUTE).alias("minute_ts"), decision().alias("cluster")
    ).agg(*_audience_aggregates()),
    keys=("minute_ts", "cluster"),
    measures=_MERGE_AGGREGATES,
)


def with_user_estimate(audiences: DataFrame) -> DataFrame:
    """Replace ``sketch`` with ``users``, the estimated number of distinct users."""
    return audiences.withColumn("users", F.hll_sketch_estimate("sketch")).drop("sketch")


def estimate_users_by_dest(generation_summaries: DataFrame) -> DataFrame:
    """Estimate distinct users per destination across all generations, using only the per-generation summaries."""
    return with_user_estimate(
        generation_summaries.groupBy("dest").agg(
            F.sum("events").alias("records"),
            F.count("*").alias("generations"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_sliding_window_users(
    events: DataFrame, slide_seconds: int, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count events and estimate distinct users in the sliding window of each past dashboard refresh."""
    panes = explode_refreshes(
        aggregate_by_pane(
            events, slide_seconds, window_seconds, [], *_audience_aggregates()
        ),
        slide_seconds,
    )
    return with_user_estimate(
        panes.groupBy("refresh_ts").agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _MERGE_AGGREGATES.items()
            )
        )
    )


def find_heavy_hitters(events: DataFrame, share: float, error: float) -> DataFrame:
    """Find the users with at least ``share`` of all events, in one pass and with bounded memory.

    Counts are accurate to within ``error`` times the total, and no user below ``share - error`` is reported.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    error_margin = error / 2
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error_margin)
    k = math.ceil(1 / (share - error))

    # Pre-aggregate into buckets so the final merge stays small regardless of the number of input partitions.
    partial_sketches = events.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS))
    ).agg(
        F.expr(f"approx_top_k_accumulate(src, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("events"),
    )
    # Group by a constant because an ungrouped merge fails in any task that receives no sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
        ).alias("top"),
        F.sum("events").alias("total"),
    )
    return (
        merged.select(F.inline("top").alias("src", "counts"), "total")
        .filter(F.col("counts") >= F.col("total") * (share - error_margin))
        .select("src", format_address(F.col("src")).alias("address"), "counts", "total")
    )
