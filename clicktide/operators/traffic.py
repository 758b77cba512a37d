"""Traffic aggregations by day, referrer and IP address range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.ipv4 import parse_address, to_signed, to_unsigned
from clicktide.functions.times import utc_day
from clicktide.operators.dictionaries import with_urls
from clicktide.operators.ordering import with_running_aggregates
from clicktide.schemas import EVENT_KEY


def aggregate_daily_traffic(events: DataFrame, dests: DataFrame) -> DataFrame:
    """Count deduplicated clicks and distinct users per UTC day and destination."""
    clicks = events.select(*EVENT_KEY, "dest").distinct()
    daily_counts = clicks.groupBy(utc_day("ts").alias("event_day"), "dest").agg(
        F.count("*").alias("counts"), F.count_distinct("src").alias("users")
    )
    return with_urls(daily_counts, dests, "left").select(
        "event_day", "dest", "url", "counts", "users"
    )


def aggregate_referral_flows(events: DataFrame, dests: DataFrame) -> DataFrame:
    """Count events and users per known referrer and destination, with each referrer's share of the destination total."""
    flows = events.groupBy("referral", "dest").agg(
        F.count("*").alias("counts"), F.count_distinct("src").alias("users")
    )
    for join_key in ("referral", "dest"):
        flows = flows.join(
            dests.select(
                F.col("id").alias(join_key), F.col("url").alias(f"{join_key}_url")
            ),
            join_key,
        )
    share = F.col("counts") / F.sum("counts").over(Window.partitionBy("dest"))
    return flows.select(
        "referral",
        "dest",
        "referral_url",
        "dest_url",
        "counts",
        "users",
        share.alias("share"),
    )


def parse_address_ranges(ranges: DataFrame) -> DataFrame:
    """Parse address ranges into packed bounds and an address count, with nulls where the input is invalid."""
    first, last = F.col("first"), F.col("last")
    return _to_unsigned_ranges(ranges).select(
        "line_no",
        to_signed(first).alias("first_src"),
        to_signed(last).alias("last_src"),
        F.when(first <= last, last - first + 1).alias("addresses"),
    )


def aggregate_by_address_range(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count events and distinct users in each valid address range.

    A range's traffic is the prefix sum at its last address minus the prefix sum just before its first. This
    avoids a range join against the events, so nested and duplicate ranges cost nothing extra.
    """
    boundaries = (
        _to_unsigned_ranges(ranges)
        .filter(F.col("first") <= F.col("last"))
        .select(
            "line_no", F.expr("stack(2, first - 1, -1, last, 1) AS (address, sign)")
        )
    )
    hits = events.select(
        to_unsigned(F.col("src")).alias("address"), F.lit(1).alias("hits")
    )
    hits_by_address = (
        hits.union(boundaries.select("address", F.lit(0)))
        .groupBy("address")
        .agg(F.sum("hits").alias("hits"))
    )
    measures = {"events": F.col("hits"), "users": (F.col("hits") > 0).cast("long")}
    # The IPv4 address space limits both the number of blocks and their size to 65,536.
    prefix_sums = with_running_aggregates(
        hits_by_address, F.sum, measures, ["address"], block=F.shiftright("address", 16)
    )
    return (
        boundaries.join(prefix_sums, "address")
        .groupBy("line_no")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in measures))
    )


def _to_unsigned_ranges(ranges: DataFrame) -> DataFrame:
    bounds = (
        parse_address(F.col(f"{bound}_ip")).alias(bound) for bound in ("first", "last")
    )
    return ranges.select("line_no", *bounds)
