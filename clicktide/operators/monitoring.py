"""Ingestion health metrics: throughput, failures and latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import floor_div
from clicktide.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, time_bucket_start
from clicktide.operators.ordering import with_running_aggregates, values_at_ranks
from clicktide.operators.panels import WINDOW_SECONDS
from clicktide.operators.retention import HISTORY_SECONDS

_MILLIS_PER_SECOND = 1_000


def ingest_health(
    calls: DataFrame, accepted: DataFrame, interval_seconds: int
) -> DataFrame:
    """Count calls, accepted clicks and failures per arrival-time interval."""
    interval = time_bucket_start("received_at", interval_seconds).alias("interval_ts")
    indicators = calls.select(
        interval, F.lit(1).alias("calls"), F.lit(0).alias("accepted")
    ).union(accepted.select(interval, F.lit(0), F.lit(1)))
    return (
        indicators.groupBy("interval_ts")
        .agg(F.sum("calls").alias("calls"), F.sum("accepted").alias("accepted"))
        .withColumns(
            {
                "failed": F.col("calls") - F.col("accepted"),
                "per_second": F.col("calls") / interval_seconds,
            }
        )
    )


def lateness(clicks: DataFrame) -> DataFrame:
    """Compute exact delay percentiles and counts of late and future-dated clicks per arrival minute."""
    delay = F.col("delay")
    delays = clicks.filter(
        F.col("ts").isNotNull() & F.col("received_at").isNotNull()
    ).select(
        time_bucket_start("received_at", MINUTE).alias("minute_ts"),
        (F.unix_micros("received_at") - F.unix_micros("ts")).alias("delay"),
    )
    late_counts = (
        F.count_if(delay > threshold * MICROS_PER_SECOND).alias(f"over_{threshold}s")
        for threshold in (WINDOW_SECONDS, HISTORY_SECONDS)
    )
    counts = delays.groupBy("minute_ts").agg(
        F.count("*").alias("calls"),
        F.count_if(delay < 0).alias("future_dated"),
        *late_counts,
        F.max(delay).alias("max_us"),
    )
    ranks = {
        "median_us": lambda total: floor_div(total + 1, 2),
        "p99_us": lambda total: floor_div(total * 99 + 99, 100),
    }
    quantiles = (
        values_at_ranks(delays, delay, ranks, ["minute_ts"])
        .groupBy("minute_ts")
        .agg(
            *(
                F.max(F.when(F.col("label") == label, F.col("value"))).alias(label)
                for label in ranks
            )
        )
    )
    return counts.join(quantiles, "minute_ts").select(
        *counts.drop("max_us").columns, *ranks, "max_us"
    )


def throughput(samples: DataFrame, chart_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute calls per second between consecutive polls of cumulative counters. Counter resets appear as dips."""
    ts_ms, total = F.col("ts_ms"), F.col("total")
    polls = samples.distinct().groupBy("ts_ms").agg(F.sum("invocations").alias("total"))
    hour = floor_div(ts_ms, HOUR * _MILLIS_PER_SECOND)
    with_previous = with_running_aggregates(
        polls,
        F.max,
        {"previous": F.struct(ts_ms, total)},
        [ts_ms],
        hour,
        include_own=False,
    )

    calls = (total - F.col("previous.total")).cast("double")
    rate = calls * _MILLIS_PER_SECOND / (ts_ms - F.col("previous.ts_ms"))
    chart_start = (
        samples.agg(F.max("ts_ms")).scalar() - chart_seconds * _MILLIS_PER_SECOND
    )
    return with_previous.select(
        ts_ms,
        total,
        F.coalesce(rate, F.lit(0.0)).alias("tps"),
        (ts_ms >= chart_start).alias("in_last_minute"),
    )


def counter_rates(samples: DataFrame) -> DataFrame:
    """Compute each counter's increase and reset count per minute.

    A decrease is treated as a reset to 0. Polls are compared within each minute first, so the window
    over a counter's full history processes only one row per minute.
    """

    def compute_increase_and_reset(
        current: Column, previous: Column
    ) -> tuple[Column, Column]:
        is_reset = F.coalesce(current < previous, F.lit(False))
        return F.when(is_reset, current).otherwise(
            F.coalesce(current - previous, F.lit(0))
        ), is_reset.cast("long")

    polls = samples.distinct().withColumn(
        "minute_ts", time_bucket_start(F.timestamp_millis("ts_ms"), MINUTE)
    )
    minute_window = Window.partitionBy("name", "minute_ts").orderBy("ts_ms")
    calls, resets = compute_increase_and_reset(
        F.col("invocations"), F.lag("invocations").over(minute_window)
    )
    minute_stats = (
        polls.withColumns({"calls": calls, "resets": resets})
        .groupBy("name", "minute_ts")
        .agg(
            F.sum("calls").alias("calls"),
            F.sum("resets").alias("resets"),
            F.min_by("invocations", "ts_ms").alias("opening"),
            F.max_by("invocations", "ts_ms").alias("closing"),
        )
    )
    calls, resets = compute_increase_and_reset(
        F.col("opening"),
        F.lag("closing").over(Window.partitionBy("name").orderBy("minute_ts")),
    )
    return minute_stats.select(
        "name",
        "minute_ts",
        (F.col("calls") + calls).alias("calls"),
        (F.col("resets") + resets).alias("resets"),
    )
