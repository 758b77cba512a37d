"""Per-user activity metrics. Events may be heavily skewed by user, so no window runs over all of a user's raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import floor_div
from clicktide.functions.times import HOUR, MICROS_PER_SECOND, time_bucket
from clicktide.operators.panels import WINDOW_SECONDS
from clicktide.operators.retention import HISTORY_SECONDS


def count_by_user_second(events: DataFrame, time_col: str = "ts") -> DataFrame:
    """Count ``events`` per ``src`` and epoch ``second``."""
    return events.groupBy("src", F.unix_seconds(time_col).alias("second")).agg(
        F.count("*").alias("events")
    )


def with_rolling_count(
    counts: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add ``load``, the user's event count over the current second and the preceding ``window_seconds``.

    Expects the output of :func:`count_by_user_second`. Each user's rows are partitioned into time blocks,
    and the end of each block is replicated into the next so that windows can span block boundaries.
    """
    block_seconds = max(HOUR, window_seconds)
    source_block = floor_div(F.col("second"), block_seconds)
    target_blocks = F.sequence(
        source_block, floor_div(F.col("second") + window_seconds, block_seconds)
    )
    trailing_window = (
        Window.partitionBy("src", "block")
        .orderBy("second")
        .rangeBetween(-window_seconds, 0)
    )
    return (
        counts.withColumn("block", F.explode(target_blocks))
        .withColumn("load", F.sum("events").over(trailing_window))
        .filter(F.col("block") == source_block)
        .drop("block")
    )


def compute_peak_rate(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each user's total event count, peak rolling count and the earliest second with that peak."""
    peak = F.max(F.struct("load", (-F.col("second")).alias("earliness")))
    return (
        with_rolling_count(count_by_user_second(events), window_seconds)
        .groupBy("src")
        .agg(
            F.sum("events").alias("events"),
            peak["load"].alias("peak"),
            F.timestamp_seconds(-peak["earliness"]).alias("peak_ts"),
        )
    )


def sessionize(events: DataFrame, gap_seconds: int = HISTORY_SECONDS) -> DataFrame:
    """Split each user's distinct events into numbered sessions at inactivity gaps longer than ``gap_seconds``.

    A time bucket of ``gap_seconds`` cannot contain such a gap, so events are pre-aggregated into buckets. The
    window then processes one row per user and bucket, regardless of the user's click rate.
    """
    buckets = (
        events.select("src", "ts", "key")
        .distinct()
        .groupBy("src", time_bucket("ts", gap_seconds).alias("slot"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("events"),
        )
    )
    user_window = Window.partitionBy("src").orderBy("slot")
    idle_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(user_window)
    )
    return (
        buckets.withColumn(
            "opens",
            F.when(idle_micros <= gap_seconds * MICROS_PER_SECOND, 0).otherwise(1),
        )
        .withColumn("visit_no", F.sum("opens").over(user_window))
        .groupBy("src", "visit_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("events").alias("events"),
        )
    )


def summarize_segment_history(events: DataFrame) -> DataFrame:
    """Return each user's most frequent and latest segment, and the number of changes between consecutive events."""
    user_window = Window.partitionBy("src").orderBy("slice")
    last_segment = F.when(F.col("closes"), F.col("cluster"))
    previous_segment = F.last(last_segment, ignorenulls=True).over(
        user_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    boundary_switch = F.when(
        F.col("opens") & (F.col("cluster") != previous_segment), 1
    ).otherwise(0)
    per_segment = (
        _aggregate_segments_by_partition(events)
        .withColumn("switches", F.col("switches") + boundary_switch)
        .groupBy("src", "cluster")
        .agg(
            F.sum("observations").alias("observations"),
            F.sum("switches").alias("switches"),
            F.max(F.when(F.col("closes"), F.col("slice"))).alias("last_closed"),
        )
    )
    return per_segment.groupBy("src").agg(
        F.sum("observations").alias("observations"),
        F.count("*").alias("segments"),
        F.min(F.struct(-F.col("observations"), "cluster"))["cluster"].alias(
            "main_cluster"
        ),
        F.max_by("cluster", "last_closed").alias("latest_cluster"),
        F.sum("switches").alias("switches"),
    )


def _aggregate_segments_by_partition(events: DataFrame) -> DataFrame:
    """Aggregate events within evenly sized range partitions, which spread a heavy user across many tasks.

    Returns one row per user, partition (``slice``) and segment. ``opens`` and ``closes`` flag the user's
    first and last segment in that partition.
    """
    order_by = ["ts", "key", "cluster"]
    observations = (
        events.filter(F.col("cluster").isNotNull())
        .select("src", *order_by)
        .distinct()
        .repartitionByRange("src", *order_by)
        .withColumn("slice", F.spark_partition_id())
    )
    window = Window.partitionBy("src", "slice").orderBy(*order_by)
    adjacent_segments = {
        "before": F.lag("cluster").over(window),
        "after": F.lead("cluster").over(window),
    }
    return (
        observations.withColumns(adjacent_segments)
        .groupBy("src", "slice", "cluster")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("before") != F.col("cluster")).alias("switches"),
            F.bool_or(F.col("before").isNull()).alias("opens"),
            F.bool_or(F.col("after").isNull()).alias("closes"),
        )
    )
