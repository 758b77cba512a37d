"""Descriptive statistics for the events in each stored segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import rounded_mean
from clicktide.operators.dictionaries import with_urls
from clicktide.operators.ordering import top_k_per_group
from clicktide.schemas import FEATURE_ROWS, FEATURES
from clicktide.segmentation.scoring import decision


def centres(events: DataFrame) -> DataFrame:
    """Return each segment's size and exact mean, rounded to the integer coordinates a model stores."""
    means = (
        rounded_mean(F.col(field.name)).cast(field.dataType).alias(field.name)
        for field in FEATURE_ROWS
    )
    assigned_events = events.filter(F.col("cluster").isNotNull())
    return assigned_events.groupBy(F.col("cluster").alias("id")).agg(
        *means, F.count("*").alias("members")
    )


def profile_segments(
    events: DataFrame, dests: DataFrame, agents: DataFrame
) -> DataFrame:
    """Return each segment's size, reach, most frequent user agent and share of events without a referrer.

    All metrics are derived from a single scan that counts events per segment and value of each feature.
    """
    counts = (
        events.select(decision().alias("cluster"), *FEATURES)
        .groupingSets([["cluster", name] for name in FEATURES], "cluster", *FEATURES)
        .agg(F.count("*").alias("events"))
    )
    empty_referrer_id = dests.filter(F.col("url") == "").agg(F.min("id")).scalar()
    total_events = F.sum(F.when(F.col("src").isNotNull(), F.col("events")))
    agent_sort_key = F.when(
        F.col("agent").isNotNull(), F.struct(-F.col("events"), "agent")
    )
    profiles = (
        counts.withColumn(
            "direct",
            F.when(F.col("referral") == empty_referrer_id, F.col("events")).otherwise(
                0
            ),
        )
        .groupBy("cluster")
        .agg(
            total_events.alias("events"),
            F.count("src").alias("users"),
            F.count("dest").alias("destinations"),
            F.min("src").alias("min_src"),
            F.max("src").alias("max_src"),
            F.min(agent_sort_key)["agent"].alias("top_agent"),
            (F.sum("direct") / total_events).alias("direct_share"),
        )
    )
    agent_names = agents.select(
        F.col("id").alias("top_agent"), F.col("name").alias("top_agent_name")
    )
    enriched = profiles.join(agent_names, "top_agent", "left")
    return enriched.select(
        *profiles.drop("direct_share").columns, "top_agent_name", "direct_share"
    )


def rank_dests_by_segment(events: DataFrame, dests: DataFrame, top_k: int) -> DataFrame:
    """Return each segment's ``top_k`` most visited URLs, with their lift relative to all segments combined."""
    visits = (
        events.filter(F.col("cluster").isNotNull())
        .groupBy("cluster", "dest")
        .agg(F.count("*").alias("counts"))
    )
    url_counts = (
        with_urls(visits, dests)
        .groupBy("cluster", "url")
        .agg(F.sum("counts").alias("counts"))
    )
    segment_share = F.col("counts") / F.sum("counts").over(
        Window.partitionBy("cluster")
    )
    overall_share = F.col("url_total") / url_counts.agg(F.sum("counts")).scalar()
    with_lift = url_counts.withColumn(
        "url_total", F.sum("counts").over(Window.partitionBy("url"))
    ).withColumn("lift", segment_share / overall_share)
    ranked = top_k_per_group(with_lift, ["cluster"], [F.desc("counts"), "url"], top_k)
    return ranked.select("cluster", "place", "url", "counts", "lift")
