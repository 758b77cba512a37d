"""Clustering quality metrics for segment models."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import exact_sum
from clicktide.operators.lookup import Lookup
from clicktide.operators.ordering import top_k_per_group, number_rows
from clicktide.schemas import FEATURES
from clicktide.segmentation.model import (
    INLINE_LIMIT,
    Centres,
    Model,
    build_model,
    is_valid_model,
)
from clicktide.segmentation.scoring import (
    UNROLL_LIMIT,
    decision,
    join_nearest,
    with_distances,
    with_nearest,
)
from clicktide.session import collect_if_small
from clicktide.sources.scratch import materialize


def compute_segment_migration(events: DataFrame, model: Model | Centres) -> DataFrame:
    """Rescore the events with ``model`` and count them per (stored segment, new segment) pair."""
    rescored = with_nearest(
        events.select(*FEATURES, decision().alias("old_cluster")), model
    )
    transitions = rescored.groupBy("old_cluster", decision().alias("new_cluster")).agg(
        F.count("*").alias("events")
    )
    return transitions.withColumn(
        "share",
        F.col("events") / F.sum("events").over(Window.partitionBy("old_cluster")),
    )


def find_outliers(events: DataFrame, model: Model | Centres, top_k: int) -> DataFrame:
    """Return the ``top_k`` users per segment whose events are farthest from the assigned centre."""
    user_scores = (
        _assign_clusters(events, model)
        .groupBy("cluster", "src")
        .agg(F.max("score").alias("score"), F.count("*").alias("events"))
    )
    ranked = top_k_per_group(user_scores, ["cluster"], [F.desc("score"), "src"], top_k)
    return ranked.select("cluster", "place", "src", "score", "events")


def estimate_distance_quantiles(
    events: DataFrame, model: Model | Centres, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each segment's median and tail distances, each within ``rank_error`` of its true rank."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    percentile_cols = (
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        _assign_clusters(events, model)
        .groupBy("cluster")
        .agg(F.count("*").alias("events"), *percentile_cols)
    )


def silhouette(events: DataFrame) -> DataFrame:
    """Return each stored segment's mean silhouette using squared distance, or null if there is only one segment.

    A point's mean squared distance to a segment is its squared distance to the segment's mean plus the
    segment's variance, so two scans give the exact value without computing pairwise distances.
    """
    assigned_events = events.filter(F.col("cluster").isNotNull()).select(
        "cluster", *FEATURES
    )
    moments = assigned_events.groupBy(F.col("cluster").alias("id")).agg(
        F.count("*").alias("events"),
        *(
            (exact_sum(F.col(name)).cast("double") / F.count("*")).alias(name)
            for name in FEATURES
        ),
        sum(F.var_pop(name) for name in FEATURES).alias("offset"),
    )
    moments = materialize(moments, "moments")
    segments = collect_if_small(moments, UNROLL_LIMIT)
    if segments is not None and len(segments) < 2:
        return moments.selectExpr(
            "id AS cluster", "events", "double(NULL) AS silhouette"
        )

    distances = (
        _segment_distances_by_join(assigned_events, moments)
        if segments is None
        else _segment_distances_inline(assigned_events, segments)
    )
    distances = distances.withColumn(
        "own", F.try_divide(F.col("own") * F.col("size"), F.col("size") - 1)
    )
    coefficient = F.try_divide(
        F.col("other") - F.col("own"), F.greatest("own", "other")
    )
    return distances.groupBy("cluster").agg(
        F.count("*").alias("events"),
        F.avg(F.coalesce(coefficient, F.lit(0.0))).alias("silhouette"),
    )


def compare_models(archived_events: DataFrame, loads: DataFrame) -> DataFrame:
    """Evaluate every valid, non-empty model load on every generation. All loads share one scan.

    If the total number of centres is small, the loads are inlined into the query. Otherwise they are joined.
    """
    valid_loads = loads.filter(
        is_valid_model(F.col("centres")) & (F.array_size("centres") > 0)
    ).select("load_id", "centres")
    events = archived_events.select("generation", *FEATURES)
    centres = collect_if_small(
        valid_loads.select("load_id", F.inline("centres")), INLINE_LIMIT
    )
    scored = (
        _score_loads_inline(events, centres)
        if centres
        else _score_loads_by_join(events, valid_loads)
    )
    cluster_stats = scored.groupBy("load_id", "generation", "cluster").agg(
        F.count("*").alias("members"),
        F.sum("score").alias("cost"),
        F.max("score").alias("worst_score"),
    )
    return cluster_stats.groupBy("load_id", "generation").agg(
        F.sum("members").alias("events"),
        (F.sum("cost") / F.sum("members")).alias("mean_score"),
        F.max("worst_score").alias("max_score"),
        F.count("*").alias("centres_used"),
    )


def compute_feature_spread(df: DataFrame) -> DataFrame:
    """Return each feature's range, mean, variance and share of the total unscaled variance."""
    total_variance = sum(F.var_pop(name) for name in FEATURES)
    feature_stats = (
        F.struct(
            F.lit(name).alias("feature"),
            F.min(name).cast("long").alias("min_value"),
            F.max(name).cast("long").alias("max_value"),
            F.avg(name).alias("mean"),
            F.var_pop(name).alias("variance"),
            F.try_divide(F.var_pop(name), total_variance).alias("variance_share"),
        )
        for name in FEATURES
    )
    return (
        df.agg(F.array(*feature_stats).alias("spreads"))
        .select(F.inline("spreads"))
        .filter(F.col("mean").isNotNull())
    )


def _assign_clusters(events: DataFrame, model: Model | Centres) -> DataFrame:
    return with_nearest(events.select(*FEATURES), model).filter(F.lit(bool(model)))


def _score_loads_inline(events: DataFrame, centres: list[Row]) -> DataFrame:
    """Return one row per event and ``load_id``, with its ``generation``, nearest ``cluster`` and ``score``."""
    score_structs = []
    for index, (load_id, load_centres) in enumerate(
        groupby(sorted(centres), key=lambda centre: centre.load_id)
    ):
        scored = with_nearest(
            events, build_model(centre[1:] for centre in load_centres)
        )
        events = scored.withColumnsRenamed(
            {"cluster": f"cluster_{index}", "score": f"score_{index}"}
        )
        score_structs.append(
            f"struct({load_id}L AS load_id, cluster_{index} AS cluster, score_{index} AS score)"
        )
    return events.selectExpr("generation", f"inline(array({', '.join(score_structs)}))")


def _score_loads_by_join(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Like :func:`_score_loads_inline`, but joins the loads instead of inlining them."""
    numbered_loads = materialize(number_rows(loads, ["load_id"]), "loads")
    [(load_count, max_centres)] = numbered_loads.agg(
        F.count("*"), F.max(F.array_size("centres"))
    ).collect()
    exploded = events.selectExpr(
        "*", f"explode(sequence(1L, {load_count}L)) AS place"
    ).filter(F.lit(load_count > 0))
    scored = join_nearest(
        exploded,
        numbered_loads.select("place", F.inline("centres")),
        max_centres or 0,
        on=["place"],
    )
    with_load_id = Lookup(numbered_loads.drop("centres")).attach(
        scored, {"place": "place"}, {"load_id": "load_id"}
    )
    return with_load_id.selectExpr(
        "generation", "load_id", "nearest.id AS cluster", "nearest.score AS score"
    )


def _segment_distances_inline(
    assigned_events: DataFrame, segments: list[Row]
) -> DataFrame:
    """Return each event's segment ``size`` and mean distances to its ``own`` and the nearest ``other`` segment."""
    position = F.array_position(
        F.lit([segment.id for segment in segments]), F.col("cluster")
    ).cast("int")
    size = F.element_at(F.lit([segment.events for segment in segments]), position)
    intra_dist = F.element_at("distances", position)
    inter_dist = F.when(intra_dist > F.col("score"), F.col("score")).otherwise(
        F.array_min(_array_remove_at("distances", position))
    )
    means = [[segment[name] for name in FEATURES] for segment in segments]
    distances = with_distances(
        assigned_events, means, [segment.offset for segment in segments]
    )
    return distances.select(
        "cluster",
        size.alias("size"),
        intra_dist.alias("own"),
        inter_dist.alias("other"),
    )


def _segment_distances_by_join(
    assigned_events: DataFrame, segments: DataFrame
) -> DataFrame:
    """Like :func:`_segment_distances_inline`, but joins the segments instead of inlining them."""
    lookup_cols = {"size": "events", "variance": "offset"} | {
        f"mean_{name}": name for name in FEATURES
    }
    with_segment_stats = Lookup(segments).attach(
        assigned_events, {"cluster": "id"}, lookup_cols
    )
    intra_dist = sum(
        (F.col(name) - F.col(f"mean_{name}")) ** 2 for name in FEATURES
    ) + F.col("variance")
    distances = join_nearest(
        with_segment_stats, segments, segments.count(), other_than="cluster"
    )
    return distances.select(
        "cluster",
        "size",
        intra_dist.alias("own"),
        F.col("nearest.score").alias("other"),
    )


def _array_remove_at(array_col: str, position: Column) -> Column:
    return F.concat(
        F.slice(array_col, 1, position - 1),
        F.slice(array_col, position + 1, F.array_size(array_col)),
    )
