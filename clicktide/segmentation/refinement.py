"""Warm-start k-means refinement of an existing model, keeping its segment ids stable.

Small models iterate over cached blocks of points. Models too large to collect remain DataFrames throughout.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import exact_sum, floor_div
from clicktide.schemas import CENTRES, FEATURE_ROWS, FEATURES
from clicktide.segmentation.kernel import Nearest, Request
from clicktide.segmentation.kmeans import MAX_ITERATIONS
from clicktide.segmentation.model import Centre, Centres, Model
from clicktide.segmentation.points import WHOLE, Points, Share
from clicktide.segmentation.scoring import with_nearest
from clicktide.session import create_local_df
from clicktide.sources.scratch import materialize

SUM_COLUMNS = [f"sum_{name}" for name in FEATURES]

_TRACE_SCHEMA = "round_no int, cost double, reassigned long, centres_moved long"


class Iteration(NamedTuple):
    """One k-means iteration: the input model, per-cluster statistics and the updated model."""

    before: Model
    shares: list[Share]
    after: Model

    @property
    def rows(self) -> int:
        return sum(stats.members for stats in self.shares)

    @property
    def cost(self) -> float:
        return sum(stats.cost for stats in self.shares)

    @property
    def reassigned(self) -> int:
        return sum(stats.changed for stats in self.shares)

    @property
    def centres_moved(self) -> int:
        return sum(old != new for old, new in zip(self.before, self.after, strict=True))


def compute_cluster_stats(
    points: Points, model: Model, previous: Model | None = None
) -> list[Share]:
    """Compute per-cluster statistics. If ``previous`` is given, also count the points that changed cluster."""
    if not model:
        return []
    [stats_by_label] = points.tally(
        [Request(WHOLE, build_labeller(model), previous and build_labeller(previous))]
    )
    return [stats_by_label.get(label, Share()) for label in range(len(model))]


def build_labeller(model: Model) -> Nearest:
    """Build a labeller that maps each point to the index of its nearest centre in the model."""
    return Nearest([centre.point for centre in model])


def recompute_centres(model: Model, cluster_stats: Sequence[Share]) -> Model:
    """Move each centre to the rounded mean of its cluster. Centres of empty clusters are unchanged."""
    return tuple(
        Centre(centre.id, *stats.rounded_mean) if stats.members else centre
        for centre, stats in zip(model, cluster_stats, strict=True)
    )


def aggregate_by_centre(df: DataFrame, model: Model | Centres) -> DataFrame:
    """Compute ``members``, ``cost`` and exact coordinate sums for each non-empty cluster ``id`` in one pass."""
    grouped = with_nearest(df.select(*FEATURES), model).groupBy(
        F.col("cluster").alias("id")
    )
    return grouped.agg(*_total_columns()).filter(F.lit(bool(model)))


def apply_centre_totals(centres: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``totals`` to any existing totals, and move the centre of each non-empty cluster to its rounded mean."""
    return (
        centres.unionByName(totals, allowMissingColumns=True)
        .groupBy("id")
        .agg(*_updated_centre_columns())
    )


def refine(
    df: DataFrame, initial_model: Centres, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Run k-means from ``initial_model`` and return the final centres with their ``members`` counts."""
    if initial_model.inlined is None:
        *_, (final_model, updated_centres, _) = _iterate_kmeans_df(
            df, initial_model, max_iterations + 1
        )
        return final_model.table.join(updated_centres.select("id", "members"), "id")
    with Points(df).cached() as points:
        *_, last_step = _iterate_kmeans(
            points, initial_model.inlined, max_iterations + 1, track_changes=False
        )
    centres = (
        (*centre, stats.members)
        for centre, stats in zip(last_step.before, last_step.shares, strict=True)
    )
    return create_local_df(df.sparkSession, centres, f"{CENTRES.toDDL()}, members long")


def trace_refinement(
    df: DataFrame, initial_model: Centres, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Like :func:`refine`, but returns each iteration's cost and counts of reassigned rows and moved centres."""
    if initial_model.inlined is None:
        history = list(_trace_kmeans_df(df, initial_model, max_iterations))
    else:
        with Points(df).cached() as points:
            steps = _iterate_kmeans(
                points, initial_model.inlined, max_iterations, track_changes=True
            )
            history = [
                (step.cost, step.reassigned, step.centres_moved)
                for step in steps
                if step.rows
            ]
    return create_local_df(
        df.sparkSession,
        ((round_no, *step) for round_no, step in enumerate(history, start=1)),
        _TRACE_SCHEMA,
    )


# Building these aggregate expressions takes hundreds of JVM calls, so cache them across iterations.
@cache
def _total_columns() -> tuple[Column, ...]:
    sums = (
        exact_sum(F.col(name)).alias(sum_col)
        for name, sum_col in zip(FEATURES, SUM_COLUMNS, strict=True)
    )
    return F.count("*").alias("members"), F.sum("score").alias("cost"), *sums


@cache
def _updated_centre_columns() -> tuple[Column, ...]:
    members = F.nvl(F.sum("members"), F.lit(0))
    coordinates = (
        F.when(members > 0, floor_div(F.sum(sum_col) * 2 + members, members * 2))
        .otherwise(F.max(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field, sum_col in zip(FEATURE_ROWS, SUM_COLUMNS, strict=True)
    )
    sums = (
        F.sum(sum_col).cast("decimal(38, 0)").alias(sum_col) for sum_col in SUM_COLUMNS
    )
    return *coordinates, members.alias("members"), *sums


def _iterate_kmeans_df(
    df: DataFrame, model: Centres, max_iterations: int
) -> Iterator[tuple[Centres, DataFrame, int]]:
    """Like :func:`_iterate_kmeans`, but yields the input model, updated centres DataFrame and moved centre count."""
    for _ in range(max_iterations):
        updated_centres = materialize(
            apply_centre_totals(model.table, aggregate_by_centre(df, model)), "centres"
        )
        moved_count = model.table.exceptAll(
            updated_centres.select(*CENTRES.names)
        ).count()
        yield model, updated_centres, moved_count
        if not moved_count:
            return
        model = Centres(updated_centres)


def _trace_kmeans_df(
    df: DataFrame, initial_model: Centres, max_iterations: int
) -> Iterator[tuple[float, int, int]]:
    labelled = df.select(*FEATURES, F.lit(None).cast("long").alias("earlier"))
    for model, _, moved_count in _iterate_kmeans_df(df, initial_model, max_iterations):
        reassigned_expr = F.count_if(~F.col("cluster").eqNullSafe(F.col("earlier")))
        [(cost, reassigned_count)] = (
            with_nearest(labelled, model).agg(F.sum("score"), reassigned_expr).collect()
        )
        if cost is not None:
            yield cost, reassigned_count, moved_count
        labelled = with_nearest(df, model).select(
            *FEATURES, F.col("cluster").alias("earlier")
        )


def _iterate_kmeans(
    points: Points, model: Model, max_iterations: int, track_changes: bool
) -> Iterator[Iteration]:
    """Yield up to ``max_iterations`` k-means iterations, stopping after the first one that moves no centre."""
    previous = None
    for _ in range(max_iterations):
        cluster_stats = compute_cluster_stats(
            points, model, previous=previous if track_changes else None
        )
        if previous is None:
            cluster_stats = [
                stats._replace(changed=stats.members) for stats in cluster_stats
            ]
        step = Iteration(model, cluster_stats, recompute_centres(model, cluster_stats))
        yield step
        if not step.centres_moved:
            return
        previous, model = model, step.after
