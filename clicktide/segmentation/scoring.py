"""Nearest-centre assignment for events.

Distance is the squared Euclidean distance over the four features, summed as doubles in feature order. A single
small model is inlined into the query and needs no join or shuffle. Large models and multiple model versions are
joined as DataFrames. Expressions are built as SQL strings, because hundreds of Column calls would take longer than
the query itself.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.arithmetic import floor_div
from clicktide.functions.times import DAY
from clicktide.operators.lookup import Lookup
from clicktide.operators.ordering import with_running_aggregates
from clicktide.schemas import FEATURES, NO_SEGMENT
from clicktide.segmentation.model import Centres, Model
from clicktide.sources.scratch import materialize

# Above this many centres, unrolling the distance expressions generates a method too large for the JVM to compile.
UNROLL_LIMIT = 64

# Approximate number of centres per block in a join.
BLOCK_CENTRES = 4096

_DOUBLE_FEATURE_COLUMNS = [f"_{name}" for name in FEATURES]


def decision(cluster_col: str = "cluster") -> Column:
    """Return the segment to report for an event, or -1 if it has none."""
    return F.coalesce(cluster_col, F.lit(NO_SEGMENT))


def with_distances(
    rows: DataFrame,
    points: Sequence[Sequence[float]],
    offsets: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``distances``, the distance to each point plus its offset, and their minimum as ``score``.

    Expects between 1 and ``UNROLL_LIMIT`` points.
    """
    if offsets is not None:
        points = [
            (*point, offset) for point, offset in zip(points, offsets, strict=True)
        ]
    distances_sql = ", ".join(map(_squared_distance_sql, _point_literals(points)))
    input_cols = [name for name in rows.columns if name != "score"]
    result_cols = F.expr(f"array({distances_sql}) AS distances"), F.expr(
        f"least({distances_sql}, double('inf')) AS score"
    )
    # Passing the results through a generator stops the optimiser from inlining these long expressions into a
    # downstream filter or condition, where they would end up in a single method too large to JIT-compile.
    return (
        _with_double_features(rows)
        .select(*input_cols, *result_cols)
        .select(*input_cols, F.expr("inline(array(struct(distances, score)))"))
    )


def with_nearest(rows: DataFrame, model: Model | Centres) -> DataFrame:
    """Set ``cluster`` to the nearest centre's id and ``score`` to its distance. Both are null for an empty model."""
    centres = Centres.of(rows.sparkSession, model)
    if centres.inlined is None:
        return _flatten_nearest(join_nearest(rows, centres.table, centres.size))
    if not centres.inlined:
        return rows.withColumns(
            {"cluster": F.lit(None).cast("long"), "score": F.lit(None).cast("double")}
        )
    for block_index, block in enumerate(batched(centres.inlined, UNROLL_LIMIT)):
        ids_sql = _array_sql(f"{centre.id}L" for centre in block)
        nearest_exprs = {
            "cluster": f"get({ids_sql}, int(array_position(distances, score)) - 1)"
        }
        if block_index:
            rows = rows.withColumnRenamed("score", "_so_far")
            nearest_exprs = {
                "cluster": f"if(score < _so_far, {nearest_exprs['cluster']}, cluster)",
                "score": "least(score, _so_far)",
            }
        scored_df = with_distances(rows, [centre.point for centre in block])
        rows = scored_df.withColumns(
            {name: F.expr(expr) for name, expr in nearest_exprs.items()}
        ).drop("distances", "_so_far")
    return rows


def with_nearest_as_of_arrival(
    clicks: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """Set ``cluster`` and ``load_id`` using the model version active at each click's ``received_at``.

    This is an as-of join on one-second buckets. Each bucket holds the version active at its start and any versions
    loaded during it. Clicks received before the first model load get nulls.
    """
    version = F.struct("loaded_at", "load_id").alias("_version")
    arrival_second = F.unix_seconds("received_at").alias("_second")
    seconds_df = model_versions.select(
        F.unix_seconds("loaded_at").alias("_second"), version
    )
    seconds_df = seconds_df.unionByName(
        clicks.select(arrival_second).dropna(), allowMissingColumns=True
    )
    buckets_df = seconds_df.groupBy("_second").agg(
        F.collect_list("_version").alias("_during")
    )
    agg_inputs = {"_before": F.array_max("_during")}
    day = floor_div(F.col("_second"), DAY)
    version_lookup = Lookup(
        materialize(
            with_running_aggregates(
                buckets_df, F.max, agg_inputs, ["_second"], day, include_own=False
            ),
            "timeline",
        )
    )

    versioned_df = version_lookup.attach(
        clicks.select("*", arrival_second),
        _identity_mapping("_second"),
        _identity_mapping("_before", "_during"),
    )
    active_version = F.expr(
        "nvl(array_max(filter(_during, load -> load.loaded_at <= received_at)), _before)"
    )
    versioned_df = versioned_df.select(
        *clicks.columns, active_version.alias("_version")
    )
    [(max_centres,)] = model_versions.agg(F.max(F.array_size("centres"))).collect()
    scored_df = join_nearest(
        versioned_df,
        model_versions.select(version, F.inline("centres")),
        max_centres or 0,
        on=["_version"],
    )
    return (
        _flatten_nearest(scored_df)
        .withColumn("load_id", F.col("_version.load_id"))
        .drop("_version", "score")
    )


def explode_centre_distances(rows: DataFrame, model: Model | Centres) -> DataFrame:
    """Return one row per input row and centre, with the ``centre_id`` and the distance as ``score``."""
    centres = Centres.of(rows.sparkSession, model)
    exploded_df = _join_centre_blocks(rows, centres.table, centres.size).withColumn(
        "centre", F.explode("_centres")
    )
    return exploded_df.selectExpr(
        *rows.columns,
        "centre.id AS centre_id",
        f"{_distance_to_centre_sql('centre')} AS score",
    )


def join_nearest(
    rows: DataFrame,
    centres: DataFrame,
    max_centres: int,
    on: Sequence[str] = (),
    other_than: str | None = None,
) -> DataFrame:
    """Add a ``nearest`` struct with the ``score`` and ``id`` of the nearest centre matching the join keys ``on``.

    ``max_centres`` is the maximum number of candidate centres per row. If the centres have an ``offset`` column, it
    is added to each distance. ``other_than`` names a column holding the id of a centre to exclude.
    """
    candidates_sql = (
        f"filter(_centres, centre -> centre.id != {other_than})"
        if other_than
        else "_centres"
    )
    scores_sql = f"transform({candidates_sql}, centre -> named_struct('score', {_distance_to_centre_sql('centre')}, 'id', centre.id))"
    nearest = F.expr(f"array_min({scores_sql})")
    if max_centres <= BLOCK_CENTRES:
        return _join_centre_blocks(rows, centres, max_centres, on).select(
            *rows.columns, nearest.alias("nearest")
        )

    # Score each distinct point against every block. Materialise the result so the join back can split skewed keys.
    point = F.struct(*on, *FEATURES, *filter(None, [other_than])).alias("_point")
    candidates_df = _join_centre_blocks(
        rows.select(point).distinct().select("_point", "_point.*"),
        centres,
        max_centres,
        on,
    )
    nearest_df = materialize(
        candidates_df.groupBy("_point").agg(F.min(nearest).alias("nearest")), "nearest"
    )
    return rows.select("*", point).join(nearest_df, "_point", "left").drop("_point")


def _join_centre_blocks(
    rows: DataFrame, centres: DataFrame, max_centres: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every block of ``_centres``. The blocks are broadcast if their measured size is small."""
    num_blocks = max(math.ceil(max_centres / BLOCK_CENTRES), 1)
    offset = F.col("offset") if "offset" in centres.columns else F.lit(0.0)
    centre = F.struct(
        "id",
        *(F.col(name).cast("double").alias(name) for name in FEATURES),
        offset.alias("offset"),
    )
    block_id = F.pmod(F.hash("id"), F.lit(num_blocks)).alias("_block")
    block_lookup = Lookup(
        centres.groupBy(*on, block_id).agg(F.collect_list(centre).alias("_centres"))
    )
    replicated_df = _with_double_features(rows).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return block_lookup.attach(
        replicated_df, _identity_mapping(*on, "_block"), _identity_mapping("_centres")
    )


def _flatten_nearest(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"cluster": F.col("nearest.id"), "score": F.col("nearest.score")}
    ).drop("nearest")


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _distance_to_centre_sql(centre: str) -> str:
    return _squared_distance_sql([f"{centre}.{name}" for name in (*FEATURES, "offset")])


def _with_double_features(rows: DataFrame) -> DataFrame:
    """Add the features as doubles. They are never null; the coalesce just lets codegen skip per-term null checks."""
    return rows.selectExpr(
        "*", *(f"coalesce(double({name}), 0D) AS _{name}" for name in FEATURES)
    )


def _squared_distance_sql(point: Sequence[str]) -> str:
    """Build SQL for the squared distance to the first four values of ``point``, plus any remaining terms."""
    squared_diffs = [
        f"({feature} - {value}) * ({feature} - {value})"
        for feature, value in zip(_DOUBLE_FEATURE_COLUMNS, point)
    ]
    return " + ".join([*squared_diffs, *point[len(squared_diffs) :]])


def _point_literals(points: Iterable[Sequence[float]]) -> list[list[str]]:
    return [[_double_literal(value) for value in point] for point in points]


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
