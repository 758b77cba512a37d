"""Compare scores and silhouettes with brute-force results, and approximate aggregates with exact counts."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.operators import sketches
from clicktide.plans import audience, segments, streams
from clicktide.schemas import FEATURES
from clicktide.segmentation import quality
from clicktide.segmentation.model import INLINE_LIMIT, Centre
from clicktide.segmentation.scoring import UNROLL_LIMIT, with_nearest
from clicktide.sources.tables import read_table
from tests import brute_force as brute
from tests.support import connect_duckdb, make_event, make_df, rows

EXACT_AUDIENCE_SQL = {
    audience.approx_users_by_dest: audience.EXACT_USERS_BY_DEST_SQL,
    audience.approx_users_moving: audience.EXACT_USERS_MOVING_SQL,
    streams.stream_approx_users: streams.EXACT_USERS_BY_MINUTE_SQL,
}


@pytest.mark.parametrize(
    "size", [1, UNROLL_LIMIT, UNROLL_LIMIT + 1, INLINE_LIMIT + 1, 10_001]
)
def test_scoring_is_exact_for_any_model_size(spark, awkward_dir, size):
    centres = np.random.default_rng(size).integers(0, 4, (size, len(FEATURES)))
    model = tuple(Centre(3 * i, *centre) for i, centre in enumerate(centres.tolist()))
    scored = (
        with_nearest(read_table(spark, awkward_dir, "stored_events"), model)
        .drop("ts")
        .toPandas()
    )
    distances = brute.distances(scored[list(FEATURES)].to_numpy(), centres)
    assert (scored["cluster"] == 3 * distances.argmin(axis=1)).all()
    assert (scored["score"] == distances.min(axis=1)).all()


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_silhouette_matches_pairwise_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = np.array(
        rows(
            read_table(spark, data_dir, "stored_events").dropna(), "cluster", *FEATURES
        )
    )
    labels, assignments, sizes = np.unique(
        table[:, 0], return_inverse=True, return_counts=True
    )
    is_member = assignments[:, None] == np.arange(len(labels))
    distance_sums = brute.distances(table[:, 1:], table[:, 1:]) @ is_member
    intra_dist = distance_sums[is_member] / np.maximum(sizes[assignments] - 1, 1)
    inter_dist = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
    silhouettes = np.where(
        sizes[assignments] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )

    expected = [
        (label, sizes[i], pytest.approx(silhouettes[assignments == i].mean()))
        for i, label in enumerate(labels)
    ]
    assert rows(segments.segment_silhouette(spark, data_dir)) == expected


def test_silhouette_handles_singleton_clusters_and_identical_points(spark):
    identical_points = [make_event(cluster=cluster) for cluster in (1, 1, 2, 2)]
    silhouettes = quality.silhouette(
        make_df(spark, [*identical_points, make_event(cluster=3, src=9)])
    )
    assert rows(silhouettes) == [(1, 2, 0), (2, 2, 0), (3, 1, 0)]
    assert rows(quality.silhouette(make_df(spark, identical_points[:2]))) == [
        (1, 2, None)
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "no_traffic_dir"])
@pytest.mark.parametrize("query", EXACT_AUDIENCE_SQL)
def test_audience_estimates_are_within_tolerance(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = rows(
        connect_duckdb(data_dir).sql(EXACT_AUDIENCE_SQL[query]).to_arrow_table()
    )
    assert rows(query(spark, data_dir)) == [
        (*keys, pytest.approx(users, rel=0.05, abs=2)) for *keys, users in exact_counts
    ]


def test_estimates_large_audience_from_compact_overlapping_sketches(spark):
    visits = spark.range(900_000).selectExpr(
        "id % 7 AS generation", "1L AS dest", "int(id % 400000) AS src"
    )
    sketches_df = sketches.AUDIENCE_BY_GENERATION.build(visits)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    assert rows(sketches.estimate_users_by_dest(sketches_df)) == [
        (1, 900_000, 7, pytest.approx(400_000, rel=0.05))
    ]


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    counts_by_src = {-1: 200_000, -2: 3_000, -3: 2_399}
    upper_bounds = np.cumsum(list(counts_by_src.values()))
    when_clauses = " ".join(
        f"WHEN slot < {bound} THEN {src}"
        for src, bound in zip(counts_by_src, upper_bounds, strict=True)
    )
    slots = spark.range(600_000, numPartitions=11).selectExpr(
        "id * 7919 % 600000 AS slot"
    )
    heavy_hitters = sketches.find_heavy_hitters(
        slots.selectExpr(f"int(CASE {when_clauses} ELSE slot END) AS src"), 0.005, 0.001
    )
    assert rows(heavy_hitters) == [
        (-2, "255.255.255.254", pytest.approx(counts_by_src[-2], abs=600), 600_000),
        (-1, "255.255.255.255", pytest.approx(counts_by_src[-1], abs=600), 600_000),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "no_traffic_dir"])
def test_approx_top_users_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = dict(
        connect_duckdb(data_dir).sql(audience.EXACT_USER_COUNTS_SQL).fetchall()
    )
    total = sum(exact_counts.values())
    approx_counts = dict(
        rows(audience.approx_top_users(spark, data_dir), "src", "counts")
    )
    assert approx_counts.keys() >= {
        src for src, count in exact_counts.items() if count >= 0.005 * total
    }
    assert all(
        exact_counts[src] >= 0.004 * total
        and abs(count - exact_counts[src]) <= 0.001 * total
        for src, count in approx_counts.items()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_distance_quantiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model = np.array(rows(read_table(spark, data_dir, "clusters")))
    distances = brute.distances(
        brute.features(read_table(spark, data_dir, "exported_events")), model[:, 1:]
    )
    assignments = model[distances.argmin(axis=1), 0]
    scores = distances.min(axis=1)

    report = rows(segments.approx_distance_quantiles(spark, data_dir))
    assert [row[:2] for row in report] == list(
        zip(*np.unique(assignments, return_counts=True), strict=True)
    )
    for cluster, count, *estimates in report:
        sorted_scores = np.sort(scores[assignments == cluster])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = np.clip(
                [
                    math.floor((quantile - 0.005) * count),
                    math.ceil((quantile + 0.005) * count),
                ],
                1,
                count,
            )
            low, high = sorted_scores[ranks - 1]
            assert low <= estimate <= high
