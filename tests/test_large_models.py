"""Check that models and model histories too large to hold in memory give the same results as small ones."""

import numpy as np
import pytest

from clicktide import schemas
from clicktide.plans import segments, streams, training
from clicktide.segmentation import quality
from tests import brute_force as brute
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    at,
    make_event,
    make_df,
    rows,
)


@pytest.mark.parametrize(
    "query",
    [
        segments.centre_distances,
        training.refine_centres,
        training.convergence_trace,
        streams.stream_update_centres,
    ],
)
def test_table_backed_model_matches_inlined_model(
    spark, awkward_dir, monkeypatch, query
):
    expected = query(spark, awkward_dir).toArrow()
    monkeypatch.setattr("clicktide.segmentation.model.INLINE_LIMIT", 1)
    assert_tables_equal(query(spark, awkward_dir), expected)


def test_table_backed_model_comparison_matches_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("clicktide.segmentation.quality.INLINE_LIMIT", 1)
    assert_matches_sql(
        segments.compare_models(spark, awkward_dir),
        awkward_dir,
        segments.COMPARE_MODELS_SQL,
    )


def test_silhouette_when_cluster_count_exceeds_block_size(spark, monkeypatch):
    monkeypatch.setattr("clicktide.segmentation.scoring.BLOCK_CENTRES", 50)
    points = np.random.default_rng(0).integers(0, 50, (600, 4))
    events = [
        make_event(cluster=i // 2, **dict(zip(schemas.FEATURES, point)))
        for i, point in enumerate(points.tolist())
    ]
    distance_sums = brute.distances(points, points).reshape(600, 300, 2).sum(axis=2)
    is_member = np.arange(600)[:, None] // 2 == np.arange(300)
    intra_dist = distance_sums[is_member]
    inter_dist = np.where(is_member, np.inf, distance_sums / 2).min(axis=1)
    expected = (
        ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist))
        .reshape(300, 2)
        .mean(axis=1)
    )
    assert [
        value for *_, value in rows(quality.silhouette(make_df(spark, events)))
    ] == pytest.approx(expected)
