"""Test k-means training and refinement against a brute-force reference implementation."""

import numpy as np
import pytest
from clicktide.plans import training
from clicktide.schemas import FEATURE_ROWS, FEATURES
from clicktide.session import create_local_df
from clicktide.sources.tables import read_table
from tests import brute_force as brute
from tests.support import rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_points_df(spark, points):
    return create_local_df(spark, np.asarray(points).tolist(), FEATURE_ROWS)


def assert_reported_fit(points, report, k=20):
    report = report.sort_values("id")
    centres = report[list(FEATURES)].to_numpy()
    brute.assert_good_fit(points, centres, k)
    assert report["id"].tolist() == list(range(len(report)))
    assert report["members"].tolist() == brute.members(points, centres)
    assert set(report["trained_rows"]) == {len(points)}


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (training.train_from_files, "exported_events"),
        (training.retrain_from_table, "stored_events"),
    ],
)
def test_fits_model_on_full_table(spark, data_dir, query, table):
    assert_reported_fit(
        brute.features(read_table(spark, data_dir, table)),
        query(spark, data_dir).toPandas(),
    )


def test_fits_model_per_generation(spark, data_dir):
    archived_pdf = (
        read_table(spark, data_dir, "exported_events")
        .select("generation", *FEATURES)
        .toPandas()
    )
    report = training.retrain_per_generation(spark, data_dir).toPandas()
    for generation, generation_pdf in archived_pdf.groupby("generation"):
        assert_reported_fit(
            generation_pdf[list(FEATURES)].to_numpy(),
            report[report["generation"] == generation],
        )


def test_fits_model_per_cluster_count(spark, data_dir):
    points = brute.features(read_table(spark, data_dir, "exported_events"))
    report = training.choose_segment_count(spark, data_dir).toPandas()
    for k in (10, 20, 40):
        k_report = report[report["k"] == k]
        assert_reported_fit(points, k_report, k)
        assert k_report["cost"].sum() == pytest.approx(
            brute.cost(points, k_report[list(FEATURES)].to_numpy())
        )


def test_history_is_labelled_with_nearest_new_centre(spark, awkward_dir):
    labelled_df = training.train_and_label_history(spark, awkward_dir)
    passthrough_cols = ["generation", "ts", "key", *FEATURES]
    assert rows(labelled_df, *passthrough_cols) == rows(
        read_table(spark, awkward_dir, "exported_events"), *passthrough_cols
    )

    labelled_rows = np.array(
        rows(
            labelled_df, "segment", *FEATURES, *(f"centre_{name}" for name in FEATURES)
        )
    )
    segments = labelled_rows[:, 0]
    points = labelled_rows[:, 1:5]
    centres = np.unique(labelled_rows[:, [0, 5, 6, 7, 8]], axis=0)[:, 1:]
    brute.assert_good_fit(points, centres)
    assert (segments == brute.nearest(points, centres)).all()


def test_fits_model_on_standardized_features(spark, data_dir):
    raw_points = brute.features(read_table(spark, data_dir, "exported_events"))
    report = (
        training.train_scaled_segments(spark, data_dir).toPandas().sort_values("id")
    )
    points, centres = (
        (values - raw_points.mean(axis=0)) / raw_points.std(axis=0)
        for values in (raw_points, report[list(FEATURES)].values)
    )
    assignments = brute.nearest(points, centres)
    means = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(centres))]
    )

    assert report["members"].tolist() == brute.members(points, centres)
    assert report["cost"].sum() == pytest.approx(brute.cost(points, centres))
    assert (
        0.99 * report["cost"].sum()
        <= brute.cost(points, means)
        <= 0.5 * np.square(points).sum()
    )


def test_refinement_matches_twenty_lloyd_iterations(spark, data_dir):
    points = brute.features(read_table(spark, data_dir, "exported_events"))
    initial_model = np.array(rows(read_table(spark, data_dir, "clusters")))
    centres = initial_model[:, 1:]
    for _ in range(20):
        centres = brute.recompute_centres(points, centres)
    expected = np.column_stack(
        [initial_model[:, 0], centres, brute.members(points, centres)]
    )
    assert rows(training.refine_centres(spark, data_dir)) == list(
        map(tuple, expected.tolist())
    )


def test_convergence_trace_reports_every_iteration(spark, data_dir):
    points = brute.features(read_table(spark, data_dir, "stored_events"))
    centres = np.array(rows(read_table(spark, data_dir, "clusters")))[:, 1:]
    expected = []
    prev_assignments = np.full(len(points), -1)
    while len(expected) < 20 and (not expected or expected[-1][-1]):
        assignments = brute.nearest(points, centres)
        new_centres = brute.recompute_centres(points, centres)
        cost = pytest.approx(brute.cost(points, centres), rel=1e-12)
        expected.append(
            (
                len(expected) + 1,
                cost,
                (assignments != prev_assignments).sum(),
                (new_centres != centres).any(axis=1).sum(),
            )
        )
        centres = new_centres
        prev_assignments = assignments
    assert rows(training.convergence_trace(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        training.train_from_files,
        training.retrain_per_generation,
        training.train_scaled_segments,
        training.train_and_label_history,
        training.evaluate_on_newest,
        training.convergence_trace,
    ],
)
def test_empty_input_produces_no_model(spark, no_traffic_dir, query):
    assert rows(query(spark, no_traffic_dir)) == []


@pytest.mark.parametrize(
    "query", [training.retrain_from_table, training.refine_centres]
)
def test_empty_input_preserves_current_model(spark, no_traffic_dir, query):
    expected = [
        (*centre, 0) for centre in rows(read_table(spark, no_traffic_dir, "clusters"))
    ]
    assert rows(query(spark, no_traffic_dir), "id", *FEATURES, "members") == expected


@pytest.mark.parametrize("query", [training.refine_centres, training.convergence_trace])
def test_refining_empty_model_returns_no_rows(spark, no_model_dir, query):
    assert rows(query(spark, no_model_dir)) == []
