"""Brute-force reference k-means steps, on arrays with one row per event and one column per feature."""

import numpy as np
from pyspark.sql import DataFrame

from clicktide.schemas import FEATURES


def features(events: DataFrame) -> np.ndarray:
    table = events.select(*FEATURES).toArrow()
    return np.column_stack([column.to_numpy() for column in table.columns])


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    diffs = points[:, None, :].astype(float) - centres[None, :, :].astype(float)
    return sum(diffs[:, :, axis] ** 2 for axis in range(len(FEATURES)))


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return distances(points, centres).argmin(axis=1)


def members(points: np.ndarray, centres: np.ndarray) -> list[int]:
    return np.bincount(nearest(points, centres), minlength=len(centres)).tolist()


def cost(points: np.ndarray, centres: np.ndarray) -> float:
    return distances(points, centres).min(axis=1).sum()


def rounded_mean(points: np.ndarray) -> list[int]:
    return [
        (2 * sum(column) + len(points)) // (2 * len(points))
        for column in points.T.tolist()
    ]


def recompute_centres(
    points: np.ndarray, centres: np.ndarray, labels: np.ndarray | None = None
) -> np.ndarray:
    labels = nearest(points, centres) if labels is None else labels
    return np.array(
        [
            rounded_mean(points[labels == i]) if i in labels else centres[i]
            for i in range(len(centres))
        ]
    )


def band_centres(points: np.ndarray, k: int) -> np.ndarray:
    src = points[:, 0]
    bands = (src - src.min()) * k // (src.max() - src.min() + 1)
    return np.array([rounded_mean(points[bands == band]) for band in np.unique(bands)])


def assert_good_fit(points: np.ndarray, centres: np.ndarray, k: int = 20) -> None:
    """Assert 1 to k centres within the data's bounds, no worse than the address-band baseline and nearly converged."""
    assert 1 <= len(centres) <= k
    assert (points.min(axis=0) <= centres).all() and (
        centres <= points.max(axis=0)
    ).all()
    assert cost(points, centres) <= cost(points, band_centres(points, k))
    assert cost(points, recompute_centres(points, centres)) >= 0.99 * cost(
        points, centres
    )
