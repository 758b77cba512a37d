"""Test the event, summary, dictionary and model stores across reruns, interruptions and restarts."""

import math
from functools import partial

import pytest

from clicktide import schemas
from clicktide.jobs.maintenance import maintain
from clicktide.operators.rollups import PAIRS
from clicktide.segmentation.model import Centre, to_model_rows
from clicktide.segmentation.scoring import with_nearest
from clicktide.session import settings_in_force
from clicktide.sources.summary_store import SummaryStore
from clicktide.sources.text import read_lines, read_lists
from tests.support import at, make_event, make_df, rows, make_small_dictionaries

MODEL = (Centre(4, 0, 0, 0, 0), Centre(9, 100, 0, 0, 0))


def ingest(spark, store, token, clicks):
    scorer = partial(with_nearest, model=MODEL)
    store.ingest(
        token,
        make_df(spark, clicks, schemas.RAW_CLICKS),
        make_small_dictionaries(spark),
        scorer,
    )


def make_fitted_centres(spark, *src_values):
    centres = [
        dict(slot=-slot, src=src, dest=2.5, referral=-2.5, agent=0.0)
        for slot, src in enumerate(src_values)
    ]
    return to_model_rows(make_df(spark, centres, schemas.TABLES["fitted_centres"]))


def test_summary_merge_is_idempotent(spark, tmp_path):
    SummaryStore(spark, tmp_path, [PAIRS]).merge(
        "start", make_df(spark, [make_event(ts=at(5)), make_event(dest=1)])
    )
    late_df = make_df(spark, [make_event(ts=at(-9))])
    for _ in range(2):
        store = SummaryStore(spark, tmp_path, [PAIRS])
        store.merge("late", late_df)
    assert rows(store.read_with_change(PAIRS, "late", "counts")) == [
        (1, 0, 2, at(5), 1),
        (1, 1, 1, at(0), 0),
    ]


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    lines = [f"{i * 7919 % 1000}" * (i % 3) for i in range(2000)]
    (tmp_path / "list.txt").write_text("\n".join(lines) + "\n")
    with settings_in_force(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert rows(read_lines(spark, f"{tmp_path}/list.txt")) == list(
            enumerate(lines, start=1)
        )
