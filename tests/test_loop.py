"""End-to-end tests of the segmentation loop, run uninterrupted and with a crash injected at each step."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.plans import sql_parts as sql
from clicktide.plans import streams
from clicktide.plans.inputs import load_current_model, read_dictionaries
from clicktide.schemas import EVENT_KEY, FEATURES
from clicktide.sources.feeds import FeedReplay, equal_width_batch_id
from clicktide.sources.tables import read_table
from clicktide.streaming.loop import LoopSettings, SegmentationLoop
from tests import brute_force as brute
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_tables_equal,
    rows,
    stop_at_commit,
)

ALL_EVENTS_SQL = f"""
WITH {sql.INGEST_VALIDATION_CTES} SELECT ts, key, src, dest FROM stored_events UNION ALL SELECT ts, key, src, dest FROM accepted"""

# For each batch, the steps at which the job crashes during commit and is restarted.
CRASH_POINTS = [("events", "archive"), ("dashboard",), ("published", "cycles")]

# The 29-minute feed spans four cycles, with cycle boundaries falling mid-batch.
SETTINGS = LoopSettings(retrain_every=2, cycle_seconds=436)


@pytest.fixture(scope="module")
def loop(spark, awkward_dir, tmp_path_factory) -> SegmentationLoop:
    work_dir = tmp_path_factory.mktemp("loop")
    dictionaries = read_dictionaries(spark, awkward_dir)
    clicks, stored_events, archived_events = (
        read_table(spark, awkward_dir, name)
        for name in ("raw_clicks", "stored_events", "exported_events")
    )

    def start_job() -> SegmentationLoop:
        job = SegmentationLoop(
            spark, work_dir / "job", lambda: dictionaries, SETTINGS, archived_events
        )
        job.start_with(stored_events, load_current_model(spark, awkward_dir), NOON)
        return job

    with stop_at_commit("cycles"):
        start_job()
    feed = FeedReplay(
        clicks,
        equal_width_batch_id(clicks, F.col("seq"), len(CRASH_POINTS)),
        work_dir / "feed",
    )
    for batch_id, steps in zip(feed.waiting(), CRASH_POINTS, strict=True):
        feed.deliver(batch_id)
        for step in steps:
            with stop_at_commit(step):
                start_job().run(feed.stream)
        start_job().run(feed.stream)
    return start_job()


def test_results_are_independent_of_crashes_and_batch_size(spark, awkward_dir, loop):
    assert_tables_equal(loop.cycles(), streams.segmentation_loop(spark, awkward_dir))


def test_each_event_is_archived_exactly_once(awkward_dir, loop):
    archived_keys = loop.archive.read().select(*EVENT_KEY)
    expected_sql = f"""
        WITH {sql.INGEST_VALIDATION_CTES}
        SELECT ts, key, src FROM stored_events ANTI JOIN exported_events USING (ts, key, src)
        UNION ALL SELECT ts, key, src FROM accepted"""
    assert_matches_sql(archived_keys, awkward_dir, expected_sql)


def test_operational_table_retains_only_recent_events(awkward_dir, loop):
    expected_sql = (
        f"FROM ({ALL_EVENTS_SQL}) WHERE ts >= TIMESTAMPTZ '2025-03-04 12:26:00+00'"
    )
    assert_matches_sql(
        loop.events.events().select(*EVENT_KEY, "dest"), awkward_dir, expected_sql
    )


def test_dashboard_shows_last_minute(awkward_dir, loop):
    expected_sql = sql.panels(
        f"(SELECT *, NULL AS cluster FROM ({ALL_EVENTS_SQL}))", "2025-03-04 12:28:00"
    )
    assert_matches_sql(
        loop.dashboard.panels().filter("panel <> 'clusters'"), awkward_dir, expected_sql
    )


def test_retrained_model_takes_effect_two_cycles_later(spark, awkward_dir, loop):
    assert rows(loop.cycles(), "cycle_no", "scored_with_load") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    centres = np.array([centre.point for centre in loop.models.live().inlined])
    [(latest_generation,)] = rows(loop.cycles().agg(F.max("generation")))
    history = read_table(spark, awkward_dir, "exported_events").union(
        loop.archive.read()
    )
    brute.assert_good_fit(
        brute.features(history.filter(F.col("generation") < latest_generation - 1)),
        centres,
    )

    scored = np.array(rows(loop.archive.read(latest_generation), "cluster", *FEATURES))
    assert (scored[:, 0] == brute.nearest(scored[:, 1:], centres)).all()
