"""Test that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import time
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clicktide import schemas
from clicktide.operators import rollups, sketches
from clicktide.operators.panels import Refresh
from clicktide.plans import sql_parts as sql
from clicktide.plans import streams
from clicktide.plans.inputs import load_current_scorer, read_dictionaries
from clicktide.sources.archive import Archive
from clicktide.sources.feeds import FeedReplay, stream_files
from clicktide.sources.tables import read_table, table_path
from clicktide.streaming.click_actions import ClickActionsJob
from clicktide.streaming.hot_table import ArchivingHotTableJob, CappedRollupsJob
from clicktide.streaming.job import StreamJob
from clicktide.streaming.late_cutoff import OnTimeCountsJob
from clicktide.streaming.leaderboards import LeaderboardsJob
from clicktide.streaming.live_views import LiveViewsJob
from clicktide.streaming.summaries import Summaries
from clicktide.streaming.watermarked import WatermarkedCountsJob
from tests import brute_force as brute
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_tables_equal,
    at,
    make_click,
    make_event,
    uncommit_last_batch,
    make_df,
    rows,
    make_small_dictionaries,
    stop_at_commit,
)


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path):
    """Stream a table through a job in two uneven micro-batches, with a new job instance on each restart.

    The first batch is replayed after its commit. The second is interrupted just before its commit, then retried.
    Finally, the files from both batches are compacted.
    """

    def run[Job: StreamJob](
        build_job: Callable[[Path], Job], table_name: str, sort_col: str | None = None
    ) -> Job:
        records = pq.read_table(table_path(awkward_dir, table_name))
        records = records.sort_by(sort_col) if sort_col else records
        root = tmp_path / "job"
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = stream_files(spark, input_dir, schemas.TABLES[table_name])

        pq.write_table(records.slice(0, 131), input_dir / "first.parquet")
        build_job(root).run(stream_df)
        uncommit_last_batch(root)
        pq.write_table(records.slice(131), input_dir / "second.parquet")
        with stop_at_commit("job"):
            build_job(root).run(stream_df)
        build_job(root).run(stream_df)
        build_job(root).upkeep(merge_from=2)
        return build_job(root)

    return run


def get_latest_event_keys(spark, data_dir, limit):
    return rows(read_table(spark, data_dir, "stored_events"), *schemas.EVENT_KEY)[
        -limit:
    ]


def test_missing_feed_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_files(spark, tmp_path / "no-such-feed", schemas.RAW_CLICKS)


def test_summaries(spark, awkward_dir, run_with_stops):
    exact_summaries = [*rollups.ROLLUPS.values(), rollups.PAIRS]
    approx_summary = sketches.AUDIENCE_BY_MINUTE
    job = run_with_stops(
        lambda root: Summaries(spark, root, [*exact_summaries, approx_summary]),
        "stored_events",
    )
    events_df = read_table(spark, awkward_dir, "stored_events")
    for summary in exact_summaries:
        assert_tables_equal(job.store.read(summary), summary.build(events_df))
    assert_tables_equal(
        sketches.with_user_estimate(job.store.read(approx_summary)),
        sketches.with_user_estimate(approx_summary.build(events_df)),
    )


def test_watermarked_counts(spark, awkward_dir, run_with_stops):
    job = run_with_stops(
        lambda root: WatermarkedCountsJob(spark, root, "received_at", "method", 60),
        "raw_clicks",
        "seq",
    )
    expected_sql = "SELECT received_at AS slot_ts, method AS label, count(*) AS counts FROM raw_clicks GROUP BY ALL"
    assert_matches_sql(job.counts(), awkward_dir, expected_sql)


def test_drops_only_rows_older_than_watermark(spark, tmp_path):
    events = [
        make_event(key=1, ts=at(600)),
        make_event(key=2, ts=at(600)),
        make_event(key=3, ts=at(590)),
        make_event(key=3, ts=at(0)),
    ]
    job = WatermarkedCountsJob(spark, tmp_path / "job", "ts", "dest", 1, "1 minute")
    job.replay(FeedReplay(make_df(spark, events), F.col("key"), tmp_path / "feed"))
    assert rows(job.counts(), "slot_ts", "counts") == [(at(590), 1), (at(600), 2)]


def test_capped_rollups(spark, awkward_dir, run_with_stops):
    job = run_with_stops(
        lambda root: CappedRollupsJob(spark, root, cap=40), "stored_events"
    )
    assert rows(job.events(), *schemas.EVENT_KEY) == get_latest_event_keys(
        spark, awkward_dir, 40
    )
    assert_tables_equal(job.summaries(), rollups.all_summaries(job.events()))


def test_live_views_are_consistent_with_capped_table(
    spark, awkward_dir, run_with_stops
):
    dictionaries = read_dictionaries(spark, awkward_dir)
    scorer = load_current_scorer(spark, awkward_dir)

    def build_job(root):
        return LiveViewsJob(
            spark,
            root,
            lambda: dictionaries,
            scorer,
            cap=40,
            refresh=lambda: Refresh(at(1740)),
        )

    job = run_with_stops(build_job, "raw_clicks", "seq")
    retained_events_sql = sql.latest_events(40, sql.FEED_EVENTS)
    assert_matches_sql(job.store.events(), awkward_dir, f"FROM {retained_events_sql}")
    assert_matches_sql(job.summaries(), awkward_dir, sql.summaries(retained_events_sql))
    assert_matches_sql(
        job.panels(),
        awkward_dir,
        sql.panels(retained_events_sql, "2025-03-04 12:28:00"),
    )
    accepted_df = job.store.replies().filter("accepted").select("seq")
    assert_matches_sql(
        accepted_df,
        awkward_dir,
        f"WITH {sql.INGEST_VALIDATION_CTES} SELECT seq FROM first_valid",
    )


def test_validation_error_summary_counts_late_requests(spark, tmp_path):
    clicks = [
        make_click(seq, received_at=at(seconds))
        for seq, seconds in enumerate((9000, 9001, 3))
    ]
    rejected_df = make_df(spark, clicks, schemas.RAW_CLICKS).withColumn(
        "reason", F.lit("unknown_dest")
    )
    summary = rollups.build_validation_error_summary(5)
    job = Summaries(spark, tmp_path / "job", [summary])
    job.replay(FeedReplay(rejected_df, F.col("seq"), tmp_path / "feed"))
    assert rows(job.store.read(summary), "interval_ts", "calls") == [
        (at(0), 1),
        (at(9000), 2),
    ]


def test_export_archives_every_event_once(spark, awkward_dir, tmp_path, run_with_stops):
    archive = Archive(spark, tmp_path / "archive")
    archived_df = run_with_stops(
        lambda root: ArchivingHotTableJob(spark, root, archive, cap=40), "stored_events"
    ).archived()
    assert_tables_equal(
        archived_df.select(*schemas.EVENTS.names),
        read_table(spark, awkward_dir, "stored_events"),
    )
    assert rows(
        archived_df.filter("still_hot"), *schemas.EVENT_KEY
    ) == get_latest_event_keys(spark, awkward_dir, 40)
    assert set(rows(archived_df, "generation")) == {(1,), (2,)}


def test_export_query_marks_latest_events_as_hot(spark, medium_dir):
    archived_df = streams.stream_export(spark, medium_dir)
    assert_tables_equal(
        archived_df.select(*schemas.EVENTS.names),
        read_table(spark, medium_dir, "stored_events"),
    )
    assert rows(
        archived_df.filter("still_hot"), *schemas.EVENT_KEY
    ) == get_latest_event_keys(spark, medium_dir, 10_000)
    assert all(shard == src % 4 for shard, src in rows(archived_df, "shard", "src"))


def test_leaderboards(spark, awkward_dir, run_with_stops):
    dests_df = read_table(spark, awkward_dir, "dests")
    job = run_with_stops(
        lambda root: LeaderboardsJob(spark, root, lambda: dests_df, lambda: NOON),
        "stored_events",
    )
    assert_matches_sql(job.panels(), awkward_dir, streams.STREAM_LEADERBOARDS_SQL)


def test_leaderboard_entries_expire_when_stream_is_idle(spark, tmp_path):
    make_df(spark, [make_event()]).write.parquet(f"{tmp_path}/feed")
    clock = [NOON]
    job = LeaderboardsJob(
        spark,
        tmp_path / "job",
        lambda: make_small_dictionaries(spark).dests,
        lambda: clock[-1],
    )

    def wait_for_entries(expected_count):
        deadline = time.monotonic() + 120
        while job.panels().count() != expected_count:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    query = job.start(
        stream_files(spark, tmp_path / "feed", schemas.EVENTS), "1 second"
    )
    try:
        wait_for_entries(3)
        clock.append(at(61))
        wait_for_entries(0)
    finally:
        query.stop()


def test_on_time_counts(spark, awkward_dir, run_with_stops):
    job = run_with_stops(
        lambda root: OnTimeCountsJob(spark, root), "raw_clicks", "received_at"
    )
    assert_matches_sql(
        job.counts(), awkward_dir, streams.STREAM_ROLLUPS_LATE_CUTOFF_SQL
    )
    late_clicks_sql = "FROM raw_clicks WHERE src IS NOT NULL AND key IS NOT NULL AND received_at - ts > INTERVAL 180 SECONDS"
    assert_matches_sql(job.too_late(), awkward_dir, late_clicks_sql)
    last_arrival_seconds = 1740
    assert min(rows(job.open_keys(), "ts")) >= (at(last_arrival_seconds - 180),)


def test_click_actions(spark, awkward_dir, run_with_stops):
    dictionaries = read_dictionaries(spark, awkward_dir)
    scorer = load_current_scorer(spark, awkward_dir)
    job = run_with_stops(
        lambda root: ClickActionsJob(
            spark, root, lambda: dictionaries, scorer, spam_calls=10
        ),
        "raw_clicks",
        "received_at",
    )
    expected_sql = streams.STREAM_CLICK_ACTIONS_SQL.replace(
        "recent_calls > 60", "recent_calls > 10"
    )
    assert_matches_sql(job.actions(), awkward_dir, expected_sql)
    assert set(rows(job.actions(), "action")) == {
        ("advert",),
        ("block",),
        ("house_advert",),
        ("reject",),
    }


def compute_expected_models(spark, data_dir):
    """Compute the expected model after each generation by brute force."""
    archived = np.array(
        rows(
            read_table(spark, data_dir, "exported_events"),
            "generation",
            *schemas.FEATURES,
        )
    )
    initial_model = np.array(rows(read_table(spark, data_dir, "clusters")))
    centres, assignments, expected = (
        initial_model[:, 1:],
        np.full(len(archived), -1),
        [],
    )
    for generation in np.unique(archived[:, 0]).tolist():
        generation_mask = archived[:, 0] == generation
        assignments[generation_mask] = brute.nearest(
            archived[generation_mask, 1:], centres
        )
        centres = brute.recompute_centres(archived[:, 1:], centres, assignments)
        expected += [
            (generation, initial_model[i, 0], *centres[i], (assignments == i).sum())
            for i in range(len(centres))
        ]
    return expected


def test_centres_are_updated_per_generation(spark, awkward_dir, no_model_dir):
    assert rows(
        streams.stream_update_centres(spark, awkward_dir)
    ) == compute_expected_models(spark, awkward_dir)
    assert rows(streams.stream_update_centres(spark, no_model_dir)) == []
