"""End-to-end tests that run jobs through the CLI."""

import pytest

from clicktide.cli import main
from clicktide.operators.rollups import per_pair
from clicktide.plans import browsing, formats
from clicktide.sources.database import default_url
from clicktide.sources.results import read_result
from clicktide.sources.tables import read_table, table_path
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    make_click,
    connect_duckdb,
    make_event,
    rows,
    write_table,
)


def run(*args):
    main([str(arg) for arg in args])


@pytest.mark.parametrize("paths", [[], ["source"], ["source", "target", "extra"]])
def test_train_requires_exactly_two_paths(capsys, paths):
    with pytest.raises(SystemExit) as exc_info:
        run("train", *paths)
    assert exc_info.value.code
    assert "usage: clicktide" in capsys.readouterr().err


def test_dashboard_runs_on_parquet_tables(spark, small_dir, tmp_path, capsys):
    feed_path = table_path(small_dir, "raw_clicks")
    model_path = table_path(small_dir, "clusters")
    run(
        "dashboard",
        feed_path,
        small_dir,
        model_path,
        tmp_path,
        "--clock",
        "2025-03-04 12:30",
        "--window",
        600,
        "--length",
        3,
    )
    stdout = capsys.readouterr().out
    assert (stdout.count("|users"), stdout.count("|dests")) == (3, 3)
    assert "|clusters" in stdout


def set_up_small_site(data_dir):
    """Write lookup tables for the test clicks and return the feed, dictionary and model store paths."""
    write_table(data_dir, "dests", [dict(id=0, url="a.test"), dict(id=2, url="")])
    write_table(data_dir, "agents", [dict(id=0, name="Agent/1")])
    return table_path(data_dir, "raw_clicks"), data_dir, data_dir / "models"


def test_dashboard_accumulates_feeds_and_prints_untruncated_panels(
    spark, tmp_path, capsys
):
    for src_range in (range(2), range(2, 70)):
        write_table(
            tmp_path, "raw_clicks", [make_click(seq, src=seq) for seq in src_range]
        )
        run(
            "dashboard",
            *set_up_small_site(tmp_path),
            tmp_path / "out",
            "--clock",
            "2025-03-04 12:00",
            "--length",
            99,
        )
        assert capsys.readouterr().out.count("|users") == src_range.stop


def test_stream_summaries_pick_up_newly_ingested_events(spark, tmp_path):
    _, dictionaries_dir, models_dir = set_up_small_site(tmp_path)
    for seq in (1, 2):
        (tmp_path / "feed" / str(seq)).mkdir(parents=True)
        write_table(
            tmp_path / "feed" / str(seq),
            "raw_clicks",
            [make_click(seq), make_click(-seq, method="POST")],
        )
        run(
            "stream-ingest",
            tmp_path / "feed",
            dictionaries_dir,
            models_dir,
            tmp_path / "store",
            "--cap",
            1,
        )
        run("stream-summaries", tmp_path / "store", tmp_path / "summaries")
        pair_counts = read_result(spark, tmp_path / "summaries", "events_sessions")
        assert rows(pair_counts, "src", "dest", "counts") == [(1, 0, seq)]


def test_explore_reads_dump_output(spark, small_dir, tmp_path, capsys, caplog):
    run("dump", table_path(small_dir, "stored_events"), tmp_path / "dump")
    output_lines = [
        line
        for path in (tmp_path / "dump").glob("*.txt")
        for line in path.read_text().splitlines()
    ]
    expected = (
        connect_duckdb(small_dir)
        .sql(f"SELECT line FROM ({formats.WRITE_EVENT_LINES_SQL})")
        .fetchall()
    )
    assert sorted(output_lines) == sorted(line for (line,) in expected)

    run(
        "explore",
        tmp_path / "dump",
        "--statements",
        "SELECT concat('parsed ', count(*)) FROM events",
    )
    assert f"parsed {len(output_lines)}" in capsys.readouterr().out
    assert "ts: timestamp" in caplog.text


def test_named_query_respects_clock_option(spark, tmp_path, capsys):
    write_table(tmp_path, "stored_events", [make_event()])
    for clock, expected_users in (
        ("2025-03-04 12:01:00", 1),
        ("2025-03-04 12:01:01", 0),
    ):
        run("query", "top_users", tmp_path, "--clock", clock)
        assert capsys.readouterr().out.count("|0.0.0.1|") == expected_users


def test_database_round_trip_preserves_events(spark, small_dir, tmp_path):
    url = default_url(spark)
    run("export-to-warehouse", table_path(small_dir, "stored_events"), url, "clicks")
    run("scan-database", url, "clicks", tmp_path / "copy", "--slices", 5)
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/copy"),
        read_table(spark, small_dir, "stored_events"),
    )


def test_named_query_writes_result(spark, small_dir, tmp_path):
    run("query", "lookup_key", small_dir, "--target", tmp_path / "result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), small_dir, browsing.LOOKUP_KEY_SQL
    )
    with pytest.raises(SystemExit, match="no query named"):
        run("query", "unheard_of", small_dir)
