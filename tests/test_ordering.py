"""Test distributed row numbering, running totals and ranks against Python's sort."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clicktide.operators import browsing, retention
from clicktide.operators.ordering import (
    top_k_per_group,
    number_rows,
    with_running_aggregates,
    values_at_ranks,
)
from clicktide.schemas import EVENT_KEY
from clicktide.session import create_local_df, settings_in_force
from clicktide.sources.tables import read_table
from tests.support import rows

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


@pytest.fixture(scope="module")
def values() -> list[tuple[int, int, int]]:
    """Return skewed (group, value, id) rows: about half share one group and a third share one value."""
    rng = random.Random(1)
    skewed_values = (
        rng.choice([5, rng.randrange(-(2**22), 2**22), rng.randrange(-(2**58), 2**58)])
        for _ in range(3000)
    )
    return [
        (rng.choice([0, 0, 1, 2]), value, row_id)
        for row_id, value in enumerate(skewed_values)
    ]


@pytest.fixture(scope="module")
def table(spark, values):
    return create_local_df(spark, values, "team int, value long, id long").repartition(
        5
    )


def test_row_numbers_are_consecutive_across_partitions(spark, table, values):
    with settings_in_force(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_rows(table, ["value", "id"])
    sorted_rows = sorted(values, key=lambda row: row[1:])
    assert rows(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("count", [3, 1200])
def test_top_k_per_group_with_small_and_large_k(table, values, count):
    expected = [
        (*row, rank)
        for _, group_rows in itertools.groupby(sorted(values), key=lambda row: row[0])
        for rank, row in enumerate(itertools.islice(group_rows, count), start=1)
    ]
    assert rows(top_k_per_group(table, ["team"], ["value", "id"], count)) == expected


def test_running_totals_accumulate_across_blocks(table, values):
    totals_df = with_running_aggregates(
        table,
        F.sum,
        {"so_far": F.col("team")},
        ["value", "id"],
        block=F.shiftright("value", 55),
    )
    sorted_rows = sorted(values, key=lambda row: row[1:])
    expected = zip(
        (row[2] for row in sorted_rows),
        itertools.accumulate(row[0] for row in sorted_rows),
        strict=True,
    )
    assert rows(totals_df, "id", "so_far") == sorted(expected)


def test_values_at_ranks_are_exact(table, values):
    ranks = {
        "first": lambda total: F.lit(1),
        "hundredth": lambda total: F.lit(100),
        "middle": lambda total: F.floor(total / 2),
        "last": lambda total: total,
        "beyond": lambda total: total + 1,
    }
    expected = []
    for team in range(3):
        sorted_values = sorted(
            value for row_team, value, _ in values if row_team == team
        )
        for label, rank in {
            "first": 1,
            "hundredth": 100,
            "middle": len(sorted_values) // 2,
            "last": len(sorted_values),
        }.items():
            value = sorted_values[rank - 1]
            expected.append(
                (
                    team,
                    label,
                    value,
                    sorted_values.count(value),
                    sorted_values.index(value),
                    len(sorted_values),
                )
            )
    assert rows(values_at_ranks(table, F.col("value"), ranks, ["team"])) == sorted(
        expected
    )


@pytest.mark.parametrize("top_k_rows", [0, 10_000])
def test_pagination_returns_each_row_once(spark, awkward_dir, top_k_rows):
    events_df = read_table(spark, awkward_dir, "stored_events")
    keys = rows(events_df, *EVENT_KEY)
    pages = (
        browsing.get_page(events_df, offset, 150, top_k_rows)
        for offset in range(0, len(keys) + 150, 150)
    )
    paged_rows = [
        row for page_df in pages for row in rows(page_df, "place", *EVENT_KEY)
    ]
    assert paged_rows == [
        (row_number, *key) for row_number, key in enumerate(keys, start=1)
    ]


@pytest.mark.parametrize("keep", [retention.newest, retention.retain_latest])
@pytest.mark.parametrize("shards", [1, 3])
def test_retains_latest_events_per_shard(spark, awkward_dir, keep, shards):
    events_df = read_table(spark, awkward_dir, "stored_events")
    keys = rows(events_df, *EVENT_KEY)
    expected = [
        key
        for shard in range(shards)
        for key in [key for key in keys if key[2] % shards == shard][-25:]
    ]
    assert rows(keep(events_df, 25, shards), *EVENT_KEY) == sorted(expected)
