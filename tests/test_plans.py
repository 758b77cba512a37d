"""Test the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from clicktide.operators import admission, users
from clicktide.plans import audience, browsing, dashboard, ingest, segments
from clicktide.plans.inputs import read_dictionaries
from clicktide.schemas import RAW_CLICKS
from clicktide.segmentation.model import Centre
from clicktide.segmentation.scoring import UNROLL_LIMIT, with_nearest
from clicktide.session import settings_in_force
from clicktide.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    at,
    make_click,
    make_df,
    make_small_dictionaries,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    with settings_in_force(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield explain


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (browsing.lookup_key, "EqualTo(key,7)"),
        (dashboard.top_users, "GreaterThanOrEqual(ts,"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, plan_of, query, pushed):
    assert pushed in plan_of(query(spark, small_dir))


@pytest.mark.parametrize(
    ("query", "history"), [(ingest.ingest_health, "stored_events")]
)
def test_batch_time_range_is_pushed_down_to_history_scan(
    spark, small_dir, plan_of, query, history
):
    scans = [
        line
        for line in plan_of(query(spark, small_dir)).splitlines()
        if f"{history}.parquet" in line
    ]
    assert scans and all(
        re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,", scan) for scan in scans
    )


def test_scoring_needs_no_shuffle_join_or_python_udf(spark, small_dir, plan_of):
    assert not re.search(
        "Exchange|Join|Python|Arrow", plan_of(segments.assign_cluster(spark, small_dir))
    )


def test_scoring_codegen_stays_under_jit_limit_with_joins_and_filters(
    spark, small_dir, plan_of
):
    model = tuple(Centre(i, i, 2 * i, 3 * i, 4 * i) for i in range(UNROLL_LIMIT * 2))
    encoded_df = admission.encode(
        read_table(spark, small_dir, "raw_clicks"), read_dictionaries(spark, small_dir)
    )
    scored_df = (
        with_nearest(encoded_df, model)
        .filter("cluster > 3")
        .select(F.when(F.col("size") > 0, F.col("score")))
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(scored_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_large_dictionary_is_not_broadcast(spark, plan_of):
    clicks_df = make_df(spark, [make_click(1)], RAW_CLICKS)
    assert "SortMergeJoin" not in plan_of(
        admission.encode(clicks_df, make_small_dictionaries(spark))
    )
    assert "Broadcast" not in plan_of(
        admission.encode(clicks_df, make_small_dictionaries(spark, broadcast_bytes=0))
    )


def test_top_k_per_refresh_applies_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(dashboard.top_users_history(spark, small_dir)),
    )


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (ingest.click_lateness, "raw_clicks", 2),
        (audience.range_traffic, "stored_events", 1),
    ],
)
def test_multi_level_searches_reuse_scans(
    spark, small_dir, plan_of, query, table, scans
):
    plan = plan_of(query(spark, small_dir))
    assert plan.count(f"{table}.parquet") == scans
    assert not re.search("NestedLoop|Cartesian", plan)


def test_splitting_skewed_user_across_partitions_preserves_result(spark, awkward_dir):
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings_in_force(spark, many_partitions_conf):
        histories_df = users.summarize_segment_history(
            read_table(spark, awkward_dir, "exported_events")
        )
        assert_matches_sql(histories_df, awkward_dir, audience.USER_SEGMENTS_SQL)
