"""Tests for click validation, deduplication and rejection reasons."""

import pytest

from clicktide.operators import admission
from clicktide.operators.browsing import run_sql
from clicktide.operators.overlap import Overlap
from clicktide.schemas import RAW_CLICKS
from tests.support import (
    assert_tables_equal,
    at,
    make_click,
    make_event,
    make_df,
    rows,
    make_small_dictionaries,
)

ADMISSION_CASES = [
    (make_click(1, method="POST", key=100), "method_too_long"),
    (make_click(2, key=100), None),
    (make_click(3, key=100, dest="b.test"), "repeated_key"),
    (make_click(4, key=0), "already_stored"),
    (make_click(5, key=0), "already_stored"),
    (make_click(6, dest="A.test", agent=None), "unknown_dest"),
    (make_click(7, referral=None), "unknown_referral"),
    (make_click(8, agent="Agent/1 ", size=None), "unknown_agent"),
    (make_click(9, ts=None, method="POST"), "null_field"),
    (make_click(10, method="\U0001d43aET", referral="b.test"), None),
]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["salted", "broadcast"])
def test_assigns_first_matching_rejection_reason(spark, broadcast_bytes):
    dictionaries = make_small_dictionaries(spark, broadcast_bytes=broadcast_bytes)
    clicks = make_df(spark, [click for click, _ in ADMISSION_CASES], RAW_CLICKS)
    stored_events = make_df(spark, [make_event(key=0)])
    flagged_df = admission.flag_duplicates(
        admission.validate_clicks(clicks, dictionaries), stored_events
    )

    expected_rejections = [
        (*(click[name] for name in RAW_CLICKS.names), reason)
        for click, reason in ADMISSION_CASES
        if reason
    ]
    assert (
        rows(admission.get_rejected_clicks(flagged_df, dictionaries))
        == expected_rejections
    )
    accepted_df = admission.accepted(clicks, dictionaries, stored_events)
    assert rows(accepted_df, "seq", "dest", "referral", "agent") == [
        (2, 0, 2, 0),
        (10, 0, 1, 0),
    ]
    assert_tables_equal(admission.get_valid_clicks(flagged_df), accepted_df)


def test_heavily_duplicated_click_is_accepted_once(spark):
    duplicates_df = make_df(
        spark, [make_click(seq, key=1) for seq in range(5000, 0, -1)], RAW_CLICKS
    )
    results = rows(
        admission.flag_duplicates(
            admission.validate_clicks(duplicates_df, make_small_dictionaries(spark))
        ),
        "seq",
        "reason",
    )
    assert results == [(1, None)] + [(seq, "repeated_key") for seq in range(2, 5001)]


def test_overlap_prunes_by_time_or_falls_back_to_full_scan(spark):
    history = make_df(
        spark,
        [make_event(ts=at(seconds)) for seconds in (-1, 0, 20, 59, 60, 86_400, 86_401)],
    )
    batch = make_df(
        spark,
        [
            *(make_event(ts=at(seconds)) for seconds in (0, 30, 59, 86_401)),
            make_event(ts=None),
        ],
    )

    assert rows(Overlap.of(batch).restrict(history), "ts") == [
        (at(0),),
        (at(20),),
        (at(59),),
        (at(86_401),),
    ]
    assert Overlap.of(batch).days == {at(0).date(), at(86_400).date()}
    unbounded_overlap = Overlap.of(batch, max_minutes=1)
    assert unbounded_overlap.days is None
    assert_tables_equal(unbounded_overlap.restrict(history), history)


def test_overlap_filters_history_by_key_for_small_batches(spark):
    history = make_df(spark, [make_event(key=key) for key in range(100)])
    overlap = Overlap.of(
        make_df(spark, [make_event(key=key) for key in (7, 7, None, 200)])
    )
    assert rows(overlap.restrict_closely(history), "key") == [(7,)]
    assert_tables_equal(overlap.restrict_closely(history, max_keys=3), history)


def test_parameter_binding_prevents_sql_injection(spark):
    # Simulate a SQL injection attempt.
    payload = "x' OR '1'='1"
    events = make_df(spark, [make_event(key=1, method=payload), make_event(key=2)])
    assert rows(
        run_sql(
            events, "SELECT key FROM events WHERE method = :method", {"method": payload}
        )
    ) == [(1,)]
    assert rows(run_sql(events, "SELECT key FROM events WHERE key > ?", [1])) == [(2,)]
