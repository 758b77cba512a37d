"""Tests for atomic, idempotent commits and their cleanup rules."""

import pytest

from clicktide.jobs.maintenance import merge_files
from clicktide.schemas import EVENTS
from clicktide.sources.scratch import create_scratch_dir
from tests.support import at, rows


def read_numbers(commit_log, table):
    return [number for (number,) in rows(commit_log.read(table))]


def live_commits(commit_log, table):
    return [commit_id for commit_id, _ in commit_log.live(table)]


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "test")
    assert scratch_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
