"""Tests for the archive, incremental training set loads, and database exports and scans."""

import os
import time
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import functions as F

from clicktide.jobs.compaction import compact
from clicktide.jobs.harvest import TrainingSet
from clicktide.schemas import EVENTS, FEATURES
from clicktide.sources.archive import Archive
from clicktide.sources.database import EventDatabase, default_url
from clicktide.sources.tables import read_table
from tests.support import assert_tables_equal, rows, stop_at_commit


@pytest.fixture(scope="module")
def events(spark, awkward_dir):
    return read_table(spark, awkward_dir, "stored_events")


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_export_is_atomic_and_idempotent(spark, tmp_path, events, file_format):
    archive = Archive(spark, tmp_path, file_format)
    archive.export(events.filter("key = 7"), generation=1)
    with stop_at_commit():
        archive.export(events, generation=2)
    assert rows(archive.read(2)) == []

    archive.export(events.filter("key < 8"), generation=2)
    archive.export(events, generation=2)
    assert_tables_equal(archive.read(2).select(*EVENTS.names), events)
    assert_tables_equal(archive.read(1).select(*EVENTS.names), events.filter("key = 7"))
    assert list(tmp_path.glob(f"generation=2/shard=3/*.{file_format}"))
    assert_tables_equal(Archive(spark, tmp_path).read(), archive.read())


def test_file_count_depends_on_data_size_not_partition_count(spark, tmp_path, events):
    Archive(spark, tmp_path).export(events.repartition(20), generation=1, shards=4)
    assert len(list(tmp_path.glob("*/*/part-*"))) == 4


def test_repeated_compaction_preserves_events_and_never_overwrites(
    spark, tmp_path, awkward_dir
):
    first = Archive(spark, tmp_path / "first")
    second = Archive(spark, tmp_path / "second")
    compact(read_table(spark, awkward_dir, "exported_events"), first)
    assert_tables_equal(
        compact(first.read(), second),
        first.read().withColumn("copies", F.lit(1).cast("long")),
    )
    with pytest.raises(FileExistsError):
        compact(second.read(), first)


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_each_file_is_ingested_exactly_once(spark, tmp_path, events, file_format):
    archive = Archive(spark, tmp_path / "archive", file_format)
    training_set = TrainingSet(spark, tmp_path / "set")
    assert training_set.harvest(archive) == 1
    archive.export(events, generation=1)
    with stop_at_commit("set"):
        training_set.harvest(archive)
    training_set.harvest(archive)
    archive.export(events.filter("key = 7"), generation=2)
    assert [training_set.harvest(archive) for _ in range(2)] == [3, 4]

    first_df, second_df = (
        df.select(*FEATURES) for df in (events, events.filter("key = 7"))
    )
    assert_tables_equal(
        training_set.read(),
        first_df.withColumn("run_no", F.lit(2)).union(
            second_df.withColumn("run_no", F.lit(3))
        ),
    )


def test_sealed_generation_is_listed_once_and_rejects_writes(spark, tmp_path, events):
    archive = Archive(spark, tmp_path / "an archive")
    training_set = TrainingSet(spark, tmp_path / "set")
    subset_df = events.filter("key = 7")
    for generation in (1, 2):
        archive.export(subset_df, generation)
    archive.seal(1)
    training_set.harvest(archive)
    with pytest.raises(ValueError, match="sealed"):
        archive.export(events, generation=1)
    archive.export(events, generation=2)
    with patch.object(archive, "files_in", wraps=archive.files_in) as files_in_spy:
        training_set.harvest(archive)
    files_in_spy.assert_called_once_with(["generation=2"])
    assert training_set.read().count() == subset_df.count() + events.count()


def test_files_with_old_modification_times_are_ingested(spark, tmp_path, events):
    archive = Archive(spark, tmp_path / "archive")
    training_set = TrainingSet(spark, tmp_path / "set")
    for generation, days_old in ((1, 0), (2, 400)):
        archive.export(events, generation)
        for path in tmp_path.glob(f"archive/generation={generation}/*/part-*"):
            os.utime(path, (0, time.time() - days_old * 86_400))
        training_set.harvest(archive)
    assert training_set.read().count() == 2 * events.count()


def test_externally_written_avro_files_are_ingested(spark, tmp_path, events):
    subset_df = events.filter("dest < 100")
    external_df = subset_df.select(
        *(F.col(name).cast("int").alias(name.upper()) for name in FEATURES)
    )
    external_df.write.format("org.apache.spark.sql.avro.AvroFileFormat").save(
        f"{tmp_path}/archive/17/3"
    )

    archive = Archive(spark, tmp_path / "archive", "avro")
    training_set = TrainingSet(spark, tmp_path / "set")
    training_set.harvest(archive)
    assert_tables_equal(training_set.read().drop("run_no"), subset_df.select(*FEATURES))


def test_scan_returns_each_event_once_for_any_partition_count(spark, events):
    url = default_url(spark)
    EventDatabase(spark, url, "clicks").export(events)
    for num_partitions in (1, 3, 7):
        scanned_df = EventDatabase(spark, url, "clicks").scan(num_partitions)
        assert (
            scanned_df.select(F.spark_partition_id()).distinct().count()
            == num_partitions
        )
        assert_tables_equal(scanned_df, events)


def test_warehouse_export_resumes_after_partial_failure(spark, events, monkeypatch):
    warehouse = EventDatabase(spark, default_url(spark), "clicks")
    original_insert = warehouse._insert

    def insert_half_and_fail(missing_df):
        monkeypatch.undo()
        original_insert(missing_df.filter("key < 8"))
        raise PySparkRuntimeError("a made-up lost connection")

    monkeypatch.setattr(warehouse, "_insert", insert_half_and_fail)
    for _ in range(2):
        warehouse.export(events)
    assert_tables_equal(warehouse.scan(), events)
