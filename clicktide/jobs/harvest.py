"""Incrementally extract features from archived events into the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.schemas import FEATURES, EXTRACTED_FEATURES
from clicktide.session import create_local_df
from clicktide.sources.archive import Archive
from clicktide.sources.commits import CommitLog, Table, new_token

_FEATURES = Table("features", EXTRACTED_FEATURES, journal=True)

# Processed paths, relative to the archive: one entry per sealed generation and one per file of unsealed generations.
_PROCESSED = Table("taken", "name string")


class TrainingSet:
    """Stores the four features of each processed archive event, with the ``run_no`` that extracted them.

    A run commits its rows and checkpoint atomically, so an interruption never skips or duplicates a file.
    Once a run finds a generation sealed, one checkpoint entry replaces its file entries and it is not listed again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = CommitLog(spark, root, [_FEATURES, _PROCESSED])
        self._used_runs = self._log.root / "used_runs"

    def harvest(self, archive: Archive) -> int:
        """Extract features from unprocessed archive files and return the run number."""
        with self._log.commit(new_token("harvest"), replace=True) as txn:
            processed = {row.name for row in self._log.read(_PROCESSED).collect()}
            pending_dirs = [
                directory
                for directory in archive.folders()
                if directory not in processed
            ]
            sealed_dirs = set(filter(archive.is_sealed, pending_dirs))
            new_files = [
                path for path in archive.files_in(pending_dirs) if path not in processed
            ]
            checkpoint = sealed_dirs | {
                path
                for path in (*processed, *new_files)
                if path.partition("/")[0] not in sealed_dirs
            }
            features = archive.read_files(new_files).select(
                *FEATURES, F.lit(txn.base + 1).alias("run_no")
            )
            txn.add_all(
                {
                    _FEATURES: features,
                    _PROCESSED: create_local_df(
                        self._spark, zip(checkpoint), _PROCESSED.schema
                    ),
                }
            )
        return txn.base + 1

    def read(self, unused_only: bool = False) -> DataFrame:
        """Return all feature rows or, with ``unused_only``, those added after the last run marked as used."""
        features = self._log.read(_FEATURES)
        last_used_run = max(map(int, self._used_runs.children()), default=0)
        return (
            features.filter(F.col("run_no") > last_used_run)
            if unused_only
            else features
        )

    def mark_used(self, run_no: int) -> None:
        """Record that rows up to and including ``run_no`` have been used to train a published model."""
        (self._used_runs / str(run_no)).touch()
