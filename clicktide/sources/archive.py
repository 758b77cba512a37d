"""Long-term event archive: Avro or Parquet files partitioned by generation and shard."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.operators.retention import anti_join_on_event_key, shard_id
from clicktide.schemas import ARCHIVED_EVENTS, EVENTS
from clicktide.session import create_local_df
from clicktide.sources.feeds import build_stream_reader
from clicktide.sources.files import Location, appearing_at_once

NUM_SHARDS = 4

# Spark bundles this format, but only the optional spark-avro package registers it under the short name "avro".
_BUNDLED_AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_GENERATION_PREFIX = "generation="
_COMMIT_MARKER = "_SEALED"


def has_avro_package(spark: SparkSession) -> bool:
    """Return whether the optional spark-avro package is installed."""
    try:
        spark.read.format("avro").schema(EVENTS).load([])
    except AnalysisException:
        return False
    return True


class Archive:
    """Append-only event archive under ``<root>/generation=<n>/shard=<n>/``.

    If ``file_format`` is omitted, it is inferred from the existing files. A new archive defaults to Avro if the
    spark-avro package is installed, and to Parquet otherwise.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str | None = None):
        self._spark = spark
        self._root = Location(spark, root)
        extensions = (name.rpartition(".")[2] for name in self._root.file_names())
        file_format = file_format or next(
            (ext for ext in extensions if ext in ("avro", "parquet")), None
        )
        if file_format in (None, "avro"):
            fallback = _BUNDLED_AVRO if file_format else "parquet"
            file_format = "avro" if has_avro_package(spark) else fallback
        self._format = file_format

    def generations(self) -> list[int]:
        """List the generations that have a partition directory, in ascending order."""
        names = (
            name
            for name in self._root.children()
            if name.startswith(_GENERATION_PREFIX)
        )
        return sorted(int(name.removeprefix(_GENERATION_PREFIX)) for name in names)

    def folders(self) -> list[str]:
        """List the generation directory names. Other exporters may omit the ``generation=`` prefix."""
        return [
            name for name in self._root.children() if not name.startswith(("_", "."))
        ]

    def is_sealed(self, dir_name: str) -> bool:
        """Return whether a generation directory has a commit marker, meaning no more data will be added."""
        return (self._root / dir_name / _COMMIT_MARKER).exists()

    def seal(self, generation: int) -> None:
        """Mark a generation as complete so that incremental loads need not scan it again."""
        if not self.is_sealed(self._folder(generation).name):
            (self._folder(generation) / _COMMIT_MARKER).touch()

    def files_in(self, dir_names: Sequence[str]) -> list[str]:
        """List the data files in the given generation directories, as ``<generation>/<shard>/<file>``."""
        return [
            "/".join(unquote(uri).split("/")[-3:])
            for uri in self.read_files(dir_names).inputFiles()
        ]

    def read_files(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read events from files or directories, given as paths relative to the archive root."""
        if not relative_paths:
            return create_local_df(self._spark, [], EVENTS)
        reader = (
            self._spark.read.format(self._format)
            .schema(EVENTS)
            .option("recursiveFileLookup", True)
        )
        return reader.load(
            [(self._root / relative_path).path for relative_path in relative_paths]
        )

    def read(self, generation: int | None = None) -> DataFrame:
        """Read the whole archive, or a single generation without listing the others."""
        directory = self._root if generation is None else self._folder(generation)
        if not directory.exists():
            return create_local_df(self._spark, [], ARCHIVED_EVENTS)
        return self._load(directory, ARCHIVED_EVENTS)

    def read_stream(self) -> DataFrame:
        """Stream the archive, reading each file once. Partition directories may omit their ``<column>=`` prefix."""
        # Spark resolves partition columns once at stream start, which fails if the archive is still empty.
        partition_pattern = r"/(?:generation=)?(-?[0-9]+)/(?:shard=)?(-?[0-9]+)/[^/]+$"
        generation, shard = (
            F.regexp_extract("_metadata.file_path", partition_pattern, group)
            for group in (1, 2)
        )
        stream_df = build_stream_reader(self._spark, EVENTS).load(
            self._root.make_folder().path, self._format
        )
        return stream_df.select(
            generation.try_cast("long").alias("generation"),
            shard.try_cast("int").alias("shard"),
            "*",
        )

    def export(
        self, events: DataFrame, generation: int, shards: int = NUM_SHARDS
    ) -> None:
        """Archive events as one generation, which is created atomically.

        If the generation already exists, only missing events are appended, so reruns are idempotent.
        Raises ``ValueError`` if it is sealed and any of the events are missing from it.
        """
        generation_dir = self._folder(generation)
        sharded_df = events.select(shard_id(shards), *EVENTS.names)
        if self.is_sealed(generation_dir.name):
            if not anti_join_on_event_key(sharded_df, self.read(generation)).isEmpty():
                raise ValueError(
                    f"generation {generation} is sealed; export to a new one"
                )
        elif generation_dir.exists():
            self._write(
                anti_join_on_event_key(sharded_df, self.read(generation)),
                generation_dir,
                "shard",
            )
        else:
            with appearing_at_once(generation_dir) as staging_dir:
                self._write(sharded_df, staging_dir, "shard")

    def append(self, archived_events: DataFrame) -> None:
        """Append rows that already have ``generation`` and ``shard`` columns, without deduplicating them."""
        self._write(archived_events, self._root, "generation", "shard")

    def create(self, archived_events: DataFrame) -> DataFrame:
        """Atomically write a new archive and read it back, including any extra columns."""
        with appearing_at_once(self._root) as staging_dir:
            self._write(archived_events, staging_dir, "generation", "shard")
        return self._load(self._root, archived_events.schema)

    def _folder(self, generation: int) -> Location:
        return self._root / f"{_GENERATION_PREFIX}{generation}"

    def _load(self, directory: Location, schema: StructType) -> DataFrame:
        reader = (
            self._spark.read.format(self._format)
            .schema(schema)
            .option("basePath", self._root.path)
        )
        return reader.load(directory.path).select(*schema.names)

    def _write(self, df: DataFrame, directory: Location, *partition_cols: str) -> None:
        # Rebalance so that file count scales with data size: large partitions are split and small ones coalesced.
        writer = df.hint("rebalance", *partition_cols).write.format(self._format)
        writer.partitionBy(*partition_cols).mode("append").save(directory.path)
