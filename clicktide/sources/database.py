"""JDBC access to the event and model tables in a relational database."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicktide.functions.times import MICROS_PER_SECOND
from clicktide.operators.overlap import Overlap, covering_ranges
from clicktide.schemas import CENTRES, EVENT_KEY, EVENTS
from clicktide.segmentation.model import Centres, Model
from clicktide.sources.scratch import materialize, is_local_mode, create_scratch_dir

URL_SETTING = "spark.clicktide.jdbc.url"
NUM_PARTITIONS = 3

_JDBC_BATCH_SIZE = "10000"
_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "string": "VARCHAR(4000)",
    "timestamp": "TIMESTAMP",
}
_NULL_CLAUSES = {"cluster": "DEFAULT NULL"}
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}")


def default_url(spark: SparkSession) -> str:
    """Return the URL in ``spark.clicktide.jdbc.url``, falling back to a new embedded database in local mode.

    An embedded database runs inside a single JVM, so it cannot be used on a cluster.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    scratch_uri = urlparse(create_scratch_dir(spark, "database"))
    if scratch_uri.scheme not in ("", "file"):
        return f"jdbc:derby:memory:{scratch_uri.path};create=true"
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", f"{scratch_uri.path}/derby.log"
    )
    return f"jdbc:derby:{scratch_uri.path}/data;create=true"


class _DatabaseTable:
    """A table in a database that supports standard SQL with double-quoted column names."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._url = url
        self._table = _validate_table_name(table)
        self._properties = dict(properties or {})
        self._options = {
            "fetchsize": _JDBC_BATCH_SIZE,
            "batchsize": _JDBC_BATCH_SIZE,
        } | self._properties

    def _create_if_missing(
        self, table: str, schema: StructType, primary_key: Sequence[str]
    ) -> bool:
        """Create a table with a primary key, which Spark's writer cannot declare. Return True if it was created."""
        try:
            self._transaction(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            column_defs = (
                f'"{field.name}" {_SQL_TYPES[field.dataType.simpleString()]} {_NULL_CLAUSES.get(field.name, "NOT NULL")}'
                for field in schema
            )
            self._transaction(
                f"CREATE TABLE {table} ({', '.join(column_defs)}, PRIMARY KEY ({_quote_columns(primary_key)}))"
            )
            return True
        return False

    def _transaction(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


class EventDatabase(_DatabaseTable):
    """A table with the nine event columns, read and written over parallel JDBC connections."""

    def create(self) -> bool:
        """Create the table if it does not exist. Return True if it was created."""
        return self._create_if_missing(self._table, EVENTS, EVENT_KEY)

    def scan(self, num_partitions: int = NUM_PARTITIONS) -> DataFrame:
        """Read all events in disjoint partitions, with predicate pushdown and column pruning.

        Each partition is a primary key range, so the database can use an index range scan. The ranges have equal
        row counts regardless of data skew.
        """
        if num_partitions < 1:
            raise ValueError("expected at least one slice")
        bounds = pairwise([None, *self._boundaries(num_partitions), None])
        return self._read(
            [
                f"{_key_bound_predicate(lower, '>', '>=')} AND {_key_bound_predicate(upper, '<', '<')}"
                for lower, upper in bounds
            ]
        )

    def export(
        self,
        events: DataFrame,
        num_partitions: int = NUM_PARTITIONS,
        max_attempts: int = 3,
        assume_new: bool = False,
    ) -> None:
        """Insert the events that are not already in the table, creating it if necessary.

        Existing keys are read only for the time ranges the events cover. ``assume_new`` skips this lookup on the
        first attempt. A task lost just after its commit would insert duplicates when rerun. The primary key rejects
        them, and the next attempt inserts only the rows that are still missing.
        """
        assume_new = self.create() or assume_new
        for attempts_left in reversed(range(max_attempts)):
            missing_df = events if assume_new else self._missing(events, num_partitions)
            try:
                # Each connection inserts its own primary key range in sorted order, which reduces contention.
                self._insert(
                    missing_df.repartitionByRange(
                        num_partitions, *EVENT_KEY
                    ).sortWithinPartitions(*EVENT_KEY)
                )
                return
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise
            assume_new = False

    def _missing(self, events: DataFrame, num_partitions: int) -> DataFrame:
        minutes = Overlap.of(events).minutes
        if minutes is None:
            existing_df = self.scan(num_partitions)
        else:
            time_ranges = (
                map(self._time_literal, bounds) for bounds in covering_ranges(minutes)
            )
            existing_df = self._read(
                [f'"ts" BETWEEN {start} AND {end}' for start, end in time_ranges]
                or ["1 = 0"]
            )
        # Materialise the anti join before inserting, or a recomputed task would read the modified table.
        return materialize(
            events.join(existing_df, list(EVENT_KEY), "left_anti"), "missing-events"
        )

    def _read(self, predicates: list[str]) -> DataFrame:
        return self._spark.read.jdbc(
            self._url, self._table, predicates=predicates, properties=self._options
        ).to(EVENTS)

    def _boundaries(self, num_partitions: int) -> list[tuple[str, int, int]]:
        """Return the lower bound of every partition except the first, in one pass over the primary key."""
        boundaries = []
        key_sql = _quote_columns(EVENT_KEY)
        with self._connection() as connection:
            count_result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {self._table}"
            )
            count_result.next()
            for start, end in pairwise(
                count_result.getLong(1) * index // num_partitions
                for index in range(num_partitions)
            ):
                result_set = connection.createStatement().executeQuery(
                    f"SELECT {key_sql} FROM {self._table} WHERE {_key_bound_predicate(boundaries[-1] if boundaries else None, '>', '>=')} "
                    f"ORDER BY {key_sql} OFFSET {end - start} ROWS FETCH FIRST 1 ROW ONLY"
                )
                if result_set.next():
                    boundaries.append(
                        (
                            f"{{ts '{result_set.getTimestamp(1).toString()}'}}",
                            result_set.getLong(2),
                            result_set.getLong(3),
                        )
                    )
        return boundaries

    def _time_literal(self, micros: int) -> str:
        """Format epoch microseconds as a JDBC timestamp literal, which uses the JVM's time zone."""
        timestamp = self._spark._jvm.java.sql.Timestamp(micros // 1000)
        timestamp.setNanos(micros % MICROS_PER_SECOND * 1000)
        return f"{{ts '{timestamp.toString()}'}}"

    def _insert(self, events: DataFrame) -> None:
        events.select(*EVENTS.names).write.jdbc(
            self._url, self._table, "append", self._options
        )


class ModelDatabase(_DatabaseTable):
    """A table of centres and its staging table, for an operational database that scores clicks itself."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        staging_table: str | None = None,
    ):
        super().__init__(spark, url, table, properties)
        self._staging = _validate_table_name(staging_table or f"{table}_staging")

    def live(self) -> Centres:
        """Return the model that the database currently uses for scoring."""
        return Centres(self._read(self._table))

    def staged(self) -> DataFrame:
        """Read the staging table."""
        return self._read(self._staging)

    def stage(self, model: Model | Centres) -> None:
        """Clear the staging table and load a model into it, or raise ``InvalidModelError`` and leave it empty."""
        for table in (self._table, self._staging):
            self._create_if_missing(table, CENTRES, ["id"])
        self._transaction(f"DELETE FROM {self._staging}")
        centres = Centres.of(self._spark, model).checked()
        centres.coalesce(NUM_PARTITIONS).write.jdbc(
            self._url, self._staging, "append", self._options
        )

    def promote(self) -> None:
        """Replace the live model with the staged one in a single transaction."""
        columns = _quote_columns(CENTRES.names)
        insert_sql = f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {self._staging}"
        self._transaction(f"DELETE FROM {self._table}", insert_sql)

    def replace(self, model: Model | Centres) -> None:
        """Stage and promote a model. If interrupted, the previous model stays live."""
        self.stage(model)
        self.promote()

    def publish(self, centres: DataFrame) -> None:
        """Like :meth:`replace`, for a DataFrame of centres."""
        self.replace(Centres(centres))

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.jdbc(self._url, table, properties=self._options).to(
            CENTRES
        )


def _validate_table_name(table: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def _key_bound_predicate(
    bound: tuple[str, int, int] | None, strict_op: str, last_col_op: str
) -> str:
    """Build a predicate comparing the primary key to a bound. The leading ``ts`` condition allows an index scan."""
    if bound is None:
        return "1 = 1"
    ts, key, src = bound
    tiebreak_sql = (
        f'"key" {strict_op} {key} OR "key" = {key} AND "src" {last_col_op} {src}'
    )
    return f'"ts" {strict_op}= {ts} AND ("ts" {strict_op} {ts} OR {tiebreak_sql})'


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
