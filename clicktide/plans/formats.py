"""Queries that parse and format event text dumps and IPv4 addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.ipv4 import format_address
from clicktide.jobs import exploration
from clicktide.jobs.recovery import restore_dump
from clicktide.operators import lines, traffic
from clicktide.plans import sql_parts as sql
from clicktide.schemas import CLICK, EVENT_KEY, EVENTS
from clicktide.sources.event_store import EventStore
from clicktide.sources.scratch import create_scratch_dir
from clicktide.sources.tables import read_table, table_path
from clicktide.sources.text import write_dump


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a text dump into typed rows. Malformed lines are flagged and do not fail the job."""
    return lines.parse_lines(read_table(spark, data_dir, "event_lines"))


_NUMBER_PATTERN = "(NULL|-?[0-9]+)"
_TIMESTAMP_PATTERN = r"(NULL|[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6})"
_LINE_PATTERN = ",".join(
    [
        _NUMBER_PATTERN,
        _NUMBER_PATTERN,
        '(NULL|"(?:[^"]|"")*")',
        _TIMESTAMP_PATTERN,
        *[_NUMBER_PATTERN] * 5,
    ]
)

PARSE_EVENT_LINES_SQL = f"""
WITH fields AS (SELECT line_no, regexp_extract(line, '^{_LINE_PATTERN}$', {EVENTS.names}) AS f FROM event_lines),
typed AS (
    SELECT line_no, f, TRY_CAST(f.src AS INT) AS src, TRY_CAST(f.dest AS BIGINT) AS dest,
           CASE WHEN f.method LIKE '"%' THEN replace(f.method[2:-2], '""', '"') END AS method,
           CASE WHEN f.ts >= '0001' THEN TRY_CAST(f.ts || '+00' AS TIMESTAMPTZ) END AS ts,
           TRY_CAST(f.key AS BIGINT) AS key, TRY_CAST(f.size AS BIGINT) AS size,
           TRY_CAST(f.referral AS BIGINT) AS referral, TRY_CAST(f.agent AS BIGINT) AS agent,
           TRY_CAST(f.cluster AS BIGINT) AS cluster
    FROM fields)
SELECT line_no, {" AND ".join(f"({name} IS NOT NULL OR f.{name} = 'NULL')" for name in EVENTS.names)} AS well_formed,
       {", ".join(f"CASE WHEN well_formed THEN {name} END AS {name}" for name in EVENTS.names)}
FROM typed"""


def sql_over_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a text dump for SQL access and run the standard count, range and key queries."""
    exploration.load_dump(spark, table_path(data_dir, "event_lines"), "parquet")
    return exploration.run_standard_queries(spark)


DUMP_STATS_SQL = f"""
SELECT count(*) FILTER (well_formed) AS counttotal, count(DISTINCT src) AS countdistinct,
       min(src) AS min_src, max(src) AS max_src, count(*) FILTER (key > 7) AS key_above_7,
       count(*) FILTER (key > 98) AS key_above_98, count(*) FILTER (key = 7) AS key_is_7,
       count(*) FILTER (NOT well_formed) AS malformed
FROM ({PARSE_EVENT_LINES_SQL})"""


def restore_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a text dump into the event table, enforcing its constraints, and report the rejected lines."""
    store = EventStore(spark, create_scratch_dir(spark, "events"))
    store.start_with(read_table(spark, data_dir, "stored_events"))
    return restore_dump(read_table(spark, data_dir, "event_lines"), store)


UNRESTORED_LINES_SQL = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN {" OR ".join(f"{name} IS NULL" for name in CLICK.names)} THEN 'null_field'
        WHEN length(method) > 3 THEN 'method_too_long'
        WHEN EXISTS (FROM stored_events s WHERE s.ts = p.ts AND s.key = p.key AND s.src = p.src) THEN 'already_stored'
        END AS fault
    FROM ({PARSE_EVENT_LINES_SQL}) p)
SELECT line_no, coalesce(fault, 'repeated_key') AS reason FROM checked
QUALIFY fault IS NOT NULL OR line_no > min(line_no) OVER (PARTITION BY ts, key, src, fault)"""


def write_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event table as text files for other tools, and return each event's key and formatted line."""
    events = read_table(spark, data_dir, "stored_events")
    write_dump(events, f"{create_scratch_dir(spark, 'dump')}/lines")
    return events.select(*EVENT_KEY, lines.format_event_line())


WRITE_EVENT_LINES_SQL = """
SELECT ts, key, src, concat_ws(',', src, dest, '"' || replace(method, '"', '""') || '"',
    strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S.%f'), key, size, referral, agent,
    coalesce(cluster::VARCHAR, 'NULL')) AS line
FROM stored_events"""


def format_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each event's source IP address as a dotted quad."""
    events = read_table(spark, data_dir, "stored_events")
    return events.select(*EVENT_KEY, format_address(F.col("src")).alias("address"))


FORMAT_IPV4_SQL = (
    f"SELECT ts, key, src, {sql.DOTTED_QUAD} AS address FROM stored_events"
)


def parse_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse IP range bounds into the signed 32-bit representation used by events."""
    return traffic.parse_address_ranges(read_table(spark, data_dir, "address_ranges"))


PARSE_IPV4_SQL = f"""
SELECT line_no, ((low + 2147483648) % 4294967296 - 2147483648)::INT AS first_src,
       ((high + 2147483648) % 4294967296 - 2147483648)::INT AS last_src,
       CASE WHEN low <= high THEN high - low + 1 END AS addresses
FROM (SELECT line_no, {sql.ipv4_to_unsigned("first_ip")} AS low, {sql.ipv4_to_unsigned("last_ip")} AS high FROM address_ranges)"""
