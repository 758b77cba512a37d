"""Queries that build, extend and apply the URL and user-agent dictionaries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators import audit, dictionaries
from clicktide.operators.dictionaries import DICTIONARY_SPECS, to_list_format
from clicktide.plans.inputs import read_dictionaries
from clicktide.schemas import EVENT_KEY
from clicktide.sources.dictionary_store import DictionaryStore
from clicktide.sources.scratch import create_scratch_dir
from clicktide.sources.tables import read_table

_LENGTH_CHECK_SQL = (
    "length(entry) <= CASE list_name WHEN 'dests' THEN 127 WHEN 'agents' THEN 142 END"
)


def load_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both dictionaries from their source lists, assigning ids in file order."""
    store = DictionaryStore(spark, create_scratch_dir(spark, "dictionaries"))
    store.load(read_table(spark, data_dir, "dictionary_lines"))
    return reduce(
        DataFrame.union,
        (
            to_list_format(store.current().table(spec), spec)
            for spec in DICTIONARY_SPECS
        ),
    )


LOAD_DICTIONARIES_SQL = f"""
WITH numbered AS (
    SELECT list_name, entry, row_number() OVER (PARTITION BY list_name ORDER BY line_no NULLS LAST) - 1 AS id
    FROM (FROM dictionary_lines UNION ALL SELECT NULL, 'dests', ''))
SELECT list_name, min(id) AS id, entry FROM numbered WHERE {_LENGTH_CHECK_SQL} GROUP BY list_name, entry"""


def extend_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updated source lists into the dictionaries, preserving existing ids."""
    store = DictionaryStore(spark, create_scratch_dir(spark, "dictionaries"))
    store.start_with(read_dictionaries(spark, data_dir))
    existing = store.current()
    change = store.extend(read_table(spark, data_dir, "dictionary_lines"))
    entry_dfs = (
        to_list_format(entries, spec).withColumn("added", F.lit(is_new))
        for spec in DICTIONARY_SPECS
        for entries, is_new in (
            (existing.table(spec), False),
            (store.added_by(change, spec), True),
        )
    )
    return reduce(DataFrame.union, entry_dfs)


EXTEND_DICTIONARIES_SQL = f"""
WITH known AS (
    SELECT 'dests' AS list_name, id, url AS entry FROM dests UNION ALL SELECT 'agents', id, name FROM agents),
fresh AS (
    SELECT list_name, entry, row_number() OVER (PARTITION BY list_name ORDER BY min(line_no)) AS place
    FROM dictionary_lines ANTI JOIN known USING (list_name, entry) WHERE {_LENGTH_CHECK_SQL} GROUP BY list_name, entry)
SELECT *, false AS added FROM known
UNION ALL
SELECT list_name, place + coalesce((SELECT max(id) FROM known WHERE list_name = fresh.list_name), -1), entry, true
FROM fresh"""


def unknown_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs and user agents missing from the dictionaries, with the calls and users each one affects."""
    return dictionaries.find_unknown_values(
        read_table(spark, data_dir, "raw_clicks"), read_dictionaries(spark, data_dir)
    )


UNKNOWN_VALUES_SQL = """
SELECT field, entry, count(*) AS calls, count(DISTINCT src) AS users, min(seq) AS first_seq,
       length(entry) <= CASE field WHEN 'agent' THEN 142 ELSE 127 END AS fits
FROM (
    SELECT 'dest' AS field, dest AS entry, src, seq FROM raw_clicks ANTI JOIN dests ON url = dest
    UNION ALL SELECT 'referral', referral, src, seq FROM raw_clicks ANTI JOIN dests ON url = referral
    UNION ALL SELECT 'agent', agent, src, seq FROM raw_clicks ANTI JOIN agents ON name = agent)
WHERE entry IS NOT NULL GROUP BY field, entry"""


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the dictionary ids in archived events to URLs and user-agent names."""
    decoded = read_dictionaries(spark, data_dir).decode(
        read_table(spark, data_dir, "exported_events")
    )
    return decoded.select("generation", *EVENT_KEY, "url", "referral_url", "agent_name")


DECODE_EVENTS_SQL = """
SELECT generation, ts, key, src, d.url, r.url AS referral_url, a.name AS agent_name
FROM exported_events JOIN dests d ON d.id = dest LEFT JOIN dests r ON r.id = referral
LEFT JOIN agents a ON a.id = agent"""


def dangling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ids missing from their dictionary or model. These drop out of reports or cannot be decoded."""
    table_by_field = {
        "dest": "dests",
        "referral": "dests",
        "agent": "agents",
        "cluster": "clusters",
    }
    lookup_tables = {
        field: read_table(spark, data_dir, name)
        for field, name in table_by_field.items()
    }
    return audit.dangling_ids(
        read_table(spark, data_dir, "stored_events"), lookup_tables
    )


DANGLING_IDS_SQL = """
SELECT field, id, count(*) AS events, max(ts) AS last_ts
FROM (UNPIVOT stored_events ON dest, referral, agent, cluster INTO NAME field VALUE id)
WHERE id NOT IN (
    SELECT id FROM dests WHERE field IN ('dest', 'referral')
    UNION SELECT id FROM agents WHERE field = 'agent' UNION SELECT id FROM clusters WHERE field = 'cluster')
GROUP BY ALL"""
