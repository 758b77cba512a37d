"""DuckDB SQL fragments shared across queries."""

EVENT_COLUMNS = "src, dest, method, ts, key, size, referral, agent, cluster"


def pmod(value: str, divisor: int) -> str:
    """Return SQL for the non-negative remainder of ``value`` divided by ``divisor``."""
    return f"((({value}) % {divisor} + {divisor}) % {divisor})"


def slot(ts: str, seconds: int = 1) -> str:
    """Return SQL for a timestamp's time bucket index, with buckets ``seconds`` wide."""
    epoch_micros = f"epoch_us({ts})"
    bucket_micros = seconds * 1_000_000
    return (
        f"(({epoch_micros} - {pmod(epoch_micros, bucket_micros)}) // {bucket_micros})"
    )


def time_bucket_start(ts: str, seconds: int = 1) -> str:
    """Return SQL that floors a timestamp to a multiple of ``seconds``."""
    return f"to_timestamp({slot(ts, seconds)} * {seconds})"


def ipv4_to_unsigned(address: str) -> str:
    """Return SQL that parses a dotted quad into an unsigned integer, or null if it is invalid."""
    octets = f"TRY_CAST(string_split({address}, '.') AS BIGINT[])"
    return f"""CASE WHEN regexp_full_match({address}, '[0-9]{{1,3}}(\\.[0-9]{{1,3}}){{3}}') AND list_max({octets}) <= 255
        THEN {octets}[1] * 16777216 + {octets}[2] * 65536 + {octets}[3] * 256 + {octets}[4] END"""


def rounded_mean(total: str, count: str) -> str:
    """Return SQL for ``total / count`` in integer arithmetic, rounding halves toward positive infinity."""
    numerator = f"(2 * {total} + {count})"
    return f"CAST(({numerator} - ({numerator} % (2 * {count}) + 2 * {count}) % (2 * {count})) // (2 * {count}) AS BIGINT)"


DOTTED_QUAD = (
    "concat_ws('.', (src >> 24) & 255, (src >> 16) & 255, (src >> 8) & 255, src & 255)"
)

# Squared Euclidean distance between an event ``e`` and a centre ``c``.
SQUARED_DISTANCE = " + ".join(
    f"(e.{name}::DOUBLE - c.{name}) * (e.{name}::DOUBLE - c.{name})"
    for name in ("src", "dest", "referral", "agent")
)


def with_nearest_centre(events: str, centres: str = "clusters c") -> str:
    """Return a subquery that adds ``nearest``, a struct of the nearest centre's ``score`` and ``id``."""
    return f"(SELECT e.*, (SELECT min({{'score': {SQUARED_DISTANCE}, 'id': c.id}}) FROM {centres}) AS nearest FROM {events} e)"


def latest_events(limit: int, events: str = "stored_events") -> str:
    """Return a subquery for the latest ``limit`` events, in descending event key order."""
    return (
        f"(SELECT * FROM {events} ORDER BY ts DESC, key DESC, src DESC LIMIT {limit})"
    )


def summaries(events: str) -> str:
    """Return SQL that aggregates ``events`` into the three per-second rollups and the pair summary."""
    return f"""
    WITH kept AS (SELECT *, {slot("ts")} AS tick FROM {events})
    SELECT summary, group_a, group_b, count(*) AS counts, max(ts) AS last_ts FROM (
        SELECT 'src' AS summary, src::BIGINT AS group_a, tick AS group_b, ts FROM kept
        UNION ALL SELECT 'dest', dest, tick, ts FROM kept
        UNION ALL SELECT 'cluster', cluster, tick, ts FROM kept WHERE cluster IS NOT NULL
        UNION ALL SELECT 'pair', src, dest, ts FROM kept)
    GROUP BY ALL"""


def events_per_refresh(interval_seconds: int) -> str:
    """Return a subquery that explodes each stored event into one row per ``refresh_ts`` whose window includes it."""
    return f"""(
        SELECT *, to_timestamp(tick) AS refresh_ts
        FROM (SELECT *, {slot("ts")} + unnest(range(61)) AS tick FROM stored_events) WHERE tick % {interval_seconds} = 0)"""


def panels(events: str, since: str) -> str:
    """Return SQL for the three dashboard panels over events at or after ``since``."""
    return f"""
    WITH recent AS (SELECT * FROM {events} WHERE ts >= TIMESTAMPTZ '{since}+00')
    SELECT 'users' AS panel, row_number() OVER (ORDER BY count(*) DESC, src)::INT AS place,
           {DOTTED_QUAD} AS label, count(*) AS counts
    FROM recent GROUP BY src QUALIFY place <= 10
    UNION ALL
    SELECT 'dests', row_number() OVER (ORDER BY count(*) DESC, url NULLS FIRST)::INT AS place, url, count(*)
    FROM recent JOIN dests ON id = dest GROUP BY url QUALIFY place <= 10
    UNION ALL
    SELECT 'clusters', row_number() OVER (ORDER BY cluster)::INT, cluster::VARCHAR, count(*)
    FROM recent WHERE cluster IS NOT NULL GROUP BY cluster"""


# CTEs for the ingestion stages: dictionary lookup, validation and deduplication.
INGEST_VALIDATION_CTES = """
looked_up AS (
    SELECT r.*,
           (SELECT min(id) FROM dests WHERE url = r.dest) AS dest_id,
           (SELECT min(id) FROM dests WHERE url = r.referral) AS referral_id,
           (SELECT min(id) FROM agents WHERE name = r.agent) AS agent_id
    FROM raw_clicks r),
screened AS (
    SELECT *, CASE
        WHEN dest_id IS NULL THEN 'unknown_dest'
        WHEN referral_id IS NULL THEN 'unknown_referral'
        WHEN agent_id IS NULL THEN 'unknown_agent'
        WHEN src IS NULL OR method IS NULL OR ts IS NULL OR key IS NULL OR size IS NULL THEN 'null_field'
        WHEN length(method) > 3 THEN 'method_too_long' END AS fault
    FROM looked_up),
valid AS (
    SELECT seq, received_at, src, dest_id AS dest, method, ts, key, size, referral_id AS referral, agent_id AS agent
    FROM screened WHERE fault IS NULL),
first_valid AS (SELECT * FROM valid QUALIFY seq = min(seq) OVER (PARTITION BY ts, key, src)),
accepted AS (SELECT * FROM first_valid ANTI JOIN stored_events USING (ts, key, src))"""

# Events produced by ingesting the feed into an empty table.
FEED_EVENTS = f"""(
    WITH {INGEST_VALIDATION_CTES}
    SELECT src, dest, method, ts, key, size, referral, agent, nearest.id AS cluster FROM {with_nearest_centre("first_valid")})"""

# CTEs that unnest each model load request's centres and select the requests valid for publishing.
VALID_LOADS_CTES = """
load_centres AS (SELECT load_id, unnest(centres, recursive := true) FROM model_loads),
sound_loads AS (
    SELECT * FROM model_loads WHERE load_id NOT IN (
        SELECT load_id FROM load_centres GROUP BY load_id
        HAVING count(*) > least(count(DISTINCT id), count(src), count(dest), count(referral), count(agent))))"""
