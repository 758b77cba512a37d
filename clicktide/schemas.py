"""Table schemas and column length limits for stored rows."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EVENT_KEY = ("ts", "key", "src")
FEATURES = ("src", "dest", "referral", "agent")

MAX_METHOD_LENGTH = 3
MAX_URL_LENGTH = 127
MAX_AGENT_LENGTH = 142

# Sentinel id reported for events that have no segment.
NO_SEGMENT = -1

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _TIME = StringType(), TimestampType()


def _table(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CLICK = _table(
    src=_INT,
    dest=_TEXT,
    method=_TEXT,
    ts=_TIME,
    key=_LONG,
    size=_LONG,
    referral=_TEXT,
    agent=_TEXT,
)
RAW_CLICKS = _table(_table(seq=_LONG, received_at=_TIME), CLICK)
REJECTED_CLICKS = _table(RAW_CLICKS, reason=_TEXT)
REPLIES = _table(seq=_LONG, accepted=BooleanType(), decision=_LONG)

EVENTS = _table(
    src=_INT,
    dest=_LONG,
    method=_TEXT,
    ts=_TIME,
    key=_LONG,
    size=_LONG,
    referral=_LONG,
    agent=_LONG,
    cluster=_LONG,
)
EVENT_KEYS = StructType([EVENTS[name] for name in EVENT_KEY])
INGESTED_EVENTS = _table(EVENTS, seq=_LONG, load_id=_LONG)
ARCHIVED_EVENTS = _table(_table(generation=_LONG, shard=_INT), EVENTS)

DESTS = _table(id=_LONG, url=_TEXT)
AGENTS = _table(id=_LONG, name=_TEXT)

FEATURE_ROWS = StructType([EVENTS[name] for name in FEATURES])
EXTRACTED_FEATURES = _table(FEATURE_ROWS, run_no=_INT)
CENTRES = _table(_table(id=_LONG), FEATURE_ROWS)
MODEL_LOADS = _table(load_id=_LONG, loaded_at=_TIME, centres=ArrayType(CENTRES))

TABLES = {
    "raw_clicks": RAW_CLICKS,
    "stored_events": EVENTS,
    "exported_events": ARCHIVED_EVENTS,
    "event_lines": _table(line_no=_LONG, line=_TEXT),
    "dictionary_lines": _table(line_no=_LONG, list_name=_TEXT, entry=_TEXT),
    "counter_samples": _table(ts_ms=_LONG, name=_TEXT, invocations=_LONG),
    "dests": DESTS,
    "agents": AGENTS,
    "clusters": CENTRES,
    "model_loads": MODEL_LOADS,
    "fitted_centres": _table(
        slot=_LONG, src=_DOUBLE, dest=_DOUBLE, referral=_DOUBLE, agent=_DOUBLE
    ),
    "address_ranges": _table(line_no=_LONG, first_ip=_TEXT, last_ip=_TEXT),
}
