"""Validation and deduplication of raw clicks before they are stored as events.

A click is valid if its text values are in the dictionaries, no field is null and its method is within the length
limit. The valid click with the lowest ``seq`` is kept for each event key, unless that key is already stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.dictionaries import ENCODED_FIELDS, TEXT_COLUMNS, Dictionaries
from clicktide.schemas import CLICK, EVENT_KEY, MAX_METHOD_LENGTH, REJECTED_CLICKS

# Row-level validation checks for encoded clicks, in priority order. The first failure is reported.
_UNKNOWN_VALUE_CHECKS = {
    f"unknown_{field}": f"{field} IS NULL" for field in ENCODED_FIELDS
}
_CONSTRAINT_VIOLATIONS = {
    "null_field": " OR ".join(f"{name} IS NULL" for name in CLICK.names),
    "method_too_long": f"length(method) > {MAX_METHOD_LENGTH}",
}

# Duplicates of a key are spread over this many salt values (the "lane" column), one per bit of a long.
_NUM_SALTS = 64
_SALT_EXPR = f"pmod(hash(seq), {_NUM_SALTS})"


def encode(clicks: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Dictionary-encode the three text fields and drop clicks with unknown values. No other checks are applied."""
    return (
        dictionaries.with_ids(clicks)
        .dropna(subset=list(ENCODED_FIELDS))
        .select(*clicks.columns)
    )


def validate_clicks(clicks: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Encode clicks, retaining their raw text, and add a rejection ``reason`` to invalid rows. Needs no shuffle."""
    reason_expr = _build_reason_expr(_UNKNOWN_VALUE_CHECKS | _CONSTRAINT_VIOLATIONS)
    return dictionaries.with_ids(clicks).selectExpr(
        *clicks.columns, *TEXT_COLUMNS.values(), reason_expr
    )


def validate_encoded(df: DataFrame) -> DataFrame:
    """Like :func:`validate_clicks`, for rows that are already encoded. Ids are not checked against the dictionaries."""
    return df.selectExpr("*", _build_reason_expr(_CONSTRAINT_VIOLATIONS))


def get_valid_clicks(validated: DataFrame) -> DataFrame:
    """Return the encoded clicks that have no rejection reason after validation or duplicate flagging."""
    return validated.filter("reason IS NULL").drop("reason", *TEXT_COLUMNS.values())


def deduplicate_clicks(
    clicks: DataFrame, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Keep the click with the lowest ``seq`` for each event key that is not in ``existing_keys``.

    This is a single aggregation, so any number of duplicates are combined map-side before the shuffle.
    """
    payload_aggs = (
        f"min_by({name}, seq) AS {name}"
        for name in clicks.columns
        if name not in (*EVENT_KEY, "seq")
    )
    deduplicated = _aggregate_by_event_key(clicks, existing_keys, *payload_aggs).filter(
        "NOT held"
    )
    return deduplicated.withColumnRenamed("first_seq", "seq").select(*clicks.columns)


def accepted(
    clicks: DataFrame,
    dictionaries: Dictionaries,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the encoded clicks ingest would store. Cheaper than :func:`flag_duplicates` if rejects are not needed."""
    return deduplicate_clicks(
        get_valid_clicks(validate_clicks(clicks, dictionaries)), existing_keys
    )


def flag_duplicates(
    validated: DataFrame, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Set the rejection ``reason`` for duplicate and already stored clicks. It stays null for accepted clicks."""
    return resolve_key_conflicts(
        validated, find_conflicting_keys(validated, existing_keys)
    )


def find_conflicting_keys(
    validated: DataFrame, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Return the duplicate or already stored keys of valid clicks, with one row per salt value the key uses.

    Joining on key and salt spreads a hot key across many tasks without replicating every key for every salt.
    """
    salted_keys = get_valid_clicks(validated).selectExpr(
        *EVENT_KEY, "seq", f"{_SALT_EXPR} AS lane"
    )
    return (
        _aggregate_by_event_key(
            salted_keys,
            existing_keys,
            "count(seq) AS copies",
            "bit_or(shiftleft(1L, lane)) AS lanes",
        )
        .filter("copies + int(held) > 1")
        .selectExpr("*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS lane")
        .filter("getbit(lanes, lane) = 1")
        .drop("copies", "lanes")
    )


def resolve_key_conflicts(
    validated: DataFrame, conflicting_keys: DataFrame
) -> DataFrame:
    """Set a rejection ``reason`` on valid clicks whose key is already stored or used by an earlier click.

    Valid clicks have their text columns nulled before the shuffle: they dominate row size and can be decoded from the ids.
    """
    text_cols = (name for name in validated.columns if name in TEXT_COLUMNS.values())
    pruned_text_cols = {
        name: F.expr(f"if(reason IS NULL, NULL, {name})") for name in text_cols
    }
    salted = validated.withColumns(pruned_text_cols | {"lane": F.expr(_SALT_EXPR)})
    reason_expr = "coalesce(reason, CASE WHEN held THEN 'already_stored' WHEN seq > first_seq THEN 'repeated_key' END)"
    output_exprs = (
        f"{reason_expr} AS reason" if name == "reason" else name
        for name in validated.columns
    )
    return salted.join(conflicting_keys, [*EVENT_KEY, "lane"], "left").selectExpr(
        *output_exprs
    )


def restore_raw_fields(validated: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Restore the raw field values of validated or duplicate-flagged clicks, keeping their ``reason``."""
    for field, spec in ENCODED_FIELDS.items():
        validated = dictionaries.with_text(validated, spec, field, f"{field}_entry")
    text_exprs = {
        field: f"coalesce({text_col}, {field}_entry) AS {field}"
        for field, text_col in TEXT_COLUMNS.items()
    }
    return validated.selectExpr(
        *(text_exprs.get(name, name) for name in REJECTED_CLICKS.names)
    )


def get_rejected_clicks(validated: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return the clicks rejected by validation or duplicate flagging, with their raw field values."""
    return restore_raw_fields(validated.filter("reason IS NOT NULL"), dictionaries)


def _build_reason_expr(checks: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return f"CASE {cases} END AS reason"


def _aggregate_by_event_key(
    clicks: DataFrame, existing_keys: DataFrame | None, *extra_aggs: str
) -> DataFrame:
    """Compute ``first_seq``, ``held`` (whether the key is already stored) and ``extra_aggs`` per event key."""
    if existing_keys is not None:
        clicks = clicks.unionByName(
            existing_keys.select(*EVENT_KEY), allowMissingColumns=True
        )
    agg_exprs = ["min(seq) AS first_seq", "bool_or(seq IS NULL) AS held", *extra_aggs]
    return clicks.groupBy(*EVENT_KEY).agg(*map(F.expr, agg_exprs))
