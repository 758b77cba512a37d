"""Serialization and parsing of events as comma-separated lines.

Only ``method`` is quoted, with embedded quotes doubled, and nulls are written as unquoted ``NULL``. Spark's CSV
reader cannot distinguish that from the quoted string "NULL" and is too permissive, so the format is implemented here.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.times import format_utc
from clicktide.schemas import EVENTS

_NULL = "NULL"

# Patterns for non-null fields. Possessive quantifiers prevent backtracking, so malformed input fails in one pass.
_NUMBER = r"-?[0-9]++"
_FIELD_PATTERNS = {
    "method": r'"[^"]*+(?:""[^"]*+)*+"',
    "ts": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}",
}
_LINE_PATTERN = (
    r"\A"
    + ",".join(
        f"(?:{_NULL}|{_FIELD_PATTERNS.get(name, _NUMBER)})" for name in EVENTS.names
    )
    + r"\z"
)

_METHOD_INDEX = EVENTS.names.index("method")


def format_event_line() -> Column:
    """Serialize the nine event columns into one comma-separated line."""
    fields = {name: F.col(name).cast("string") for name in EVENTS.names}
    fields["method"] = F.concat(
        F.lit('"'), F.replace("method", F.lit('"'), F.lit('""')), F.lit('"')
    )
    fields["ts"] = format_utc("ts")
    return F.concat_ws(
        ",", *(F.coalesce(field, F.lit(_NULL)) for field in fields.values())
    ).alias("line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with a ``well_formed`` flag and the nine event columns, which are null for malformed lines."""
    other_cols = [name for name in lines.columns if name != "line"]
    tokenized = lines.select(
        *other_cols,
        F.when(F.col("line").rlike(_LINE_PATTERN), F.split("line", ",")).alias(
            "_pieces"
        ),
    )
    raw_fields = _extract_fields(F.col("_pieces"))
    typed = tokenized.withColumns(
        {name: _cast_field(name, raw_value) for name, raw_value in raw_fields.items()}
    )

    # A field that matches its pattern can still fail to cast if it is out of range or an invalid date.
    cast_checks = (
        F.col(name).isNotNull() | raw_value.eqNullSafe(_NULL)
        for name, raw_value in raw_fields.items()
    )
    validated = typed.withColumn("well_formed", reduce(and_, cast_checks))
    event_cols = (
        F.when(F.col("well_formed"), F.col(name)).alias(name) for name in EVENTS.names
    )
    return validated.select(*other_cols, "well_formed", *event_cols)


def _extract_fields(tokens: Column) -> dict[str, Column]:
    """Map tokens to event fields. Only ``method`` may contain commas, so the rest are indexed from either end."""
    num_fields = len(EVENTS)
    raw_fields = {
        name: F.try_element_at(
            tokens, F.lit(index + 1 if index < _METHOD_INDEX else index - num_fields)
        )
        for index, name in enumerate(EVENTS.names)
    }
    raw_fields["method"] = F.array_join(
        F.slice(tokens, _METHOD_INDEX + 1, F.array_size(tokens) - num_fields + 1), ","
    )
    return raw_fields


def _cast_field(name: str, raw_value: Column) -> Column:
    if name == "method":
        value = F.replace(
            F.substring(raw_value, F.lit(2), F.length(raw_value) - 2),
            F.lit('""'),
            F.lit('"'),
        )
    elif name == "ts":
        value = F.concat(raw_value, F.lit("Z")).try_cast("timestamp")
    else:
        value = raw_value.try_cast(EVENTS[name].dataType)
    return F.when(raw_value != _NULL, value)
