"""Pseudonymize personal data (PII) with surrogates that are consistent and unique across the corpus."""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.entities import PREFILTER_PATTERN, FAMILY_NAME, find_mentions
from clicktide.llm.frames import (
    map_text_column,
    document_key,
    broadcast_if_small,
    unwrap_row,
    wrap_row,
)
from clicktide.llm.surrogates import generate_surrogate, format_surrogate
from clicktide.sources.scratch import materialize

_MENTIONS_SCHEMA = (
    "mentions array<struct<start: long, end: long, kind: string, value: string>>"
)


def replace_personal_data(docs: DataFrame, secret_key: bytes) -> DataFrame:
    """Replace PII throughout ``text`` and add ``replaced``, listing the spans and kinds in the original text.

    Each entity maps to one unique surrogate, regardless of location or formatting. Given and family names are
    replaced separately, so "Mary Jones" and a later "Mrs Jones" stay consistent. Surrogates preserve separators,
    case, checksum validity, script and gender. They are derived from ``secret_key``, so reruns are deterministic and
    guesses cannot be verified without the key.

    Texts without PII, including null and empty ones, are unchanged. Duplicate rows get identical results, and any
    existing ``replaced`` column is overwritten. Empty input produces empty output.
    """
    detections = map_text_column(
        docs.select(document_key(), "text"), "text", _detect_mentions, _MENTIONS_SCHEMA
    )
    mentions = materialize(
        detections.select("document", F.inline("mentions")), "mentions"
    )
    surrogates = assign_surrogates(
        mentions.select("kind", "value").distinct(), secret_key
    )
    sorted_edits = F.sort_array(
        F.collect_set(F.struct("start", "end", "kind", "surrogate"))
    )
    edits = (
        mentions.join(surrogates, ["kind", "value"])
        .groupBy("document")
        .agg(sorted_edits.alias("edits"))
    )

    docs_with_edits = docs.select(wrap_row(), document_key()).join(
        broadcast_if_small(edits, "edits"), "document", "left"
    )
    # Only texts with edits are sent to Python.
    edited_text = F.arrow_udf(_apply_edits, "string")(
        F.when(F.col("edits").isNotNull(), F.col("row.text")), "edits"
    )
    docs_with_edits = docs_with_edits.withColumn(
        "row", F.col("row").withField("text", F.coalesce(edited_text, "row.text"))
    )
    return unwrap_row(
        docs_with_edits,
        replaced=F.coalesce(
            F.transform("edits", lambda edit: edit.dropFields("surrogate")), F.array()
        ),
    )


def assign_surrogates(entities: DataFrame, secret_key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) pair a ``surrogate`` that is unique within its kind.

    Surrogates never match a real value of the same kind, except for given names, which are not identifying on their
    own. On a collision, the smallest value gets the surrogate and the others retry. The candidate space grows with
    later attempts.
    """
    identifying_entities = entities.filter(
        ~F.col("kind").endswith("_name") | (F.col("kind") == FAMILY_NAME)
    )
    reserved = identifying_entities.select("kind", F.col("value").alias("surrogate"))
    collision_window = Window.partitionBy("kind", "surrogate")
    is_available = F.col("is_taken").isNull() & (F.col("surrogate") != F.col("value"))
    is_accepted = is_available & (
        F.col("value") == F.min("value").over(collision_window)
    )

    pending, assignments = entities, []
    for attempt in count():
        candidates = pending.select(
            "kind",
            "value",
            _candidate_surrogate(secret_key, attempt).alias("surrogate"),
        )
        flagged_candidates = candidates.join(
            reserved.withColumn("is_taken", F.lit(True)), ["kind", "surrogate"], "left"
        )
        results = materialize(
            flagged_candidates.select(
                "kind", "value", "surrogate", is_accepted.alias("wins")
            ),
            "surrogates",
        )
        assignments.append(results.filter("wins").drop("wins"))
        pending = results.filter("NOT wins")
        reserved = reserved.union(assignments[-1].select("kind", "surrogate"))
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, assignments)


def _candidate_surrogate(secret_key: bytes, attempt: int) -> Column:
    @F.arrow_udf("string")
    def generate_candidates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), strict=True)
        return pa.array(
            [
                generate_surrogate(secret_key, kind, value, attempt)
                for kind, value in entities
            ],
            pa.string(),
        )

    return generate_candidates("kind", "value")


def _detect_mentions(texts: pa.Array) -> dict:
    mentions = [[]] * len(texts)
    for text_index in np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ):
        mentions[text_index] = find_mentions(texts[text_index].as_py())
    return {"mentions": mentions}


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def replace_spans(text: str, text_edits: list[dict]) -> str:
        parts, position = [], 0
        for edit in text_edits:
            start, end = edit["start"], edit["end"]
            parts += [
                text[position:start],
                format_surrogate(edit["kind"], edit["surrogate"], text[start:end]),
            ]
            position = end
        return "".join([*parts, text[position:]])

    rows = zip(texts.to_pylist(), edits.to_pylist(), strict=True)
    return pa.array(
        [
            replace_spans(text, text_edits) if text_edits else None
            for text, text_edits in rows
        ],
        pa.string(),
    )
