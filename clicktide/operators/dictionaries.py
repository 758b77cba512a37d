"""Dictionary encoding for URLs and user agents: assigning ids and mapping between text values and ids."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide import schemas
from clicktide.operators.lookup import BROADCAST_BYTES, Lookup
from clicktide.operators.ordering import number_rows


@dataclass(frozen=True, eq=False)
class DictionarySpec:
    """The name, schema and constraints of a dictionary table."""

    name: str
    schema: StructType
    text_column: str
    max_length: int
    ends_with_empty: bool

    def fits(self, text: Column) -> Column:
        return F.length(text) <= self.max_length


# The empty URL stands for "no referrer".
URLS = DictionarySpec(
    "dests", schemas.DESTS, "url", schemas.MAX_URL_LENGTH, ends_with_empty=True
)
AGENTS = DictionarySpec(
    "agents", schemas.AGENTS, "name", schemas.MAX_AGENT_LENGTH, ends_with_empty=False
)
DICTIONARY_SPECS = (URLS, AGENTS)

# Dictionary-encoded click fields, mapped to their dictionary specs.
ENCODED_FIELDS = {"dest": URLS, "referral": URLS, "agent": AGENTS}
TEXT_COLUMNS = {field: f"{field}_text" for field in ENCODED_FIELDS}


class Dictionaries:
    """The URL and user-agent lookup tables. Matching is exact, and nulls never match."""

    def __init__(
        self,
        dests: DataFrame,
        agents: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self.dests = dests
        self.agents = agents
        self._lookups = {
            URLS: Lookup(dests, broadcast_bytes),
            AGENTS: Lookup(agents, broadcast_bytes),
        }

    def table(self, spec: DictionarySpec) -> DataFrame:
        return self._lookups[spec].table

    def with_ids(self, clicks: DataFrame) -> DataFrame:
        """Encode text fields as ids, using null for unknown values. The raw text is kept in ``TEXT_COLUMNS``."""
        clicks = clicks.withColumnsRenamed(TEXT_COLUMNS)
        for field, spec in ENCODED_FIELDS.items():
            join_keys = {TEXT_COLUMNS[field]: spec.text_column}
            value_cols = {field: "id"}
            clicks = self._lookups[spec].attach(
                clicks, join_keys, value_cols, keys_may_repeat=True
            )
        return clicks

    def with_text(
        self, df: DataFrame, spec: DictionarySpec, id_col: str, output_col: str
    ) -> DataFrame:
        """Decode ``id_col`` into ``output_col``, using null for unknown ids."""
        return self._lookups[spec].attach(
            df, {id_col: "id"}, {output_col: spec.text_column}
        )

    def decode(self, events: DataFrame) -> DataFrame:
        """Add ``url``, ``referral_url`` and ``agent_name``, dropping events with an unknown destination."""
        with_url = self._lookups[URLS].attach(
            events, {"dest": "id"}, {"url": "url", "_known": "id"}
        )
        matched = with_url.filter(F.col("_known").isNotNull()).drop("_known")
        with_referral = self.with_text(matched, URLS, "referral", "referral_url")
        return self.with_text(with_referral, AGENTS, "agent", "agent_name")


def with_urls(counts: DataFrame, dests: DataFrame, how: str = "inner") -> DataFrame:
    """Join the ``url`` for each ``dest``. Expects pre-aggregated rows, so the join has no hot keys."""
    return counts.join(dests.withColumnRenamed("id", "dest"), "dest", how)


def build_dictionary(lines: DataFrame, spec: DictionarySpec) -> DataFrame:
    """Build a dictionary that uses zero-based line positions as ids.

    Overlong and duplicate lines are dropped but still consume an id, so ids stay aligned with line positions.
    """
    numbered = number_rows(_filter_dictionary_lines(lines, spec), ["line_no"]).select(
        (F.col("place") - 1).alias("id"), "entry"
    )
    if spec.ends_with_empty:
        numbered = numbered.unionByName(
            numbered.agg(F.count("*").alias("id"), F.lit("").alias("entry"))
        )
    entries = (
        numbered.filter(spec.fits(F.col("entry")))
        .groupBy("entry")
        .agg(F.min("id").alias("id"))
    )
    return entries.select("id", F.col("entry").alias(spec.text_column))


def find_new_entries(
    lines: DataFrame, spec: DictionarySpec, dictionary: DataFrame
) -> DataFrame:
    """Return new entries within the length limit, assigning ids in line order after the dictionary's maximum id."""
    new_entries = (
        _filter_dictionary_lines(lines, spec)
        .filter(spec.fits(F.col("entry")))
        .groupBy(F.col("entry").alias(spec.text_column))
        .agg(F.min("line_no").alias("line_no"))
        .join(dictionary, spec.text_column, "left_anti")
    )
    max_id = dictionary.agg(F.coalesce(F.max("id"), F.lit(-1))).scalar()
    return number_rows(new_entries, ["line_no"]).select(
        (max_id + F.col("place")).alias("id"), spec.text_column
    )


def to_list_format(dictionary: DataFrame, spec: DictionarySpec) -> DataFrame:
    """Convert a dictionary to the common ``list_name``, ``id``, ``entry`` schema so both can be shown together."""
    return dictionary.select(
        F.lit(spec.name).alias("list_name"),
        "id",
        F.col(spec.text_column).alias("entry"),
    )


def find_unknown_values(clicks: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return the values missing from the dictionaries, per field, with counts of affected calls and users."""
    lookup_misses = [
        F.struct(
            F.lit(field).alias("field"),
            F.when(F.col(field).isNull(), F.col(TEXT_COLUMNS[field])).alias("entry"),
            F.lit(spec.max_length).alias("max_length"),
        )
        for field, spec in ENCODED_FIELDS.items()
    ]
    return (
        dictionaries.with_ids(clicks.select("seq", "src", *ENCODED_FIELDS))
        .select("seq", "src", F.inline(F.array(*lookup_misses)))
        .filter(F.col("entry").isNotNull())
        .groupBy(
            "field", "entry", (F.length("entry") <= F.col("max_length")).alias("fits")
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("src").alias("users"),
            F.min("seq").alias("first_seq"),
        )
        .select("field", "entry", "calls", "users", "first_seq", "fits")
    )


def _filter_dictionary_lines(lines: DataFrame, spec: DictionarySpec) -> DataFrame:
    return lines.filter(F.col("list_name") == spec.name).select("line_no", "entry")
