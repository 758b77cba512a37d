"""Small synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.tables import SCHEMAS
from clicktide.session import create_local_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh".split(),
    "de": "sch ung ein ch ie ber keit ö ü ß pf tz ge".split(),
    "ru": "ст но то на ов ни ра во ко ль ть ще жи".split(),
}

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *"row document node root count bucket order tile list pattern lane turn offset edits leak mentions".split(),
    "a.b",
    "back`tick",
)


def generate_text(seed: object, num_words: int = 80, lang: str = "en") -> str:
    """Generate seeded random words, varied enough that long n-grams do not repeat by chance."""
    rng = random.Random(f"{seed}-{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: object = 0) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a two-partition documents DataFrame, padding missing trailing columns with nulls."""
    return create_local_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMAS["documents"]
    ).repartition(2)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS` and `extra_names` columns, each holding its own name as a literal."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names))
    )


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by the first column with nulls last."""
    sort_column = df.columns[0]
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[sort_column] is None, row[sort_column]),
    )


def assert_conflicting_columns_preserved(rows: Sequence[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows covering nulls, blanks, unusual characters, duplicate rows and ids, and long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "x"),
        (904, "naïve café \U0001f600 \x00 İSTANBUL   中文"),
        (905, generate_text("twin")),
        (905, generate_text("twin")),
        (906, generate_text("one of an id")),
        (906, generate_text("another of an id")),
        (907, generate_text("long", 60_000)),
        (908, "y" * 100_000),
        (None, generate_text("twin")),
        (None, generate_text("nameless")),
        (None, None),
        (-5, generate_text("negative")),
    ]
