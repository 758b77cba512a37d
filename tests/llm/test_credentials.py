import hashlib
import random
import re

from clicktide.llm import queries
from clicktide.llm.credentials import find_secrets
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    with_conflicting_columns,
)

# All credentials here are fake test data.
ACCESS_ID = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Xv2LmZ9pRt4WbK8sYd3NcF6hJg1TaE5uVo0BxQ"
CASES = {
    f"{ACCESS_ID} {HIGH_ENTROPY_TOKEN}": [
        ("access", ACCESS_ID),
        ("random", HIGH_ENTROPY_TOKEN),
    ],
    f"checksum {HIGH_ENTROPY_TOKEN}": [],
    f"{ACCESS_ID}\n\n{HIGH_ENTROPY_TOKEN}": [("access", ACCESS_ID)],
    f"{ACCESS_ID}{' ' * 256}{HIGH_ENTROPY_TOKEN}": [
        ("access", ACCESS_ID),
        ("random", HIGH_ENTROPY_TOKEN),
    ],
    f"{ACCESS_ID}{' ' * 257}{HIGH_ENTROPY_TOKEN}": [("access", ACCESS_ID)],
    "host=db.test:5432 DB_USER=ann pwd=h4!x": [
        ("endpoint", "db.test:5432"),
        ("user", "ann"),
        ("password", "h4!x"),
    ],
    "é postgres://ann:h4x@db.test/shop": [
        ("user", "ann"),
        ("password", "h4x"),
        ("endpoint", "db.test"),
    ],
    "[one]\nuser: ann\n[two]\npwd: h4x": [],
    "user: ann\npwd: ${FROM_VAULT}\nhost: db.test": [],
    "pwd: h4x": [],
    f"see https://docs.test/{HIGH_ENTROPY_TOKEN}": [],
    "token = 'abcdef' at https://api.test": [
        ("assign", "token = 'abcdef"),
        ("endpoint", "api.test"),
    ],
}


def find_baseline_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(matches, key=lambda pair: pair[1].start())
    ]


def test_weak_matches_require_a_nearby_complementary_match(spark):
    for row in records(find_secrets(documents(spark, enumerate(CASES)))):
        text = row["text"]
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in row["secrets"]
        ] == CASES[text], text


def test_strong_spans_match_brute_force(spark, tmp_path):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "=",
        ": ",
        '"',
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
    ]
    fragments += [
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
        "\U0001f600 ",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = records(queries.secret_spans(spark, str(tmp_path)))
    for row, text in zip(result, texts, strict=True):
        expected = find_baseline_spans(text)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
        assert set(expected) <= set(row["spans"].split(","))
    assert all(
        any(row[column] for row in result)
        for column in ("n_assign", "n_access", "n_hex")
    )


def test_edge_case_rows_and_long_texts_are_fully_scanned(spark):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 50_000)} {ACCESS_ID}"),
        (2, "user=a pwd=h4x " * 10_000),
    ]
    result = records(
        find_secrets(with_conflicting_columns(documents(spark, rows), "secrets"))
    )
    assert len(result) == len(rows)
    assert {row["doc_id"]: len(row["secrets"]) for row in result if row["secrets"]} == {
        1: 1,
        2: 20_000,
    }
    assert_conflicting_columns_preserved(result)
    assert records(find_secrets(documents(spark, []))) == []
