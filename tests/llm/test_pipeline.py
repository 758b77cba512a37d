from collections import Counter

import pytest

import corpus_pipeline
from clicktide.llm.tables import SCHEMAS
from clicktide.session import create_local_df
from clicktide.sources.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    records,
    with_conflicting_columns,
)

# The email address is fake test data.
EMAIL_ADDRESS = "ann@example.com"
ITEM = generate_text("item", 40)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    create_local_df(
        spark, [(0, ITEM), (None, None)], SCHEMAS["benchmark"]
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    documents(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def rows():
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, f"source{n % 3}")
        for n, lang in enumerate(["en", "de", "ru"] * 10)
    ]
    texts = [
        generate_text(0, 100),
        replace_random_words(generate_text(3, 100), 1),
        f"{generate_text(42)} {ITEM}",
        f"{generate_text(43)} {EMAIL_ADDRESS}",
    ]
    dirty_rows = [(40 + n, text, "en", "source0", 7) for n, text in enumerate(texts)]
    return [
        *clean_rows,
        *dirty_rows,
        (44, "1 2 3"),
        (45, "中文"),
        *make_edge_case_rows(),
    ]


def apply_stage(spark, stage, rows, corpus_dir):
    docs = materialize(
        with_conflicting_columns(
            documents(spark, rows), "score", "size", "replaced", "contaminated"
        ),
        "input",
    )
    result_df = stage(spark, docs, corpus_dir)
    assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
    result = records(result_df)
    assert_conflicting_columns_preserved(result)
    assert all(
        row[name] == name
        for row in result
        for name in ("score", "size", "replaced", "contaminated")
    )
    return result


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [44, 45, 900, 901, 902, 908, None]),
        ("near_dedup", [40, 41, 905, None]),
        ("decontamination", [42]),
    ],
)
def test_filter_stage_drops_only_expected_rows(spark, rows, corpus_dir, name, dropped):
    filtered = apply_stage(spark, dict(corpus_pipeline.STAGES)[name], rows, corpus_dir)
    assert Counter(row["doc_id"] for row in filtered) + Counter(dropped) == Counter(
        row[0] for row in rows
    )
    assert {(row["doc_id"], row["text"]) for row in filtered} <= {
        row[:2] for row in rows
    }


def test_only_texts_with_pii_are_modified(spark, rows, corpus_dir):
    result = apply_stage(
        spark, corpus_pipeline.substitute_personal_data, rows, corpus_dir
    )
    [changed] = [
        row
        for row in result
        if (row["doc_id"], row["text"]) not in {row[:2] for row in rows}
    ]
    assert (
        changed["doc_id"] == 43
        and EMAIL_ADDRESS not in changed["text"]
        and changed["n_chars"] == len(changed["text"])
    )
    assert len(result) == len(rows)


def test_mixing_outputs_one_row_per_draw(spark, rows, corpus_dir):
    mixed = apply_stage(spark, corpus_pipeline.mix_to_weights, rows, corpus_dir)
    assert Counter(row["epoch"] for row in mixed if row["source"]) == {0: 34, 1: 34}
    assert all(row["text"].split() for row in mixed)


def test_pipeline_handles_empty_corpus(spark, corpus_dir):
    mixed = corpus_pipeline.run(spark, corpus_dir)
    assert (
        mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
        and mixed.isEmpty()
    )
