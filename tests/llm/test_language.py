import pyarrow as pa
import pytest

from clicktide.llm import queries
from clicktide.llm.language import fit_language_model, identify_languages
from clicktide.llm.tables import read_corpus_table
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200 + 50 * (lang == "en"), lang), lang)
        for lang in SYLLABLES
        for n in range(5)
    ]
    rows += [
        (7, "schungkeitschung " * 5, "en"),
        (8, None, "fr"),
        (9, "qqq zzz", None),
        (None, "", "de"),
    ]
    return fit_language_model(with_conflicting_columns(documents(spark, rows), "word"))


def predict(model, text):
    predictions = model.predict(pa.array([text]))
    return predictions["lang_pred"][0], predictions["score"][0]


def test_known_word_takes_precedence_over_character_ngrams(model):
    assert predict(model, "Schungkeitschung!")[0] == "en"
    assert predict(model, "schungkeitschungung")[0] == "de"


def test_unseen_words_back_off_to_character_unigrams(model):
    assert predict(model, "qжq")[0] == "ru"


def test_unknown_script_tie_resolves_to_most_frequent_language(model):
    assert predict(model, "中文") == ("en", pytest.approx(1 / 3))


def test_prediction_uses_full_text(model):
    assert (
        predict(
            model, f"{generate_text('start', 3000)} {generate_text('rest', 6000, 'de')}"
        )[0]
        == "de"
    )


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 34 — €"), (2, "́")]
    result = records(
        identify_languages(
            with_conflicting_columns(documents(spark, rows), "score"), model
        )
    )
    assert len(result) == len(rows)
    for row in result:
        assert (
            (row["lang_pred"] == "und")
            == (not any(map(str.isalpha, row["text"] or "")))
            == (row["score"] == 0)
        )
        assert 0 <= row["score"] <= 1
    assert_conflicting_columns_preserved(result)


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained_model = fit_language_model(documents(spark, []))
    assert predict(untrained_model, "some text") == ("und", 0)
    assert records(identify_languages(documents(spark, []), model)) == []


def test_model_respects_max_entries(spark):
    rows = [(0, generate_text(0, 3000, lang), lang) for lang in SYLLABLES]
    small_model = fit_language_model(documents(spark, rows), max_entries=600)
    assert 0 < len(small_model.entry_gains) <= 600
    assert [
        predict(small_model, generate_text("new", 30, lang))[0] for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out = (
        queries.document_languages(spark, medium_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert 200 < len(held_out) < 300
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.97
