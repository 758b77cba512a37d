from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import queries
from clicktide.llm.attention import AttentionNetwork, TrainingConfig
from clicktide.llm.quality_classifier import (
    extract_passage_features,
    fit_quality_model,
    score_quality,
)
from clicktide.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    fit_log_ratios,
)
from clicktide.llm.tables import read_corpus_table
from clicktide.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_corrupted_text(seed, num_words=64):
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(f"{word}$$$" for word in generate_text(seed, num_words).split())


def make_text_with_corrupted_passage(seed, corrupted_index, num_passages=6):
    return " ".join(
        (
            make_corrupted_text(seed)
            if n == corrupted_index
            else generate_text((seed, n), 64)
        )
        for n in range(num_passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_text_with_corrupted_passage(n, None if n % 2 else n % 5))
        for n in range(80)
    ]
    labels = [
        *((n, n % 2) for n in range(80)),
        (3, 1),
        (4, None),
        (None, 0),
        (905, 1),
        (900, 1),
        (12345, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()), "label"
    )
    return fit_quality_model(
        docs,
        create_local_df(spark, labels, LABELS_SCHEMA),
        training=TrainingConfig(steps=300),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(7, 5))
    sizes = np.array([1, 4, 2])
    labels = np.array([1.0, 0.0, 1.0])
    network = AttentionNetwork.fit(
        instances, sizes, labels, TrainingConfig(hidden=4, attention=3, steps=20)
    )

    def compute_loss():
        scores = network.forward(instances, sizes).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in network.gradients(instances, sizes, labels).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        baseline_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-2, abs=1e-15
        ), name
        network.weights[name] -= perturbation


def test_attention_detects_corrupted_final_passage(model):
    predictions = model.predict(
        pa.array(
            [
                make_text_with_corrupted_passage("new", 11, 12),
                make_text_with_corrupted_passage("new", None, 12),
            ]
        )
    )
    assert predictions["score"][0] < 0.5 < predictions["score"][1]
    assert np.argmax(predictions["attention"][0].as_py()) == 11


def test_passage_features_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_rows()] + ["  padded text \n"]
    unbatched_features = [
        extract_passage_features(pa.array([text]), 64)[0] for text in texts
    ]
    assert np.array_equal(
        extract_passage_features(pa.array(texts), 64)[0],
        np.concatenate(unbatched_features),
    )


def test_scores_all_edge_case_rows(spark, model):
    results = records(
        score_quality(
            with_conflicting_columns(documents(spark, make_edge_case_rows()), "score"),
            model,
        )
    )
    assert len(results) == len(make_edge_case_rows())
    assert all(
        0 <= row["score"] <= 1 and sum(row["attention"]) == pytest.approx(1)
        for row in results
    )
    assert (
        len({row["score"] for row in results if row["text"] == generate_text("twin")})
        == 1
    )
    assert_conflicting_columns_preserved(results)
    assert records(score_quality(documents(spark, []), model)) == []


def test_scores_default_to_one_half_without_labels(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.predict(pa.array(["", "some text"]))["score"].tolist() == [
        0.5,
        0.5,
    ]


def test_held_out_recall_meets_thresholds(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    held_out = (
        queries.quality_scores(spark, medium_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    recalls = (
        (held_out["predicted"] == held_out["quality"])
        .groupby(held_out["quality"])
        .mean()
    )
    assert recalls[1] > 0.95 and recalls[0] > 0.7


def measures(text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_rules_match_brute_force_and_log_ratio_rejects_corrupted_text(spark):
    clean_rows = [(n, generate_text(n, 100)) for n in range(60)]
    corrupted_rows = [(100 + n, make_corrupted_text(n)) for n in range(8)]
    phrase = generate_text("phrase", 15)
    boundary_rows = [
        (200 + num_words, f"{phrase} {generate_text('gap', num_words)} {phrase}")
        for num_words in (69, 70)
    ]
    short_rows = [
        (300, "a\n\n\na\n a\n \n \na\r\na\r\n<b> é"),
        (301, generate_text("short", 19)),
        (302, generate_text("short", 20)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *clean_rows,
                *corrupted_rows,
                *boundary_rows,
                *short_rows,
                *make_edge_case_rows(),
            ],
        ),
        "kept",
        "n_words",
    )
    results = records(
        apply_quality_rules(
            docs, fit_log_ratios(documents(spark, clean_rows[:30]), docs)
        )
    )
    for row in results:
        assert row | measures(row["text"]) == row
        assert row["kept"] == (
            not row["base_failed"] and row["doc_id"] not in dict(corrupted_rows)
        )
    assert_conflicting_columns_preserved(results)


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    ratios = fit_log_ratios(
        documents(spark, [(0, "a a a b")]), documents(spark, [(0, "a b b b")] * 2)
    )
    [row] = records(apply_quality_rules(documents(spark, [(0, "a a b")]), ratios))
    assert row["log_ratio"] == pytest.approx(
        np.log([5 / 3, 5 / 3, 3 / 5, 4 / 2, 3 / 3]).mean()
    )


def test_rejects_consecutive_repeats_of_common_words(spark):
    clean_rows = [
        (
            n,
            (
                f"{generate_text(n, 100)} no no no"
                if n % 40 == 0
                else generate_text(n, 100)
            ),
        )
        for n in range(60)
    ]
    # Synthetic texts, deliberately corrupted by repeating each word.
    repetitive_rows = [
        (100 + n, " ".join(f"{word} " * 6 for word in generate_text(-n, 12).split()))
        for n in range(6)
    ]
    docs = documents(spark, clean_rows + repetitive_rows)
    results = records(
        apply_quality_rules(
            docs, fit_log_ratios(documents(spark, clean_rows[:30]), docs)
        )
    )
    assert not any(row["base_failed"] for row in results)
    assert [row["doc_id"] for row in results if row["kept"]] == list(dict(clean_rows))


def test_only_base_rules_apply_without_trusted_corpus(spark):
    docs = documents(spark, [(0, make_corrupted_text(0))])
    empty_df = documents(spark, [])
    ratios = fit_log_ratios(empty_df, docs)
    [row] = records(
        apply_quality_rules(docs, ratios, QualityThresholds(min_log_ratio=0))
    )
    assert row["log_ratio"] == 0 and row["kept"]
    assert records(apply_quality_rules(empty_df, ratios)) == []


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    labelled_results = (
        queries.quality_verdicts(spark, medium_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
        .toPandas()
    )
    pass_rates = labelled_results.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.3
