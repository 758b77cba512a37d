import numpy as np
import pytest

from clicktide.llm import queries
from clicktide.llm.decontamination import find_contamination, split_questions
from clicktide.llm.tables import SCHEMAS, read_corpus_table
from clicktide.llm.wand import BlockMaxIndex
from clicktide.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    records,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 3, 16])
@pytest.mark.parametrize("threshold", [1 / 64, 1.0, 2.5])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    impacts = (
        rng.integers(1, 64, (40, 120))
        / 64
        * (rng.random((40, 120)) < rng.random((40, 1)) ** 3)
    )
    query_mask = rng.random((50, 40)) < 0.3
    terms, units = np.nonzero(impacts)
    index = BlockMaxIndex(terms, units, impacts[terms, units], block_size)
    query_ids, query_terms = np.nonzero(query_mask & impacts.any(axis=1))
    result = index.search(
        query_ids, index.vocabulary.get_indexer(query_terms), threshold
    )
    scores = query_mask @ impacts
    expected = [
        (query, unit, scores[query, unit])
        for query, unit in np.argwhere(scores >= threshold)
    ]
    assert expected and sorted(zip(*result, strict=True)) == expected


def test_items_are_split_into_question_and_answer(spark):
    texts = ["Why? Who knows? Nobody.", "Add 2 and 2.\nAnswer: 4", "a b c d e f", None]
    split_df = split_questions(
        create_local_df(spark, enumerate(texts), SCHEMAS["benchmark"])
    )
    expected = [
        ("Why? Who knows?", "Nobody."),
        ("Add 2 and 2.\nAnswer:", "4"),
        ("a b c d", "e f"),
        ("", ""),
    ]
    assert [(row["question"], row["answer"]) for row in records(split_df)] == expected


@pytest.mark.parametrize("shard_words", [10**6, 400])
def test_contamination_is_detected_at_any_offset(spark, shard_words):
    question = generate_text("question", 20)
    answer = generate_text("answer", 10)
    essay = generate_text("essay", 400, "ru")
    item = f"{question} {answer}"
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, essay, None),
        (None, generate_text("no id", 16), "yes"),
    ]
    items += [
        (3, None, None),
        (4, "th er", ""),
        *(
            (10 + n, generate_text(f"q{n}", 20), generate_text(f"a{n}", 6))
            for n in range(20)
        ),
    ]
    contaminated = {
        n: f"{generate_text(n, 80 + n)} {item} {generate_text(-n, 50)}"
        for n in range(60)
    }
    contaminated |= {
        60: item.upper().replace(" ", ",\n"),
        61: replace_random_words(item, 2),
        62: f"{generate_text('far', 50_000)} {item}",
    }
    clean = {
        70: " ".join(reversed(item.split())),
        71: f"{generate_text(71)} {answer}",
        72: " ".join(item.split()[:7]),
    }
    special_cases = {
        80: f"{question} {generate_text(80)}",
        81: f"{generate_text(81)} {essay} {item}",
        82: f"{generate_text('no id', 16)} yes",
    }
    docs = with_conflicting_columns(
        documents(
            spark,
            [*(contaminated | clean | special_cases).items(), *make_edge_case_rows()],
        ),
        "leaks",
        "contaminated",
    )

    result = records(
        find_contamination(
            docs, create_local_df(spark, items, ITEMS_SCHEMA), shard_words=shard_words
        )
    )
    leaks = {row["doc_id"]: row["leaks"] for row in result if row["contaminated"]}
    expected = dict.fromkeys([*contaminated, 80], [1]) | {81: [1, 2], 82: [None]}
    assert {
        doc_id: [leak["item_id"] for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    } == expected
    assert all(
        leaks[n] == [dict(item_id=1, score=1, question_overlap=1, answer_overlap=1)]
        for n in range(60)
    )
    assert (leaks[80][0]["question_overlap"], leaks[80][0]["answer_overlap"]) == (1, 0)
    assert len(result) == len(contaminated | clean | special_cases) + len(
        make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(result)


def test_contamination_is_detected_in_scripts_without_spaces(spark):
    # The benchmark item is synthetic test data.
    question = "一列火车每小时行驶八十公里，三小时后它走了多远？"
    answer = "二百四十公里"
    texts = [
        f"今天老师问我们{question}答案是{answer}左右",
        "一列火车停在车站，三小时后旅客才上车",
    ]
    items = create_local_df(spark, [(7, question, answer)], ITEMS_SCHEMA)
    result = records(find_contamination(documents(spark, enumerate(texts)), items))
    overlaps = [
        [(leak["question_overlap"], leak["answer_overlap"]) for leak in row["leaks"]]
        for row in result
    ]
    assert overlaps == [[(1, 1)], []]


def test_empty_tables_produce_no_contamination(spark):
    [row] = records(
        find_contamination(
            documents(spark, [(0, generate_text(0))]),
            create_local_df(spark, [], ITEMS_SCHEMA),
        )
    )
    assert row["leaks"] == [] and not row["contaminated"]
    assert (
        records(
            find_contamination(
                documents(spark, []),
                create_local_df(spark, [(0, generate_text(0), "")], ITEMS_SCHEMA),
            )
        )
        == []
    )


def test_query_flags_documents_containing_a_benchmark_item(spark, small_dir):
    items = [
        row.text for row in read_corpus_table(spark, small_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, small_dir, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, small_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= len(exact_match_ids) + 2
    )
