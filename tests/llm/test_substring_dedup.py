import hashlib
import itertools
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import bwt, queries
from clicktide.llm.substring_dedup import remove_repeated_substrings
from clicktide.llm.tables import read_corpus_table
from clicktide.llm.text import Texts
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    records,
    with_conflicting_columns,
)

SHORT_TEXTS = st.lists(st.text("ab\x00é", max_size=30), min_size=1, max_size=8)


def brute_force_substring_dedup(rows, length):
    """Yield the document ID, size in bytes, maximal removed spans and retained bytes for each row."""
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - length + 1):
            min_rank_by_substring.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_substring[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in itertools.groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


@settings(deadline=None, max_examples=200)
@given(SHORT_TEXTS, st.integers(1, 12))
def test_bwt_finds_first_document_containing_each_substring(texts, length):
    encoded_docs = [text.encode() for text in texts]
    windows = [
        (n, doc[start : start + length])
        for n, doc in enumerate(encoded_docs)
        for start in range(len(doc))
    ]
    expected = [
        (
            [substring in doc for doc in encoded_docs].index(True)
            if len(substring) == length
            else n
        )
        for n, substring in windows
    ]
    assert (
        bwt.min_substring_labels(
            Texts.of(pa.array(texts)), np.arange(len(texts)), length
        ).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 9))
def test_lcp_array_is_exact_up_to_limit(letters, limit):
    symbols = np.array([*letters, 0], dtype=np.uint16)
    suffix_array = bwt.build_suffix_array(symbols, limit)
    prefixes = (
        os.path.commonprefix([letters[a:], letters[b:]])
        for a, b in itertools.pairwise(suffix_array)
    )
    expected = [min(len(prefix), limit) for prefix in prefixes]
    assert bwt.build_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


@pytest.mark.parametrize(
    ("length", "options"),
    [(50, {}), (50, {"crowd": 3, "block_bytes": 30_000}), (19, {"crowd": 8})],
)
def test_substring_dedup_matches_brute_force(spark, length, options):
    passage = generate_text("passage", 30)
    base = generate_text("base", 900, "de")
    texts = [
        f"{generate_text(n, 12)} {passage} {generate_text(-n, n)}" for n in range(40)
    ]
    texts += [
        base,
        base,
        *(replace_random_words(base, 3 * n, n) for n in range(1, 8)),
        "the " * 900,
        "the " * 1500 + "end",
    ]
    texts += [
        passage[:length],
        passage[1:length],
        passage[:30],
        passage[30:60],
        generate_text("self", 20) * 3,
    ]
    rows = [*enumerate(reversed(texts)), *make_edge_case_rows()]
    results = records(
        remove_repeated_substrings(
            with_conflicting_columns(documents(spark, rows), "kept"), length, **options
        )
    )
    spans = [
        tuple((span["start"], span["end"]) for span in row["removed"])
        for row in results
    ]
    actual = [
        (row["doc_id"], row["n_bytes"], row_spans, row["kept"])
        for row, row_spans in zip(results, spans, strict=True)
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_substrings(documents(spark, []))) == []


def test_query_hashes_deduplicated_text(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_substring_dedup(rows, 50)
    ]
    assert sorted(
        map(tuple, queries.repeated_substrings(spark, small_dir).collect())
    ) == sorted(expected)
