import itertools
import random
from collections import Counter

import pytest

from clicktide.llm.components import find_connected_components
from clicktide.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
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


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def groups_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_dedup(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    pairs = itertools.combinations(
        [index for index, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if 100 * overlap >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    for index, component in groups_of(range(len(rows)), edges).items():
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield rows[index][0], len(shingle_sets[index]), min_doc_id, rows[index][
            0
        ] == min_doc_id


def make_near_duplicate_rows():
    """Return rows with many near-threshold duplicates, a long transitive chain, shared boilerplate and boundary pairs."""
    base = generate_text("base", 150)
    boilerplate = generate_text("line", 40)
    chain = generate_text("chain", 600).split()
    texts = [replace_random_words(base, n % 9, n) for n in range(90)]
    texts += [
        replace_random_words(replace_random_words(base, 7, "branch"), 1, n)
        for n in range(5)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 500, 12)]
    texts += [f"{boilerplate} {generate_text(n, n % 15)}" for n in range(45)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "p q r s t u v",
        "p q r s t u",
        "One  Two",
        "one\ntwo",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(tile_shingles=3000)]
)
def test_components_match_brute_force(spark, similarity):
    rows = make_near_duplicate_rows()
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept", "n_shingles"),
        similarity,
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_near_dedup(rows)
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    base = generate_text("base", 200)
    rows = [
        (3, base),
        (1, replace_random_words(base, 1)),
        (2, base.upper()),
        *make_edge_case_rows(),
    ]
    deduplicated = records(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    expected_dropped = Counter(
        [rows[0], rows[2], (905, generate_text("twin")), (None, generate_text("twin"))]
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in deduplicated)
        == Counter(rows) - expected_dropped
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert records(find_near_duplicates(documents(spark, []))) == []


def test_config_rejects_too_few_coordinates():
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityConfig(coordinates=4)


def test_component_root_is_min_node_in_random_graph(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)]
    expected = {
        node: min(component)
        for node, component in groups_of(range(-60, 60), edges).items()
        if node != min(component)
    }
    assert sorted(
        find_connected_components(
            create_local_df(spark, edges, "a long, b long")
        ).collect()
    ) == sorted(expected.items())
