import itertools
import random
from collections import Counter

import pytest

from clicktide.llm import queries
from clicktide.llm.flow import STEPS_PER_PASS, route_tokens
from clicktide.llm.mixing import mix_sources
from clicktide.session import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    records,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id long, size long, sources array<string>"
TARGETS_SCHEMA = "source string, target double"


@pytest.mark.parametrize("seed", range(25))
def test_route_tokens_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    pools = {
        pool: rng.randint(1, 3)
        for pool in rng.sample(["a", "b", "c", "ab", "bc", "ac"], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pool, source) for pool in pools for source in pool]

    def score_flow(amounts):
        used, received = Counter(), Counter()
        for (pool, source), amount in zip(arcs, amounts, strict=True):
            used[pool] += amount
            received[source] += amount
        is_feasible = (
            min(amounts) >= 0
            and received <= Counter(quotas)
            and all(used[pool] <= 2 * pools[pool] for pool in pools)
        )
        cost = sum(
            -(-(token + 1) * STEPS_PER_PASS // pools[pool])
            for pool in pools
            for token in range(used[pool])
        )
        return is_feasible, used.total(), -cost

    flows = route_tokens(pools, quotas, 2)
    candidate_flows = itertools.product(
        *(range(quotas[source] + 1) for _, source in arcs)
    )
    assert score_flow([flows[pool][source] for pool, source in arcs]) == max(
        map(score_flow, candidate_flows)
    )


def test_shared_documents_are_allocated_to_minimize_repetition(spark):
    patterns = [
        ["web"],
        ["web"],
        ["books", "web", "web"],
        ["books"],
        [None],
        ["code", "law"],
        ["untargeted"],
    ]
    rows = [(n, 10, patterns[n % 7]) for n in range(700)]
    rows += [
        (None, 0, ["web"]),
        (701, None, ["web"]),
        (702, 10, None),
        (703, 10, []),
        (704, 10**9, ["vast"]),
    ] * 2
    target_tokens = {
        "web": 2000.0,
        "books": 2000.0,
        None: 1500.0,
        "code": 700.0,
        "law": 900.0,
        "vast": 9e9,
        "absent": 5.0,
    }
    docs = with_conflicting_columns(create_local_df(spark, rows, DOCS_SCHEMA), "taken")
    targets = create_local_df(spark, target_tokens.items(), TARGETS_SCHEMA)
    mixed = records(mix_sources(docs, targets))

    sampled_tokens = Counter()
    for row in mixed:
        assert row["taken"] == (row["size"] or 0) * len(row["draws"])
        assert len(row["draws"]) <= (
            1 if {"web", "books"} & set(row["sources"] or ()) else 2
        )
        for draw in row["draws"]:
            assert draw["source"] in row["sources"]
            sampled_tokens[draw["source"]] += row["size"]
    assert sampled_tokens == Counter(target_tokens | {"vast": 4 * 10**9, "absent": 0})
    assert len(mixed) == len(rows)
    assert_conflicting_columns_preserved(mixed)
    assert (
        records(mix_sources(docs.repartition(5), targets))
        == mixed
        != records(mix_sources(docs, targets, seed=1))
    )


def test_excess_from_capped_targets_is_redistributed(spark, tmp_path):
    doc_counts = {"Z": 1, "a": 100, "é": 20, None: 79}
    rows = [
        (generate_text(n, 10), None, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ] + [(None, None, "a")]
    documents(spark, [(n, *row) for n, row in enumerate(rows)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    mixed = records(queries.source_mix(spark, str(tmp_path)))
    for source, target in {"Z": 20, "a": 1000, "é": 400, None: 1580}.items():
        source_rows = [row for row in mixed if row["source"] == source]
        assert {(row["source_size"], row["target"]) for row in source_rows} == {
            (10 * doc_counts[source], target)
        }
        assert sum(row["taken"] for row in source_rows) == target
    assert len(mixed) == len(rows)
