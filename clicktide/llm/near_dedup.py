"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

Each distinct shingle set is indexed by its *tokens*, the (coordinate, value) pairs of its signature. Two sets are
candidates if enough tokens collide, and are linked by an edge if their exact Jaccard similarity meets the threshold.

* **Prefix filtering.** Each set's tokens are sorted by ascending frequency. Candidates must share a token in their
  prefixes, so only those posting lists are scanned, which avoids the long lists produced by boilerplate.
* **Pruning.** Comparing two token lists stops once too few tokens remain to reach the threshold, or if the pair
  shares an earlier posting list. Sets that are already connected are skipped: each list is first probed with its
  representative, the set with the most frequent tokens, which connects duplicate groups in linear time. After that,
  only sets outside the list's largest component probe it. No edge that could merge two components is pruned.

Long posting lists are split into tiles of bounded size, and pairs exist only within the task processing a tile.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    batch_slices,
    concat_ranges,
    mix64,
)
from clicktide.llm.components import find_connected_components, with_root
from clicktide.llm.frames import (
    map_text_column,
    document_key,
    map_groups,
    broadcast_if_small,
    prepare_for_skew_join,
    unwrap_row,
    wrap_row,
)
from clicktide.llm.text import SLICE_BYTES, Texts, byte_lengths
from clicktide.sources.scratch import materialize

# A token's lowest byte stores its coordinate. The highest coordinate is reserved for padding.
_COORDINATE_MASK = 255
_PAIR_BATCH_SIZE = 2**16

# Fixed overhead added to each set's shingle count, so that tiles of short texts are also bounded.
_SET_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Shingles are ``shingle_words`` words long, and sets match if their Jaccard similarity is at least ``percent``.
    The false negative rate is at most ``miss_rate`` at the threshold, and much lower for more similar pairs.
    ``tile_shingles`` is the approximate shingle limit for each side of a tile and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 96
    miss_rate: float = 1e-5
    tile_shingles: int = 2**19

    def __post_init__(self):
        if (
            not 0 < self.coordinates < _COORDINATE_MASK
            or not 0 < self.percent <= 100
            or not self.min_collisions
        ):
            raise ValueError(
                "these coordinates cannot find this similarity with this miss rate"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold whose false negative rate does not exceed ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle length forms
    a single shingle. A text that is null or has no words has no shingles and matches nothing. ``component_id`` is
    the smallest ``doc_id`` in the connected component, with nulls last. All rows with that ID are kept, so duplicate
    rows get identical results. Other columns are ignored. Empty input produces empty output.
    """
    members = _assign_components(docs, config).withColumn(
        "doc_id", F.col("document.doc_id")
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return members.join(prepare_for_skew_join(component_ids), "root").select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`find_near_duplicates` component, preserving all columns.

    Keeps the row with the smallest ``doc_id``, breaking ties by text hash. Texts with no words are always kept.
    """
    members = _assign_components(docs, config).where("n_shingles > 0")
    canonical_key = F.min(F.struct(F.isnull("document.doc_id"), "document"))["document"]
    clusters = (
        members.groupBy("root")
        .agg(canonical_key.alias("first"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    key_counts = (
        members.join(prepare_for_skew_join(clusters), "root")
        .groupBy("document", F.expr("document = first AS wins"))
        .count()
    )
    duplicate_keys = broadcast_if_small(
        key_counts.where("NOT wins OR count > 1").drop("count"), "surplus"
    )

    keyed_docs = docs.select(wrap_row(), document_key())
    deduped_docs = keyed_docs.join(duplicate_keys, "document", "anti")
    if not (repeated_canonical_keys := duplicate_keys.where("wins")).isEmpty():
        deduped_docs = deduped_docs.unionByName(
            keyed_docs.join(repeated_canonical_keys, "document", "semi").dropDuplicates(
                ["document"]
            )
        )
    return unwrap_row(deduped_docs)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and the ``root`` of its connected component."""
    texts = docs.select(document_key(), "text")
    schema = "n_shingles long, digest binary, tokens array<long>"
    signatures = map_text_column(
        texts, "text", lambda chunk: _compute_signatures(chunk, config), schema
    ).drop("text")
    signatures = materialize(
        signatures.withColumn("node", F.monotonically_increasing_id()), "signatures"
    )

    sets = signatures.where("n_shingles > 0")
    duplicate_digests = (
        sets.groupBy("digest")
        .agg(F.min("node").alias("original"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    exact_duplicates = sets.join(
        prepare_for_skew_join(duplicate_digests), "digest"
    ).where("node != original")
    exact_duplicates = broadcast_if_small(
        exact_duplicates.select("node", "original"), "equal-sets"
    )

    ranked_tokens = materialize(
        _rank_tokens(sets.join(exact_duplicates, "node", "anti"), config),
        "ranked-tokens",
    )
    candidate_keys = broadcast_if_small(
        sets.join(ranked_tokens, "node", "semi").select("document", "node"),
        "candidates",
    )
    texts = materialize(
        texts.join(candidate_keys, "document").select("node", "text").distinct(),
        "candidate-texts",
    )

    prefix = F.slice("tokens", 1, F.size("tokens") - config.min_collisions + 1)
    postings = ranked_tokens.select(
        "node", "n_shingles", "typicality", F.posexplode(prefix).alias("place", "list")
    )

    def find_edges(posting_lists: DataFrame) -> DataFrame:
        tiles = _split_into_tiles(materialize(posting_lists, "lists"), config).join(
            ranked_tokens.select("node", "tokens"), "node"
        )
        schema = "tile long, node long, root long, partners array<long>"
        candidates = map_groups(
            tiles, "tile", lambda table: _find_candidates(table, config), schema
        )
        candidates_with_text = candidates.join(texts, "node")
        return map_groups(
            candidates_with_text,
            "tile",
            lambda table: _verify_candidates(table, config),
            "a long, b long",
        )

    roots = find_connected_components(
        find_edges(_merge_lists_by_representative(postings))
    )
    roots = find_connected_components(
        find_edges(_get_unresolved_lists(with_root(postings, roots))).union(roots)
    )
    members = signatures.join(exact_duplicates, "node", "left").withColumn(
        "node", F.coalesce("original", "node")
    )
    return with_root(members, roots).select("document", "n_shingles", "root")


def _rank_tokens(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Sort each set's shared tokens by ascending frequency, dropping sets with too few to match another set."""
    postings = sets.select("node", "n_shingles", F.explode("tokens").alias("token"))
    shared_tokens = postings.groupBy("token").count().where("count > 1")
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    return (
        postings.join(prepare_for_skew_join(shared_tokens), "token")
        .groupBy("node", "n_shingles")
        .agg(sorted_tokens.alias("tokens"), F.sum("count").alias("typicality"))
        .where(F.size("tokens") >= config.min_collisions)
    )


def _merge_lists_by_representative(postings: DataFrame) -> DataFrame:
    """Merge posting lists with the same representative (highest ``typicality``) and mark it as the only probe."""
    representatives = postings.groupBy("list").agg(
        F.max(F.struct("typicality", "node"))["node"].alias("pivot")
    )
    members = (
        postings.join(prepare_for_skew_join(representatives), "list")
        .select("pivot", "node", "n_shingles")
        .distinct()
    )
    return members.selectExpr(
        "pivot AS list",
        "node",
        "n_shingles",
        "node AS root",
        "0 AS place",
        "node = pivot AS is_probe",
    )


def _get_unresolved_lists(postings: DataFrame) -> DataFrame:
    """Return posting lists that still span multiple components, marking sets outside the largest as probes."""
    component_sizes = postings.groupBy("list", "root").count()
    largest_root = F.max(F.struct("count", "root"))["root"].alias("largest")
    unresolved_lists = (
        component_sizes.groupBy("list")
        .agg(largest_root, F.count("*").alias("components"))
        .where("components > 1")
    )
    members = postings.join(prepare_for_skew_join(unresolved_lists), "list")
    return members.selectExpr(
        "list", "node", "n_shingles", "root", "place", "root != largest AS is_probe"
    )


def _split_into_tiles(posting_lists: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Split each posting list into a grid, hash-partitioning probes across rows and all sets across columns."""

    def count_partitions(condition: Column) -> Column:
        weight = F.when(condition, F.col("n_shingles") + _SET_WEIGHT)
        return F.least(F.ceil(F.sum(weight) / config.tile_shingles), F.count(weight))

    grids = posting_lists.groupBy("list").agg(
        count_partitions(F.col("is_probe")).alias("height"),
        count_partitions(F.lit(True)).alias("width"),
    )
    bucketed_postings = posting_lists.join(
        prepare_for_skew_join(grids), "list"
    ).withColumns(
        {
            "own_y": F.pmod(F.xxhash64("node"), "height"),
            "own_x": F.pmod(F.xxhash64("node"), "width"),
        }
    )
    cells_expr = """inline(array_union(
        transform(sequence(0, height - 1), y -> named_struct('y', y, 'x', own_x)),
        transform(IF(is_probe, sequence(0, width - 1), array()), x -> named_struct('y', own_y, 'x', x))))"""
    return bucketed_postings.selectExpr("*", cells_expr).selectExpr(
        "xxhash64(list, y, x) AS tile",
        "is_probe AND y = own_y AS probes_here",
        "x = own_x AS listed_here",
        *posting_lists.drop("list").columns,
    )


def _shingle_sets(texts: pa.Array, shingle_length: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Texts.of(pc.ascii_lower(texts)).words()
    shingle_starts, hashes = words.grams(shingle_length)
    sets = [
        distinct(hashes[start:end])
        for start, end in pairwise(np.searchsorted(shingle_starts, words.offsets))
    ]
    for word_count in range(1, shingle_length):
        text_indices = np.flatnonzero(words.counts == word_count)
        for text_index, shingle in zip(
            text_indices,
            words.hash_phrases(words.offsets[text_indices], word_count)[:, None],
            strict=True,
        ):
            sets[text_index] = shingle
    return sets


def _compute_signatures(texts: pa.Array, config: SimilarityConfig) -> dict:
    sets = _shingle_sets(texts, config.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    coordinates = np.arange(config.coordinates)
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts)
        for multiplier in mix64(coordinates + 1) | 1
    ]
    tokens = np.stack(min_hashes, axis=1).view(np.int64) << 8 | coordinates
    return {
        "n_shingles": sizes,
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ],
        "tokens": pa.ListArray.from_arrays(
            lengths_to_offsets((sizes > 0) * len(coordinates)), tokens.ravel()
        ),
    }


def _find_candidates(tiles: pa.Table, config: SimilarityConfig) -> Iterator[dict]:
    """Count collisions in complete tiles and yield a row per set in any candidate pair, listing each probe's matches."""
    columns = (
        "tile",
        "node",
        "root",
        "n_shingles",
        "place",
        "is_probe",
        "probes_here",
        "listed_here",
    )
    tile, node, root, size, prefix_rank, is_probe, is_probe_side, is_index_side = (
        tiles[name].to_numpy() for name in columns
    )
    lengths = pc.list_value_length(tiles["tokens"]).to_numpy()
    tokens = pc.list_flatten(tiles["tokens"]).to_numpy()
    tokens_by_rank = np.full((config.coordinates, len(tiles)), config.coordinates)
    tokens_by_rank[concat_ranges(0, lengths), lengths_to_segment_ids(lengths)] = tokens
    tokens_by_coordinate = np.full(
        (config.coordinates + 1, len(tiles)), _COORDINATE_MASK
    )
    tokens_by_coordinate[tokens & _COORDINATE_MASK, lengths_to_segment_ids(lengths)] = (
        tokens
    )

    probe_rows = np.flatnonzero(is_probe_side)
    index_rows = np.flatnonzero(is_index_side)
    tile_starts = np.searchsorted(tile[index_rows], tile[probe_rows])
    pair_counts = (
        np.searchsorted(tile[index_rows], tile[probe_rows], side="right") - tile_starts
    )
    candidate_pairs = [np.empty((2, 0), dtype=np.int64)]
    for chunk in batch_slices(pair_counts, _PAIR_BATCH_SIZE):
        a = np.repeat(probe_rows[chunk], pair_counts[chunk])
        b = index_rows[concat_ranges(tile_starts[chunk], pair_counts[chunk])]
        is_candidate = (root[a] != root[b]) & (~is_probe[b] | (node[a] < node[b]))
        is_candidate &= 100 * np.minimum(
            size[a], size[b]
        ) >= config.percent * np.maximum(size[a], size[b])
        mismatch_budget = np.full(len(a), config.coordinates - config.min_collisions)
        for rank, probe_tokens in enumerate(tokens_by_rank):
            a = a[is_candidate]
            b = b[is_candidate]
            mismatch_budget = mismatch_budget[is_candidate]
            token = probe_tokens[a]
            is_collision = tokens_by_coordinate[token & _COORDINATE_MASK, b] == token
            mismatch_budget -= ~is_collision
            is_candidate = np.where(
                is_collision, rank >= prefix_rank[a], mismatch_budget >= 0
            )
        candidate_pairs.append(np.stack([a[is_candidate], b[is_candidate]]))

    a, b = np.concatenate(candidate_pairs, axis=1)
    matches = np.bincount(a, minlength=len(tiles))
    paired_rows = np.flatnonzero(matches + np.bincount(b, minlength=len(tiles)))
    matches = pa.ListArray.from_arrays(
        lengths_to_offsets(matches[paired_rows]), node[b]
    )
    yield {
        "tile": tile[paired_rows],
        "node": node[paired_rows],
        "root": root[paired_rows],
        "partners": matches,
    }


def _verify_candidates(tiles: pa.Table, config: SimilarityConfig) -> Iterator[dict]:
    """Verify candidates by exact Jaccard similarity and link each root to the smallest root it is merged with."""
    for chunk in batch_slices(
        byte_lengths(tiles["text"]), SLICE_BYTES, tiles["tile"].to_numpy()
    ):
        batch = tiles[chunk]
        nodes, first_indices = np.unique(batch["node"].to_numpy(), return_index=True)
        roots = batch["root"].to_numpy()[first_indices]
        sets = _shingle_sets(batch["text"].take(first_indices), config.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        shingles, vocabulary = pd.factorize(np.concatenate(sets))
        in_probe = np.zeros(len(vocabulary), dtype=np.int32)

        components = roots.copy()
        probes = batch.filter(pc.greater(pc.list_value_length(batch["partners"]), 0))
        for a, candidates in zip(
            np.searchsorted(nodes, probes["node"].to_numpy()),
            probes["partners"],
            strict=True,
        ):
            b = np.searchsorted(nodes, candidates.values.to_numpy())
            b = b[components[b] != components[a]]
            probe_shingles = shingles[offsets[a] : offsets[a + 1]]
            in_probe[probe_shingles] = 1
            overlap = np.add.reduceat(
                in_probe[shingles[concat_ranges(offsets[b], sizes[b])]],
                lengths_to_offsets(sizes[b])[:-1],
            )
            in_probe[probe_shingles] = 0
            matches = b[
                100 * overlap >= config.percent * (sizes[a] + sizes[b] - overlap)
            ]
            roots_to_merge = components[np.append(matches, a)]
            components[np.isin(components, roots_to_merge)] = roots_to_merge.min()
        yield {"a": roots, "b": components}
