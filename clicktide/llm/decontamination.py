"""Detect benchmark contamination in training documents with per-passage BM25 retrieval and an n-gram overlap check.

Items are indexed in chunks. Passages overlap by one chunk length, so a copied chunk is fully contained in a passage.
Documents are only scanned: the index is shipped to the executors, split into shards if it is large.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.arrays import coverage_mask, lengths_to_segment_ids, concat_ranges
from clicktide.llm.frames import (
    map_text_column,
    document_key,
    broadcast_if_small,
    prepare_for_skew_join,
    unwrap_row,
    wrap_row,
)
from clicktide.llm.text import (
    LETTERS_AND_DIGITS,
    WORD_PATTERN,
    Texts,
    Words,
    normalize_texts,
)
from clicktide.llm.wand import BlockMaxIndex
from clicktide.sources.scratch import materialize

SHARD_WORDS = 1_000_000

# Scripts written without spaces between words.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"

_LEAK_SCHEMA = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>"


@dataclass(frozen=True)
class MatchConfig:
    """Retrieval parameters and contamination thresholds.

    A term is ``term_words`` consecutive words. Bigrams work well for copy detection: any passage shares many
    unigrams with a benchmark, but few bigrams. A chunk (sized by ``part_words``) is retrieved if a passage scores at
    least ``min_score`` times the chunk's self-score under BM25 with ``k1`` and ``b``.

    An item's word is covered if it is in an n-gram of ``gram_words`` words found in the retrieved passages. A leak
    must cover ``min_overlap`` of the question or the answer, and either ``min_words`` words or ``min_share`` of
    the whole item. Items shorter than one n-gram never match, as their overlap is indistinguishable from chance.
    """

    passage_words: int = 128
    part_words: int = 32
    term_words: int = 2
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.35
    gram_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 13
    min_share: float = 0.6


def split_questions(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, for benchmarks without separate columns.

    The answer follows the last "Answer:" or question mark. If neither is present, the item is treated as a
    completion task and its last third is the answer.
    """
    text = F.nvl("text", F.lit(""))
    pattern = r"(?is)^(.*(?:\?|\banswer:))\s+(\S.*)$"
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    question_length = F.ceil(F.size(words) * 2 / 3).cast("int")
    fallback_parts = F.slice(words, 1, question_length), F.slice(
        words, question_length + 1, F.size(words)
    )
    qa_columns = (
        F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group)).otherwise(
            F.array_join(part, " ")
        )
        for group, part in enumerate(fallback_parts, start=1)
    )
    return items.select("item_id", *qa_columns).toDF("item_id", "question", "answer")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add ``leaks`` (items found in the full ``text``, with scores and overlaps) and a ``contaminated`` flag.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns. Words are case-insensitive alphanumeric runs, or
    single Chinese, Japanese or Thai characters. Null texts, questions and answers are treated as empty. Nothing is
    flagged if there are no items. All ties are reported, duplicate items are reported once, and duplicate documents
    get identical results. Existing columns with the same names are replaced.

    Each index shard holds about ``shard_words`` words and requires one scan of the documents. BM25 statistics are
    computed over all items, so the result does not depend on the number of shards.
    """
    entries = _build_index_entries(items, config)
    postings = _build_postings(entries, config)
    [(total_terms,)] = entries.agg(F.sum(F.size("terms"))).collect()
    num_shards = max(math.ceil((total_terms or 0) / shard_words), 1)

    def search_shard(shard_id: int) -> DataFrame:
        in_shard = F.pmod(F.xxhash64("entry"), F.lit(num_shards)) == shard_id
        shard = _Shard(
            entries.filter(in_shard).drop("terms").toArrow(),
            postings.filter(in_shard).toArrow(),
            config,
        )
        results = map_text_column(
            docs.select(document_key(), "text"),
            "text",
            shard.find_leaks,
            f"leaks array<{_LEAK_SCHEMA}>",
        )
        return results.select("document", F.explode("leaks").alias("leak"))

    leaks = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    leaks = broadcast_if_small(
        leaks.groupBy("document").agg(
            F.sort_array(F.collect_set("leak")).alias("leaks")
        ),
        "leaks",
    )
    joined = docs.select(wrap_row(), document_key()).join(leaks, "document", "left")
    return unwrap_row(
        joined,
        leaks=F.coalesce("leaks", F.array()),
        contaminated=F.col("leaks").isNotNull(),
    )


def _tokenize(texts: pa.Array) -> Words:
    return Texts.of(
        pc.replace_substring_regex(normalize_texts(texts), _UNSPACED_SCRIPTS, r" \0 ")
    ).words(LETTERS_AND_DIGITS)


def _build_index_entries(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return deduplicated items with their entry ID, text, terms and question length, dropping those without terms."""

    def extract_terms(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        term_starts, hashes = words.grams(config.term_words)
        return {
            "terms": pa.ListArray.from_arrays(
                np.searchsorted(term_starts, words.offsets), hashes.view(np.int64)
            )
        }

    entries = items.select(
        F.col("item_id").cast("long"),
        "question",
        F.concat_ws(" ", "question", "answer").alias("text"),
    )
    entries = map_text_column(
        entries,
        "question",
        lambda texts: {"asked": _tokenize(texts).counts},
        "asked long",
    )
    entries = map_text_column(
        entries.drop("question").distinct(), "text", extract_terms, "terms array<long>"
    ).filter("size(terms) > 0")
    return materialize(
        entries.withColumn("entry", F.monotonically_increasing_id()), "benchmark"
    )


def _build_postings(entries: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute the BM25 weight of each term in each chunk, normalized to sum to 1 per chunk."""
    num_terms = F.size("terms")
    chunks_per_term = F.ceil(num_terms / config.part_words) / num_terms
    terms = entries.select(
        "entry",
        chunks_per_term.alias("rate"),
        F.posexplode("terms").alias("place", "term"),
    )
    term_counts = terms.groupBy(
        "entry", F.floor(F.col("place") * F.col("rate")).alias("part"), "term"
    ).count()
    chunk_window = Window.partitionBy("entry", "part")
    term_counts = materialize(
        term_counts.withColumn("length", F.sum("count").over(chunk_window)),
        "term-counts",
    )

    [(num_chunks, total_terms)] = entries.agg(
        F.sum(F.ceil(num_terms / config.part_words)), F.sum(num_terms)
    ).collect()
    doc_frequencies = term_counts.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p(
        ((num_chunks or 0) - F.col("holders") + 0.5) / (F.col("holders") + 0.5)
    )
    length_norm = config.k1 * (
        1
        - config.b
        + config.b * F.col("length") * (num_chunks or 0) / (total_terms or 1)
    )
    weight = idf * F.col("count") * (config.k1 + 1) / (F.col("count") + length_norm)
    weighted = term_counts.join(
        prepare_for_skew_join(doc_frequencies), "term"
    ).withColumn("weight", weight)
    impact = (F.col("weight") / F.sum("weight").over(chunk_window)).alias("impact")
    return materialize(weighted.select("entry", "part", "term", impact), "postings")


class _Shard:
    """Inverted index and n-gram hashes for a subset of the benchmark items."""

    def __init__(self, entries: pa.Table, postings: pa.Table, config: MatchConfig):
        entries = entries.sort_by("entry")
        self.matching = config
        self.item_ids = entries["item_id"].to_pylist()
        self.asked = entries["asked"].to_numpy()
        words = _tokenize(entries["text"])
        ngram_starts, self.grams = words.grams(config.gram_words)
        self.lengths = words.counts
        self.gram_offsets = np.searchsorted(ngram_starts, words.offsets)

        item_indices = np.searchsorted(
            entries["entry"].to_numpy(), postings["entry"].to_numpy()
        )
        chunk_keys, chunk_ids = np.unique(
            item_indices << 32 | postings["part"].to_numpy(), return_inverse=True
        )
        self.unit_items = chunk_keys >> 32
        self.index = BlockMaxIndex(
            postings["term"].to_numpy(), chunk_ids, postings["impact"].to_numpy()
        )

    def find_leaks(self, texts: pa.Array) -> dict:
        words = _tokenize(texts)
        text_indices, starts, ends = self._passages(words)
        positions, terms = words.grams(self.matching.term_words)
        term_ids = self.index.vocabulary.get_indexer(terms.view(np.int64))
        positions = positions[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        offsets = np.searchsorted(positions, starts)
        counts = np.searchsorted(positions, ends) - offsets
        hits = self.index.search(
            lengths_to_segment_ids(counts),
            term_ids[concat_ranges(offsets, counts)],
            self.matching.min_score,
        )

        candidates = defaultdict(list)
        for passage, chunk_id, score in zip(*hits, strict=True):
            candidates[text_indices[passage], self.unit_items[chunk_id]].append(
                (passage, score)
            )
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), matches in candidates.items():
            passages = sorted({passage for passage, _ in matches})
            ngram_starts = concat_ranges(
                starts[passages], ends[passages] - starts[passages]
            )
            ngram_starts = ngram_starts[
                ngram_starts + self.matching.gram_words <= words.offsets[text_idx + 1]
            ]
            if overlaps := self._verify(
                item_idx, words.hash_phrases(ngram_starts, self.matching.gram_words)
            ):
                best_score = round(min(max(score for _, score in matches), 1.0), 4)
                leaks[text_idx].append((self.item_ids[item_idx], best_score, *overlaps))
        return {"leaks": leaks}

    def _passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and exclusive end word offsets of each passage."""
        length = self.matching.passage_words
        overlap = self.matching.part_words
        passage_counts = np.maximum(
            -((overlap - words.counts) // (length - overlap)), 1
        )
        text_indices = lengths_to_segment_ids(passage_counts)
        starts = words.offsets[text_indices] + (length - overlap) * concat_ranges(
            0, passage_counts
        )
        return (
            text_indices,
            starts,
            np.minimum(starts + length, words.offsets[text_indices + 1]),
        )

    def _verify(
        self, item_idx: int, passage_ngrams: np.ndarray
    ) -> tuple[float, float] | None:
        """Return an item's question and answer overlap ratios, or None if the leak thresholds are not met."""
        config = self.matching
        match_starts = np.flatnonzero(
            np.isin(
                self.grams[
                    self.gram_offsets[item_idx] : self.gram_offsets[item_idx + 1]
                ],
                passage_ngrams,
            )
        )
        is_covered = coverage_mask(
            self.lengths[item_idx], match_starts, match_starts + config.gram_words
        )
        overlaps = tuple(
            mask.sum() / max(len(mask), 1)
            for mask in np.split(is_covered, [self.asked[item_idx]])
        )
        has_min_coverage = is_covered.sum() >= min(
            config.min_words, config.min_share * len(is_covered)
        )
        return (
            overlaps
            if has_min_coverage and max(overlaps) >= config.min_overlap
            else None
        )
