"""Rule-based quality filtering using text metrics and the likelihood ratio of trusted text to the raw corpus.

For the hashed n-gram models see Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import coverage_mask, mix64
from clicktide.llm.frames import Batches, map_text_column, map_batches
from clicktide.llm.text import (
    NON_NEWLINE,
    WORDS_AND_PUNCTUATION,
    Texts,
    Words,
    text_slices,
)

NUM_BUCKETS = 2**16

_NGRAM_ORDERS = (1, 2)
_SYMBOLS = bytes(value in b"#*$%&|<>" for value in range(256))
_CONTINUATION_BYTES = bytes(value & 0xC0 == 0x80 for value in range(256))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityThresholds:
    """Filter thresholds. ``min_log_ratio`` is in nats per n-gram, where 0 means equally likely in both corpora."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.5


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    smoothing: float = 2.0,
) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's probability in ``trusted`` to its probability in ``raw``.

    Tokens are case-sensitive words and runs of punctuation. Unigrams and bigrams are counted over all texts, and
    the result has one row of ``num_buckets`` for each order. Trigrams of identical tokens are also counted, in a
    single shared bucket, because individually they are too rare to distinguish repetitive text from prose.

    Both multinomials are scaled to the smaller total before ``smoothing`` is added, so that rare n-grams are not
    biased towards either corpus. If either corpus has no words, all log ratios are 0.
    """
    counts = np.stack(
        [_count_ngrams(trusted, num_buckets), _count_ngrams(raw, num_buckets)]
    )
    totals = counts.sum(axis=2, keepdims=True)
    log_trusted, log_raw = np.log(
        counts * (totals.min(axis=0) / np.maximum(totals, 1)) + smoothing
    )
    return log_trusted - log_raw


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics over each full ``text`` and flag passing rows as ``kept``.

    Adds ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words), ``n_symbols`` (occurrences
    of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in
    windows that occur more than once in the text) and ``log_ratio`` (the mean over its n-grams). ``base_failed``
    flags texts that are too short or repetitive. The rest are kept if ``log_ratio`` is at or above the threshold.

    Null text is treated as empty, gets 0 for every metric and fails. Rows are evaluated independently, and existing
    columns with the same names are overwritten.
    """

    def compute_metrics(column: pa.Array) -> dict:
        texts = Texts.of(column)
        return _compute_text_metrics(texts, rules.window_words) | {
            "log_ratio": _mean_log_ratios(texts, log_ratios)
        }

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        map_text_column(docs, "text", compute_metrics, _METRICS_SCHEMA)
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
    )


def _compute_text_metrics(texts: Texts, window_words: int) -> dict:
    words = texts.words()
    lines = texts.words(NON_NEWLINE)
    word_bytes = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate_line = pd.Index(lines.hashes + mix64(lines.owners)).duplicated()

    starts, window_hashes = words.grams(window_words)
    starts = starts[
        pd.Index(window_hashes + mix64(words.owners[starts])).duplicated(keep=False)
    ]
    in_repeated_window = coverage_mask(len(words), starts, starts + window_words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - texts.count(_CONTINUATION_BYTES),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": np.bincount(
            lines.owners[has_word & is_duplicate_line], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            words.owners[in_repeated_window], minlength=len(texts)
        ),
    }


def _hash_ngrams(texts: Texts, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's text index and its flat index into the log-ratio table."""
    tokens = texts.words(WORDS_AND_PUNCTUATION)
    ngrams = [tokens.grams(order) for order in _NGRAM_ORDERS]
    buckets = [
        (hashes % num_buckets).view(np.int64) + row * num_buckets
        for row, (_, hashes) in enumerate(ngrams)
    ]
    text_indices = [tokens.owners[starts] for starts, _ in ngrams]
    triples = _find_triple_repeats(tokens)
    return np.concatenate([*text_indices, triples]), np.concatenate(
        [*buckets, np.full(len(triples), num_buckets)]
    )


def _find_triple_repeats(tokens: Words) -> np.ndarray:
    """Return the text index of each occurrence of three consecutive identical tokens."""
    equals_next = tokens.hashes[1:] == tokens.hashes[:-1]
    starts = np.flatnonzero(equals_next[1:] & equals_next[:-1])
    text_indices = tokens.owners[starts]
    return text_indices[text_indices == tokens.owners[starts + 2]]


def _mean_log_ratios(texts: Texts, log_ratios: np.ndarray) -> np.ndarray:
    text_indices, buckets = _hash_ngrams(texts, log_ratios.shape[1])
    totals = np.bincount(text_indices, log_ratios.ravel()[buckets], len(texts))
    return totals / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)


def _count_ngrams(docs: DataFrame, num_buckets: int) -> np.ndarray:
    size = len(_NGRAM_ORDERS) * num_buckets

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams(Texts.of(texts), num_buckets)[1], minlength=size
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        docs.select("text"), count_partition, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), size
    ).reshape(-1, num_buckets)
