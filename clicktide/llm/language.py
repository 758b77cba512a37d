"""Word-based language identification, backing off to progressively shorter character n-grams for unseen words.

See Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.arrays import lengths_to_segment_ids, concat_ranges, run_starts
from clicktide.llm.frames import (
    Batches,
    map_text_column,
    map_batches,
    broadcast_if_small,
)
from clicktide.llm.text import LETTERS, Texts, Words, normalize_texts, text_slices
from clicktide.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ENTRIES = 10_000_000

# Order 0 denotes whole-word features; order n denotes character n-grams.
_WORD_FEATURE_ORDER = 0


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language matrix of gains: log frequencies relative to an unseen feature.

    The entries for ``features[i]`` span ``offsets[i]`` to ``offsets[i + 1]``. Languages are sorted by training
    word count, descending.
    """

    languages: list[str]
    longest_gram: int
    features: pd.Index
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = _tokenize(texts)
        word_ids, hashes, vocabulary = _build_vocabulary(words)
        totals = [
            np.bincount(words.owners, gains[word_ids], len(texts))
            for gains in self._score(hashes, vocabulary).T
        ]
        means = np.stack(totals, axis=1) / np.maximum(words.counts, 1)[:, None]
        confidence = 1 / np.exp(means - means.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, dtype=object)[means.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": confidence * has_letter,
        }

    def _score(self, hashes: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's gain per language, backing off until one of its features is found in the model."""
        gains, is_known = self._mean_gains(np.arange(len(hashes)), hashes, len(hashes))
        unseen_ids = np.flatnonzero(~is_known)
        for order in range(self.longest_gram, 0, -1):
            gains[unseen_ids], is_known = self._mean_gains(
                *_char_ngrams(vocabulary.take(unseen_ids), order), len(unseen_ids)
            )
            unseen_ids = unseen_ids[~is_known]
        return gains

    def _mean_gains(
        self, word_ids: np.ndarray, features: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains over its known features, and a mask of words with any known feature."""
        feature_ids = self.features.get_indexer(features.view(np.int64))
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        entry_counts = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
        entries = concat_ranges(self.offsets[feature_ids], entry_counts)
        num_languages = len(self.languages)
        flat_indices = (
            np.repeat(word_ids, entry_counts) * num_languages
            + self.entry_languages[entries]
        )
        totals = np.bincount(
            flat_indices, self.entry_gains[entries], num_words * num_languages
        ).reshape(num_words, num_languages)
        known_counts = np.bincount(word_ids, minlength=num_words)
        return totals / np.maximum(known_counts, 1)[:, None], known_counts > 0


def fit_language_model(
    docs: DataFrame, max_ngram_length: int = 4, max_entries: int = MAX_ENTRIES
) -> LanguageModel:
    """Fit a model on the word and character n-gram counts of every ``text`` with a non-null ``lang``.

    Words are lowercased runs of letters. Rows are not deduplicated. A feature is kept if its relative frequency
    within its language and order reaches a threshold, chosen so that the model cannot exceed ``max_entries``.
    """
    labelled_docs = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    word_counts = map_batches(
        labelled_docs, _count_words, "lang string, word string, count long"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    schema = "lang string, order long, feature long, count long"
    counts = map_batches(
        word_counts, lambda batches: _count_features(batches, max_ngram_length), schema
    )
    counts = materialize(
        counts.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count")),
        "features",
    )

    totals = broadcast_if_small(
        counts.groupBy("lang", "order").agg(F.sum("count").alias("total")),
        "feature-totals",
    )
    word_totals = sorted(
        totals.where(F.col("order") == _WORD_FEATURE_ORDER).collect(),
        key=lambda row: (-row.total, row.lang),
    )
    languages = [row.lang for row in word_totals]
    min_frequency = max(len(languages), 1) * (max_ngram_length + 1) / max_entries
    frequencies = counts.join(totals, ["lang", "order"]).withColumn(
        "share", F.col("count") / F.col("total")
    )
    gain = F.log(F.col("share") / (min_frequency / 4)).cast("float").alias("gain")
    entries = (
        frequencies.where(F.col("share") >= min_frequency)
        .select("feature", "lang", gain)
        .toArrow()
        .sort_by("feature")
    )

    features = entries["feature"].to_numpy()
    feature_starts = run_starts(features)
    language_ids = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    offsets = np.append(feature_starts, len(features))
    return LanguageModel(
        languages,
        max_ngram_length,
        pd.Index(features[feature_starts]),
        offsets,
        language_ids,
        entries["gain"].to_numpy(),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean word score over ``text``, and a confidence ``score``.

    The score is that language's softmax probability over the mean scores, so it does not grow with text length and
    is low for mixed or unfamiliar text. Ties go to the language with the most training words. The result is ``und``
    with score 0 if the text is null or has no letters, or if the model was fitted on no words. Rows are scored
    independently, and the output columns replace existing columns with the same names.
    """
    return map_text_column(
        docs, "text", model.predict, "lang_pred string, score double"
    )


def _tokenize(texts: pa.Array) -> Words:
    return Texts.of(normalize_texts(texts)).words(LETTERS)


def _build_vocabulary(words: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's vocabulary ID, along with the hashes and strings of the distinct words."""
    word_ids, hashes = pd.factorize(words.hashes)
    word_positions = np.empty(len(hashes), dtype=np.int64)
    word_positions[word_ids] = np.arange(len(words))
    return (
        word_ids,
        hashes,
        words.texts.cut(words.starts[word_positions], words.ends[word_positions]).cast(
            pa.string()
        ),
    )


def _char_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ID and hash of each character n-gram of length ``order`` in the space-padded words."""
    padded = Texts.of(pc.binary_join_element_wise("", words.cast(pa.string()), "", " "))
    char_offsets = np.append(
        np.flatnonzero(padded.codes & 0xC0 != 0x80), len(padded.data)
    )
    word_bounds = np.searchsorted(char_offsets, padded.offsets)
    ngram_counts = np.maximum(np.diff(word_bounds) - order + 1, 0)
    word_ids = lengths_to_segment_ids(ngram_counts)
    starts = concat_ranges(word_bounds[:-1], ngram_counts)
    if order == 1:
        is_letter = padded.codes[char_offsets[starts]] != ord(" ")
        word_ids = word_ids[is_letter]
        starts = starts[is_letter]
    return (
        word_ids,
        padded.hash_spans(char_offsets[starts], char_offsets[starts + order]) + order,
    )


def _split_by_language(batches: Batches) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Batches) -> Batches:
    for language, batch in _split_by_language(batches):
        partial_counts = []
        for texts in text_slices(batch["text"]):
            word_ids, _, vocabulary = _build_vocabulary(_tokenize(texts))
            partial_counts.append(
                pa.table({"word": vocabulary, "count": np.bincount(word_ids)})
            )
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        columns = {
            "lang": pa.repeat(language, len(totals)),
            "word": totals["word"],
            "count": totals["count_sum"],
        }
        yield from pa.table(columns).to_batches()


def _count_features(batches: Batches, max_ngram_length: int) -> Batches:
    for language, batch in _split_by_language(batches):
        words = Texts.of(batch["word"])
        counts = batch["count"].to_numpy()
        features_by_order = {
            _WORD_FEATURE_ORDER: (
                np.arange(len(words)),
                words.hash_spans(words.offsets[:-1], words.offsets[1:]),
            )
        }
        features_by_order |= {
            order: _char_ngrams(batch["word"], order)
            for order in range(1, max_ngram_length + 1)
        }
        for order, (word_ids, hashes) in features_by_order.items():
            feature_ids, features = pd.factorize(hashes.view(np.int64))
            totals = np.bincount(feature_ids, counts[word_ids]).astype(np.int64)
            labels = {
                "lang": pa.repeat(language, len(features)),
                "order": np.full(len(features), order),
            }
            yield pa.record_batch({**labels, "feature": features, "count": totals})
