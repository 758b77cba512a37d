"""Attention-based multiple-instance quality classifier that treats each document as a bag of passages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.arrays import distinct, lengths_to_offsets, concat_ranges
from clicktide.llm.attention import AttentionNetwork, TrainingConfig
from clicktide.llm.frames import map_text_column
from clicktide.llm.text import Texts
from clicktide.sources.scratch import materialize

MAX_DOCUMENTS = 4_000
MAX_BYTES = 16 * 2**20

# Passage features are normalized histograms of byte classes, word lengths and word hashes, plus three scalars.
_BYTE_CLASSES = bytes(
    value if value < 128 else 128 + (value - 128) // 16 for value in range(256)
)
_BYTE_BINS, _LENGTH_BINS, _WORD_BINS = 136, 16, 64
_NUM_FEATURES = _BYTE_BINS + _LENGTH_BINS + _WORD_BINS + 3


@dataclass(frozen=True)
class QualityModel:
    network: AttentionNetwork
    passage_words: int

    def predict(self, texts: pa.Array) -> dict:
        features, passage_counts = extract_passage_features(texts, self.passage_words)
        output = self.network.forward(features, passage_counts)
        # Round away floating-point error in the matrix products so that scores do not depend on batching.
        scores = output.scores.round(9)
        attention = output.attention.round(9)
        return {
            "score": scores,
            "attention": pa.ListArray.from_arrays(
                lengths_to_offsets(passage_counts), attention
            ),
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the ``text`` of ``docs`` and the binary ``label`` of ``labels``, joined on ``doc_id``.

    The network is fitted on a seeded sample of at most ``max_documents`` whole documents. Sampling stops once the
    total text size reaches ``max_bytes``. Null ids and labels are ignored, multiple labels for an id are averaged,
    and rows are deduplicated. With no labelled documents, the model always predicts 0.5.
    """
    sample_key = F.xxhash64("doc_id", F.lit(training.seed))
    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = F.broadcast(
        mean_labels.orderBy(sample_key, "doc_id").limit(max_documents)
    )
    labelled = docs.select("doc_id", F.nvl("text", F.lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    labelled = labelled.select(
        F.xxhash64(sample_key, "text").alias("turn"), "text", "label"
    ).distinct()
    labelled = materialize(labelled, "labelled")

    sizes = (
        labelled.select("turn", F.octet_length("text").alias("bytes"))
        .orderBy("turn")
        .limit(max_documents)
    )
    preceding_bytes = F.sum("bytes").over(Window.orderBy("turn")) - F.col("bytes")
    within_budget = F.broadcast(
        sizes.withColumn("before", preceding_bytes).filter(F.col("before") < max_bytes)
    )

    def featurize(texts: pa.Array) -> dict:
        features, counts = extract_passage_features(texts, passage_words)
        return {
            "passages": pa.ListArray.from_arrays(
                lengths_to_offsets(counts * _NUM_FEATURES), features.ravel()
            )
        }

    bags = map_text_column(
        labelled.join(within_budget, "turn", "semi"),
        "text",
        featurize,
        "passages array<float>",
    )
    bags = bags.drop("text").toArrow().sort_by("turn")
    features = pc.list_flatten(bags["passages"]).to_numpy().reshape(-1, _NUM_FEATURES)
    counts = pc.list_value_length(bags["passages"]).to_numpy() // _NUM_FEATURES
    return QualityModel(
        AttentionNetwork.fit(features, counts, bags["label"].to_numpy(), training),
        passage_words,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full ``text``, and per-passage ``attention`` weights.

    Text that is null or has no words is scored as a single empty passage. Rows are scored independently, so
    identical texts get identical scores. Existing columns with the same names are overwritten.
    """
    return map_text_column(
        docs, "text", model.predict, "score double, attention array<double>"
    )


def extract_passage_features(
    column: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most ``passage_words`` and return their features and count per text."""
    texts = Texts.of(column)
    words = texts.words()
    sizes = np.maximum(-(-words.counts // passage_words), 1)
    offsets = lengths_to_offsets(sizes)
    num_passages = int(sizes.sum())
    passage_ids = (
        offsets[words.owners]
        + concat_ranges(0, words.counts)
        * sizes[words.owners]
        // words.counts[words.owners]
    )
    word_counts = np.bincount(passage_ids, minlength=num_passages)

    byte_offsets = np.append(words.starts, len(texts.data))[
        lengths_to_offsets(word_counts)
    ]
    byte_offsets[offsets] = texts.offsets
    byte_passage_ids = np.repeat(np.arange(num_passages), np.diff(byte_offsets))

    def compute_sqrt_histogram(
        ids: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def compute_repetition_rate(order: int) -> np.ndarray:
        starts, hashes = words.grams(order)
        unique = (
            distinct(passage_ids[starts] << 32 | (hashes >> 32).view(np.int64)) >> 32
        )
        repeats = np.bincount(
            passage_ids[starts], minlength=num_passages
        ) - np.bincount(unique, minlength=num_passages)
        return repeats / np.maximum(word_counts, 1)

    features = [
        compute_sqrt_histogram(
            byte_passage_ids, texts.classes(_BYTE_CLASSES), _BYTE_BINS
        ),
        compute_sqrt_histogram(
            passage_ids,
            np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1,
            _LENGTH_BINS,
        ),
        compute_sqrt_histogram(
            passage_ids, (words.hashes % _WORD_BINS).view(np.int64), _WORD_BINS
        )
        ** 2,
        compute_repetition_rate(1),
        compute_repetition_rate(2),
        word_counts / passage_words,
    ]
    return np.column_stack(features).astype(np.float32), sizes
