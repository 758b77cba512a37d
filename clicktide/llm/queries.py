"""Queries that run each corpus operator on its full table with production settings, plus SQL where expressible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import recipe
from clicktide.llm.credentials import STRONG_PATTERNS, find_secrets
from clicktide.llm.decontamination import find_contamination
from clicktide.llm.extraction import extract_main_text
from clicktide.llm.frames import broadcast_if_small
from clicktide.llm.language import fit_language_model, identify_languages
from clicktide.llm.near_dedup import find_near_duplicates
from clicktide.llm.pii import replace_personal_data
from clicktide.llm.quality_classifier import fit_quality_model, score_quality
from clicktide.llm.quality_rules import apply_quality_rules, fit_log_ratios
from clicktide.llm.substring_dedup import remove_repeated_substrings
from clicktide.llm.tables import read_corpus_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights 3, 1, 2, ... and a budget of 150% of all words."""
    mixed = recipe.standard_mix(
        _read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        F.size("draws").alias("copies"),
    )


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding a third of the documents out of training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .withColumnRenamed("quality", "label")
    )
    scored = score_quality(docs, fit_quality_model(docs, labels))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out,
        "score",
        predicted,
        F.size("attention").alias("n_passages"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the strong-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda span: span.linked))
        .cast("long")
        .alias("n_linked"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len([value FOR value IN regexp_extract_all(
        body, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
    ) IF len(value) >= 6]) AS n_assign,
    len([found FOR found IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF len(found) >= 20]) AS n_access,
    len([found FOR found IN regexp_extract_all(body, '[0-9a-f]+') IF len(found) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return removal counts and a digest of the rest."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 75% Jaccard similarity on five-word shingles."""
    return find_near_duplicates(_read_documents(spark, data_dir))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[place + 1:place + 5], ' ') FOR place IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, relative) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links ON one = relative
)
SELECT doc_id, n_shingles, min(relative) AS component_id, doc_id = min(relative) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and filter result, using texts labelled good and not toxic as the trusted set."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    trusted_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    trusted = docs.join(
        broadcast_if_small(trusted_labels.select("doc_id"), "trusted"), "doc_id", "semi"
    )
    evaluated = apply_quality_rules(docs, fit_log_ratios(trusted, docs))
    return evaluated.select(*evaluated.drop("text", "log_ratio").columns, "log_ratio")


TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place,
        list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS phrase
    FROM placed
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(phrase) = 8 QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS in_repeats FROM repeated, range(8) steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(in_repeats, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum question and answer overlap."""
    docs = _read_documents(spark, data_dir)
    overlap_fields = ("question_overlap", "answer_overlap")
    return find_contamination(docs, recipe.benchmark_items(spark, data_dir)).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        *(
            F.nvl(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
            for name in overlap_fields
        ),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymized = replace_personal_data(docs, recipe.get_surrogate_key(spark))
    return pseudonymized.select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Flag documents in the holdout fold, assigned by the CRC32 of ``doc_id``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
