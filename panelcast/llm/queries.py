"""Predefined queries over a directory of corpus tables, each taking ``(spark, data_dir)``.

Each query applies an operator to a whole table and reports counts and SHA-256 digests instead of
long texts, so that results can be compared cheaply across runs or systems.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
    transform,
)

from panelcast.llm import (
    bpe,
    contamination,
    language,
    licenses,
    lines,
    neighbours,
    pii,
    pii_examples,
    simhash,
    substrings,
    toxicity,
)
from panelcast.llm.license_templates import KEY_PHRASES
from panelcast.llm.tables import read_table
from panelcast.llm.text import or_empty

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the validated spans, then all spans.

    Spans are formatted as ``kind:start:end`` and joined by commas.
    """
    model = pii.fit_pii_model(pii_examples.generate_synthetic_examples(spark))
    detections = pii.find_pii(read_table(spark, data_dir, "documents"), model)
    validated = F.filter("spans", lambda span: span["is_validated"])

    def count_validated(kind: str) -> Column:
        return size(F.filter(validated, lambda span: span["kind"] == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return detections.select(
        "doc_id",
        *[
            count_validated(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        _sha256(format_spans(validated)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop("ids")


def tokenize_documents(
    docs: DataFrame, vocab_path: str | Path | None = None
) -> DataFrame:
    """Return each document's token ids along with the columns of :func:`bpe_round_trip`.

    ``vocab_path`` is a BPE rank file, by default the one in the ``TOKENIZER_DIR`` directory.
    """
    ranks = bpe.load_ranks(
        vocab_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return bpe.encode(docs, ranks, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
        "ids",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word sequences found in an earlier document."""
    deduplicated = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    digest = _sha256(col("kept_text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after keeping lines shared by 3+ documents only in the last one."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = lines.drop_shared_lines(docs, lines.build_line_index(docs))
    digest = _sha256(or_empty("text")).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark items, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids_csv).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and where any of the three key phrases occur."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    phrase_names = [template.name for template in KEY_PHRASES]
    phrases = F.filter("matches", lambda match: match["template"].isin(phrase_names))
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["start"]).cast("long").alias("first_word"),
        array_max(phrases["start"]).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(phrases["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity_model(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, by cosine, of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_vector_index(vectors)
    return neighbours.search(index, vectors.filter("vec_id % 50 = 0"), k=5)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(content: Column) -> Column:
    return sha2(content, 256)
