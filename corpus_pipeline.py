"""Pipeline that turns raw documents into token ids for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last preserve the input columns, regardless of name, and empty input gives empty
output. Intermediate results are materialized to the session's shared directory, so losing an
executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from panelcast.llm import contamination, language, lines, queries, simhash
from panelcast.llm.rows import pack_columns, unpack_columns
from panelcast.llm.tables import read_table
from panelcast.sources.storage import coalesce_for_write, materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labelled in ``lang``.

    Null texts and texts without letters are always dropped. If ``lang`` is entirely null, no other
    rows are dropped.
    """
    model = language.fit_language_model(docs)
    scored_df = language.identify_language(pack_columns(docs), model)
    is_known = col("score") >= MIN_LANGUAGE_SCORE
    has_letter = col("text").rlike(r"\p{L}")
    return unpack_columns(
        scored_df.filter(is_known if model.languages else has_letter), docs
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three documents, keeping them only in the last document.

    Recomputes ``n_chars``. Every row is kept, even if all its lines are removed. Null texts stay
    null.
    """
    cleaned_df = unpack_columns(
        lines.drop_shared_lines(pack_columns(docs), lines.build_line_index(docs)), docs
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Repeated rows also count as duplicates, as do all texts without words. Null ids sort last.
    """
    return coalesce_for_write(
        simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Each row is checked on its own text, regardless of its id. Rows with null text are kept.
    """
    flagged_df = contamination.find_contamination(
        pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_columns(flagged_df.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and the decoded text.

    A null text produces no ids.
    """
    return queries.tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the output of the last stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
