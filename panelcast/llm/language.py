"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its longest known n-grams. Each text is assigned the language with the
highest total score.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.batches import (
    ITEMS_PER_SLICE,
    to_struct_array,
    hash_strings,
    limit_buffers,
    map_lists,
    sizes_to_parent_indices,
    concat_ranges,
    broadcast_value,
    sizes_of,
)
from panelcast.llm.rows import extract_fields, pack_columns, unpack_columns
from panelcast.llm.sampling import bounded_sample
from panelcast.llm.text import letter_words

UNDETERMINED = "und"

# Pseudocount for a feature unseen in a language, normalized by the largest language's total count.
_UNSEEN_COUNT = 0.1
_WHOLE_WORD = 0
_SCORES_PER_SLICE = 8_000_000


class FeatureFrequencies(NamedTuple):
    """A sparse table with one entry per observed feature-language pair, sorted by feature hash."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    """Log frequency minus the log frequency of an unseen feature."""


class LanguageModel(NamedTuple):
    """Sorted language names and frequency tables for words (index 0) and n-grams (index n)."""

    languages: list[str]
    frequencies: list[FeatureFrequencies]


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_ngram: int = 4,
    max_texts: int = 20_000,
    max_chars: int = 10_000_000,
) -> LanguageModel:
    """Fit per-language word and n-gram frequencies on a sample balanced across languages.

    The sample is capped at ``max_texts`` distinct, untruncated texts and ``max_chars`` characters,
    which bounds the model size. Rows with a null label or text are ignored.
    """
    limit_buffers(docs.sparkSession)
    labelled = docs.select(
        "doc_id", "text", col(label_col).cast("string").alias("label")
    )
    sample = bounded_sample(labelled, max_texts, max_chars, balance_by=["label"])
    words = sample.select("label", explode(letter_words("text")).alias("word"))
    word_counts = words.groupBy("label", "word").count()

    size = col("size")
    padded = when(size > 1, concat(lit(" "), "word", lit(" "))).otherwise(col("word"))
    starts = sequence(lit(1), length("edged") - size + 1)
    ngrams = transform(starts, lambda start: substring("edged", start, size))
    features = when(size == _WHOLE_WORD, array("word")).when(
        size <= length("edged"), ngrams
    )
    feature_counts = (
        word_counts.withColumn("size", explode(sequence(lit(0), lit(max_ngram))))
        .withColumn("edged", padded)
        .withColumn("feature", explode(features))
        .groupBy("label", "size", xxhash64("feature").alias("feature"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(feature_counts["label"].unique().to_pylist())
    counts_by_size = [
        feature_counts.filter(pc.field("size") == n) for n in range(max_ngram + 1)
    ]
    return LanguageModel(
        languages, [_build_frequencies(counts, languages) for counts in counts_by_size]
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` in [0, 1], using only the text.

    The score is the language's posterior probability times the fraction of words with a known
    feature, so text in an unknown script scores 0. Ties go to the first language by name. Returns
    ``und`` and 0 if the text is null or has no letters, or if the model has no languages.
    """
    limit_buffers(docs.sparkSession)
    get_model = broadcast_value(docs.sparkSession, model)
    prediction = map_lists(
        letter_words("text"),
        lambda words: _predict_languages(words, get_model()),
        "lang_pred string, score double",
        min(ITEMS_PER_SLICE, _SCORES_PER_SLICE // max(len(model.languages), 1)),
    )
    scored_docs = pack_columns(docs).withColumn("verdict", prediction)
    return unpack_columns(
        scored_docs, docs, extract_fields("verdict", "lang_pred", "score")
    )


def _build_frequencies(
    feature_counts: pa.Table, languages: list[str]
) -> FeatureFrequencies:
    features = feature_counts["feature"].to_numpy().view(np.uint64)
    language_ids = pc.index_in(
        feature_counts["label"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = feature_counts["count"].to_numpy()
    totals = np.bincount(language_ids, counts, len(languages))
    gains = np.log(counts / totals[language_ids]) - np.log(
        _UNSEEN_COUNT / totals.max(initial=1)
    )
    order = np.lexsort([language_ids, features])
    return FeatureFrequencies(
        features[order], language_ids[order], gains[order].astype(np.float32)
    )


def _predict_languages(
    word_lists: pa.ListArray, model: LanguageModel
) -> pa.StructArray:
    sizes = sizes_of(word_lists)
    if not model.languages:
        undetermined = pa.repeat(UNDETERMINED, len(sizes))
        return to_struct_array(lang_pred=undetermined, score=np.zeros(len(sizes)))
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    doc_indices = sizes_to_parent_indices(sizes)
    gains = _score_words(words.dictionary.to_pylist(), model)
    totals = np.column_stack(
        [
            np.bincount(doc_indices, lang_gains[codes], len(sizes))
            for lang_gains in gains.T
        ]
    )
    n_known = np.bincount(doc_indices, gains.any(axis=1)[codes], len(sizes))
    posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
    language_ids = np.where(sizes > 0, totals.argmax(axis=1), len(model.languages))
    return to_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(language_ids),
        score=posterior * n_known / np.maximum(sizes, 1),
    )


def _score_words(words: list[str], model: LanguageModel) -> np.ndarray:
    """Return a word-by-language matrix of gains. Words with no known features get all zeros."""
    gains = np.zeros((len(words), len(model.languages)))
    pending = np.arange(len(words))
    for size in [_WHOLE_WORD, *range(len(model.frequencies) - 1, 0, -1)]:
        table = model.frequencies[size]
        features = [_extract_features(words[i], size) for i in pending.tolist()]
        word_indices = np.repeat(pending, np.fromiter(map(len, features), np.int64))
        hashes = hash_strings(
            feature for word_features in features for feature in word_features
        )
        starts = np.searchsorted(table.features, hashes)
        n_entries = np.searchsorted(table.features, hashes, "right") - starts
        n_known = np.bincount(word_indices, n_entries > 0, len(words))
        entries = concat_ranges(starts, n_entries)
        rows = np.repeat(word_indices, n_entries)
        np.add.at(
            gains,
            (rows, table.languages[entries]),
            table.gains[entries] / n_known[rows],
        )
        pending = pending[n_known[pending] == 0]
    return gains


def _extract_features(word: str, size: int) -> list[str]:
    if size == _WHOLE_WORD:
        return [word]
    padded = f" {word} " if size > 1 else word
    return [padded[start : start + size] for start in range(len(padded) - size + 1)]
