"""PII detection and redaction using candidate generators and boosted trees.

Generators produce overlapping candidate spans with high recall. Boosted trees score each by format
and context, and a per-kind threshold on the calibrated probability selects the spans to redact. The
trees are compiled to SQL, so a corpus is scanned with built-in functions and without a shuffle.
"""

from codecs import BOM_UTF32_BE
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    encode,
    exists,
    explode,
    expr,
    get,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from panelcast.functions.arrays import expand_struct, let, record
from panelcast.llm import boosted_trees
from panelcast.llm.calibration import fit_sigmoid, sigmoid
from panelcast.llm.pii_candidates import (
    KINDS,
    features,
    kind_index,
    generate_candidates,
)
from panelcast.llm.rows import pack_columns, unpack_columns
from panelcast.llm.spans import gaps, merge_spans, with_running_max_end

_CALIBRATION_FOLDS = 4


class PiiModel(NamedTuple):
    """Boosted trees, sigmoid calibration parameters, and a probability threshold per PII kind."""

    trees: list[boosted_trees.Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def fit_pii_model(
    examples: DataFrame,
    n_trees: int = 40,
    depth: int = 5,
    miss_cost: float = 2.0,
    max_patterns: int = 50_000,
) -> PiiModel:
    """Train a model on rows of ``text`` and ``spans``, an array of ``(kind, start, end)``.

    A candidate is positive if it exactly matches a labelled span. Candidates are aggregated by
    feature vector, and at most ``max_patterns`` groups are sampled. A quarter of the texts is held
    out for calibration and threshold selection, where a false negative costs as much as
    ``miss_cost`` false positives. A kind with no positives in the holdout set is never predicted.
    """
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        same_offsets = (span["start"] == candidate["start"]) & (
            span["end"] == candidate["end"]
        )
        return same_offsets & (span["kind"] == candidate["kind"])

    is_positive = coalesce(exists("spans", matches_candidate), lit(False))
    patterns = (
        examples.select(
            "text",
            "spans",
            explode(generate_candidates(col("text"))).alias("candidate"),
        )
        .filter(~candidate["is_validated"])
        .groupBy(
            candidate["kind"].alias("kind"),
            features(candidate).alias("features"),
            (pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0).alias("is_spare"),
        )
        .agg(
            count_if(is_positive).alias("n_right"),
            count_if(~is_positive).alias("n_wrong"),
        )
        .orderBy(xxhash64("features"), "is_spare")
        .limit(max_patterns)
        .collect()
    )
    if not patterns:
        return PiiModel([0.0], 0.0, 0.0, {})
    kinds, feature_matrix, is_holdout, n_positive, n_negative = map(
        np.array, zip(*patterns, strict=True)
    )
    train_data = [
        column[~is_holdout] for column in (feature_matrix, n_positive, n_negative)
    ]
    trees = boosted_trees.fit_trees(*train_data, n_trees, depth)
    margins = boosted_trees.predict(trees, feature_matrix)
    slope, intercept = fit_sigmoid(
        margins[is_holdout], n_positive[is_holdout], n_negative[is_holdout]
    )
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {}
    for kind in KINDS:
        mask = is_holdout & (kinds == kind)
        if n_positive[mask].any():
            thresholds[kind] = _select_threshold(
                probabilities[mask], n_positive[mask], n_negative[mask], miss_cost
            )
    return PiiModel(trees, slope, intercept, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans`` of ``(kind, start, end, is_validated, score)``, sorted by start and kind.

    Offsets are zero-based, in code points, with exclusive ends. Validated spans are well-formed
    email and IPv4 addresses, card numbers that pass the Luhn check and international phone numbers.
    They are always included with a score of 1, even if they overlap. Spans predicted by the model
    are included unless nested in another span. Null or empty text has no spans.
    """
    margin_sql = (
        f"{model.slope:.17e}D * ({boosted_trees.trees_to_sql(model.trees, 'own')})"
    )
    probabilities_sql = f"transform(features, own -> 1 / (1 + exp(-({margin_sql} + {model.intercept:.17e}D))))"
    thresholds = lit([model.thresholds.get(kind, float("inf")) for kind in KINDS])

    def to_scored_span(candidate: Column, probability: Column) -> Column:
        fields = {
            name: candidate[name] for name in ("kind", "start", "end", "is_validated")
        }
        return record(
            {
                **fields,
                "score": when(candidate["is_validated"], 1.0).otherwise(probability),
            }
        )

    def is_selected(span: Column) -> Column:
        return span["is_validated"] | (
            span["score"] >= thresholds[kind_index(span["kind"]) - 1]
        )

    selected = F.filter(
        zip_with("candidates", expr(probabilities_sql), to_scored_span), is_selected
    )
    annotated = (
        pack_columns(docs)
        .withColumn("candidates", generate_candidates(col("text")))
        .withColumn("features", transform("candidates", features))
        .select(
            "*",
            expand_struct(record({"spans": _sort_spans(_drop_nested_spans(selected))})),
        )
    )
    return unpack_columns(annotated, docs, {"spans": col("spans")})


def redact_pii(docs: DataFrame, model: PiiModel, mask: str = "[REDACTED]") -> DataFrame:
    """Run :func:`find_pii` and replace each merged run of spans in ``text`` with ``mask``.

    Span offsets still refer to the original text. Null text stays null.
    """

    # UTF-32 is fixed-width, so a substring can be sliced without scanning the preceding text.
    def apply_mask(utf32_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            content = substring(
                utf32_bytes, 4 * gap["start"] + 1, 4 * (gap["end"] - gap["start"])
            )
            return decode(concat(lit(BOM_UTF32_BE), content), "UTF-32")

        gap_spans = let(
            merge_spans(span_offsets), lambda merged: gaps(merged, length("text"))
        )
        return array_join(transform(gap_spans, extract_gap), mask)

    span_offsets = transform(
        "spans", lambda span: span.dropFields("kind", "is_validated", "score")
    )
    redacted_text = when(size("spans") > 0, let(encode("text", "UTF-32"), apply_mask))
    redacted = find_pii(pack_columns(docs), model).withColumn(
        "text", coalesce(redacted_text, "text")
    )
    return unpack_columns(redacted, docs, {"spans": col("spans")})


def _select_threshold(
    probabilities: np.ndarray,
    n_positive: np.ndarray,
    n_negative: np.ndarray,
    miss_cost: float,
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    thresholds = np.linspace(0.05, 0.95, 91)
    is_selected = probabilities >= thresholds[:, None]
    costs = is_selected @ n_negative + miss_cost * (~is_selected @ n_positive)
    return float(
        thresholds[np.lexsort([np.abs(thresholds - 1 / (1 + miss_cost)), costs])[0]]
    )


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev_max_end = coalesce(get(max_ends, index - 1), lit(0))
            return span["is_validated"] | (span["end"] > prev_max_end)

        return F.filter(sorted_spans, should_keep)

    def add_sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], -span["score"], span.alias("span"))

    return with_running_max_end(
        sort_array(transform(spans, add_sort_key))["span"], filter_spans
    )


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(span["start"], kind_index(span["kind"]), span.alias("span"))

    return sort_array(transform(spans, add_sort_key))["span"]
