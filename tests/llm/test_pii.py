"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from panelcast.llm import pii, queries
from panelcast.llm.pii_examples import generate_synthetic_examples
from panelcast.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_docs_df,
    get_physical_plan,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(generate_synthetic_examples(spark))


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_validated_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_validated_spans_match_reference_patterns(spark, model):
    rng = random.Random(1)
    fragments = [*"@.+- _()a1😀é\n", "x@y.z", "1.2.3.4", "256", "007", "+1 555"]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += ["a@b.c_d@e.f", "1 " * 20_000, "a@b" + ".c" * 20_000, "é 10.0.0.1 " * 1000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = pii.find_pii(
        create_docs_df(spark, rows, candidates=[1] * len(rows)), model
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    result_rows = result_df.collect()
    assert to_multiset(row[:3] for row in result_rows) == to_multiset(
        (*row, 1) for row in rows
    )
    for row in result_rows:
        assert [
            span[:3] for span in row.spans if span.is_validated
        ] == find_validated_spans(row.text)


def test_redaction_depends_on_context(spark, model):
    expected = {
        "😀 ann@example.com,\ufeff 10.0.0.1": "😀 *,\ufeff *",
        "paid with 4111111111111112 today": "paid with * today",
        "both 4111111111111111 5500005555555559 work": "both * * work",
        "order number 4111111111111112": "order number 4111111111111112",
        "call 2025550143": "call *",
        "at 2025550143 seconds": "at 2025550143 seconds",
        "or (202) 555-0143.": "or *.",
        "ann [at] example [dot] com": "*",
        f'token = "{"0f" * 20}"': 'token = "*"',
        f"commit {'0f' * 20}": f"commit {'0f' * 20}",
        "2024-01-15 at 12:30:45 we sold 1,234,567": "2024-01-15 at 12:30:45 we sold 1,234,567",
        "+12025550143@example.com": "*",
        "": "",
        None: None,
    }
    redacted_df = pii.redact_pii(
        create_docs_df(spark, list(enumerate(expected))), model, mask="*"
    )
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_detects_pii_in_held_out_examples(spark, model):
    held_out_df = (
        generate_synthetic_examples(spark, 7000)
        .offset(6000)
        .withColumnRenamed("spans", "truth")
    )
    predictions = pii.find_pii(
        held_out_df.withColumn("doc_id", lit(1)), model
    ).collect()
    is_correct = [
        [span[:3] for span in row.spans] == [span[:] for span in row.truth]
        for row in predictions
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_untrained_model_detects_only_validated_spans(spark):
    untrained_model = pii.fit_pii_model(generate_synthetic_examples(spark, 0))
    result_df = pii.find_pii(
        create_docs_df(spark, [(1, "card 4111111111111112 of a@b.cd")]), untrained_model
    )
    assert [span.kind for span in result_df.first().spans] == ["email"]
    assert pii.find_pii(create_docs_df(spark, []), untrained_model).collect() == []


def test_query_counts_and_hashes_validated_spans(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.pii_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_validated_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans
