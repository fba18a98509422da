"""Candidate span generation and feature extraction for PII detection.

Patterns use possessive quantifiers and only start at the boundary of a character run, so they match
in linear time without stack growth on any input.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    coalesce,
    flatten,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    translate,
    when,
)

from panelcast.functions.arrays import let, record
from panelcast.llm.spans import prefix_scan
from panelcast.llm.text import matches

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "portable"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "secret", "password", "key", "bearer"),
}
KINDS = tuple(CONTEXT_KEYWORDS)
# Keywords that typically precede non-sensitive numbers and codes.
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "version",
    "commit",
    "checksum",
    "ticket",
)

_CONTEXT_CHARS = 32
_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in a string pass the Luhn checksum."""

    def to_luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, digit).otherwise(doubled).cast("int")

    terms = transform(reverse(matches(value, "[0-9]")), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: (acc + x) % 10) == 0


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$")


def _is_card(value: Column) -> Column:
    return length(_extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


class CandidateGenerator(NamedTuple):
    """A regex that generates candidate spans. Matches that pass ``validate`` bypass the model."""

    kind: str
    pattern: str
    validate: Callable[[Column], Column] = lambda value: lit(False)


# Generators are keyed by a cheap prefilter regex; if it does not match, neither can they.
GENERATORS = {
    "@": [
        CandidateGenerator(
            "email",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda value: lit(True),
        )
    ],
    r"[\[(]at[\])]| dot ": [
        CandidateGenerator(
            "email",
            r"(?<![\w.])[\w.]{1,64}+(?: ?[\[(]at[\])] ?| at (?=[\w-]{1,63}+ dot ))[\w-]{1,63}+"
            r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z][\w-]{1,62}+){1,4}",
        )
    ],
    "[0-9]": [
        CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
        CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
        CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
        CandidateGenerator(
            "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
        ),
        CandidateGenerator(
            "card",
            r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4} \d{6} \d{5})(?!\d)",
        ),
        CandidateGenerator(
            "phone",
            r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)\d{3,4}[ .-]?\d{4}(?!\d)",
        ),
        CandidateGenerator("ssn", r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)"),
        CandidateGenerator(
            "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
        ),
        CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+"),
    ],
}


def generate_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. Candidates may overlap.

    Each has a ``kind``, ``start`` and ``end`` offsets in code points, the matched ``value``, the
    context ``before`` and ``after`` it, and ``is_validated``.
    """
    prefiltered = [
        when(
            text.rlike(prefilter),
            array(*[_find_matches(text, generator) for generator in generators]),
        )
        for prefilter, generators in GENERATORS.items()
    ]
    findings = array_compact(flatten(array_compact(array(*prefiltered))))
    return flatten(transform(findings, _matches_to_candidates))


def kind_index(kind: Column) -> Column:
    """Return the one-based index of ``kind`` in ``KINDS``."""
    return array_position(lit(list(KINDS)), kind)


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an integer array."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}}).{{0,16}}$"
        )

    digit_run_lengths = transform(matches(value, "[0-9]+"), lambda run: length(run))
    has_kind_keyword = coalesce(
        *[when(kind == name, is_preceded_by(CONTEXT_KEYWORDS[name])) for name in KINDS]
    )
    feature_columns = [
        *[kind == name for name in KINDS],
        length(value),
        count_matches("[0-9]"),
        count_matches("[a-z]"),
        count_matches("[A-Z]"),
        count_matches("[G-Zg-z]"),
        *[
            count_matches(pattern)
            for pattern in (" ", "-", r"\.", ":", r"[(\[]", r"^\+")
        ],
        size(digit_run_lengths),
        array_min(digit_run_lengths),
        array_max(digit_run_lengths),
        passes_luhn(value),
        has_kind_keyword,
        is_preceded_by(NEGATIVE_KEYWORDS),
        before.rlike(r"(?:[\p{L}\d_+(]|\d[.,:-]|\) )\z"),
        after.rlike(r"^(?:[\p{L}\d_]|[.,:-]\d)"),
        before.rlike(r"\d \z") | after.rlike(r"^ \d"),
    ]
    return array(
        *[coalesce(feature.cast("int"), lit(0)) for feature in feature_columns]
    )


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches, validity flags and surrounding gaps, or null if none match."""

    def build_finding(values: Column) -> Column:
        fields = {
            "kind": lit(generator.kind),
            "values": values,
            "are_valid": transform(values, generator.validate),
            "gaps": split(text, generator.pattern),
        }
        return when(size(values) > 0, record(fields))

    return let(matches(text, generator.pattern), build_finding)


def _matches_to_candidates(finding: Column) -> Column:
    """Convert matches to candidates, deriving offsets from cumulative match and gap lengths."""
    values, gaps = finding["values"], finding["gaps"]

    def build_candidate(end: Column, index: Column) -> Column:
        return record(
            {
                "kind": finding["kind"],
                "start": end - length(values[index]),
                "end": end,
                "value": values[index],
                "before": right(gaps[index], lit(_CONTEXT_CHARS)),
                "after": left(gaps[index + 1], lit(_CONTEXT_CHARS)),
                "is_validated": finding["are_valid"][index],
            }
        )

    offset_deltas = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    return transform(prefix_scan(offset_deltas, add), build_candidate)
