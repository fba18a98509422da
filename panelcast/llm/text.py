"""Column expressions for tokenizing text into words. Null text yields no words."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    size,
    translate,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Java regexes use a lookup table for listed characters, several times faster than testing ranges.
_ASCII_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_PLAIN_WORD = f"[^{_ASCII_SEPARATORS}]+"
_WHITESPACE_DELIMITED_WORD = r"\S+"
_LETTER_WORD = r"\p{L}[\p{L}\p{M}]{0,63}"


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Extract all non-overlapping matches of a regex, from left to right."""
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace, without normalizing the words."""
    return matches(text, _WHITESPACE_DELIMITED_WORD)


def plain_words(text: Column | str) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lower-casing A to Z."""
    return matches(ascii_lower(text), _PLAIN_WORD)


def split_plain_words(text: str) -> list[str]:
    """Tokenize a Python string the same way as :func:`plain_words`."""
    return re.findall(_PLAIN_WORD, text.encode().lower().decode())


def count_plain_words(text: Column | str) -> Column:
    """Count the :func:`plain_words` in the text."""
    return size(matches(text, _PLAIN_WORD)).cast("long")


def letter_words(text: Column | str) -> Column:
    """Extract lower-cased runs of letters in any script, splitting runs longer than 64 letters."""
    return matches(lower(text), _LETTER_WORD)
