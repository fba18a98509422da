"""Synthetic sentences with labelled PII spans, for training when no labelled text is available.

Every value is generated pseudo-randomly from a format pattern; no real personal data is used.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    split,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from panelcast.functions.arrays import record
from panelcast.llm.pii_candidates import NEGATIVE_KEYWORDS, CONTEXT_KEYWORDS

# Character set for each placeholder in a format pattern.
_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "&": string.digits + "ABCDEF",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Formats labelled as PII unless preceded by a negative keyword.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~.org",
        "~~~~## [at] ~~~~.net",
    ),
    "ip": (
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:%%%:%%%%::%%%%",
        "fe80::%%%%:%%%:%%%%",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "0## #### ####",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "^^## #### #### #### #### ##",
        "^^" + "#" * 20,
        "^^## ^^^^ #### #### #### ##",
    ),
    "secret": ("~~~_" + "*" * 36, "~~-" + "*" * 48),
}
# Formats labelled as PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "email": ("~~~~~ at ~~~~~~ dot ~~~",),
    "card": ("#############", "###############"),
    "phone": ("##########", "###########", "### ### ####"),
    "ssn": ("#########", "### ## ####"),
    "secret": ("%" * 32, "%" * 40, "&" * 40, "%" * 64, "*" * 24),
}
# Negative examples: dates, times, amounts, versions, ISBNs, file names, etc.
_NON_PII_FORMATS = (
    "####-##-##",
    "##-##-####",
    "####-##-## ##:##:##",
    "##:##:##",
    "####-####",
    "##",
    "####",
    "######",
    "## ### ###",
    "#,###,###.##",
    "#.################",
    "#.#########",
    "##.#.####.###",
    "978-#-###-#####-#",
    "## ## ## ## ## ## ## ##",
    "#" * 24,
    "~~~~~-~~~~~~-~~~~-~~~~~~-####",
    "~~~~~~~_~~~~~~~~_####_##",
)
_NEUTRAL_PREFIXES = (
    "",
    "It is ",
    "Please note ",
    "see also: ",
    "und dann\n",
    "of ",
    "(",
    '"',
    "= 7 ",
)
_KEYWORD_SEPARATORS = (" ", ": ", ' = "', " number ", " is ", "=")
_SUFFIXES = (
    "",
    ".",
    ", and more",
    " for now",
    "!",
    ")",
    '"',
    "\nNext line",
    " 2 times",
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` deterministic rows, each with a short ``text`` and its PII ``spans``."""
    format_specs = [
        *[
            f"telling|{kind}|{fmt}"
            for kind, formats in _UNAMBIGUOUS_FORMATS.items()
            for fmt in formats
        ],
        *[
            f"doubtful|{kind}|{fmt}"
            for kind, formats in _AMBIGUOUS_FORMATS.items()
            for fmt in formats
        ],
        *[f"harmless||{fmt}" for fmt in _NON_PII_FORMATS],
    ]
    spec = split(_seeded_choice(format_specs, "shape"), r"\|")
    examples = spark.range(count).select(
        "id",
        spec[0].alias("nature"),
        coalesce(
            nullif(spec[1], lit("")), _seeded_choice(list(CONTEXT_KEYWORDS), "kind")
        ).alias("kind"),
        _fill_format(spec[2]).alias("value"),
        _seeded_choice(["plain", "plain", "cue", "counter"], "context").alias(
            "context"
        ),
    )
    context = col("context")
    kind = col("kind")
    category = col("nature")
    context_keyword = coalesce(
        *[
            when(kind == name, _seeded_choice(keywords, "cue"))
            for name, keywords in CONTEXT_KEYWORDS.items()
        ]
    )
    keyword = when(context == "cue", context_keyword).when(
        context == "counter", _seeded_choice(NEGATIVE_KEYWORDS, "cue")
    )
    prefix = coalesce(
        concat(keyword, _seeded_choice(_KEYWORD_SEPARATORS, "link")),
        _seeded_choice(_NEUTRAL_PREFIXES, "lead"),
    )

    is_pii_by_context = (category != "harmless") & (context == "cue")
    is_pii = is_pii_by_context | (category == "telling") & (context == "plain")
    start = length("lead")
    pii_span = record({"kind": kind, "start": start, "end": start + length("value")})
    return examples.withColumn("lead", prefix).select(
        concat("lead", "value", _seeded_choice(_SUFFIXES, "trail")).alias("text"),
        array_compact(array(when(is_pii, pii_span))).alias("spans"),
    )


def _seeded_int(upper_bound: Column | int, salt: Column) -> Column:
    return pmod(xxhash64("id", salt), upper_bound).cast("int")


def _seeded_choice(options: Sequence[str], salt: str) -> Column:
    return lit(list(options))[_seeded_int(len(options), lit(salt))]


def _fill_format(fmt: Column) -> Column:
    alphabets = map_from_arrays(lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values())))

    def sample_char(symbol: Column, position: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
        return substring(alphabet, _seeded_int(length(alphabet), position) + 1, 1)

    return array_join(transform(split(fmt, ""), sample_char), "")
