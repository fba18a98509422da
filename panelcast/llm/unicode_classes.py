"""Regex letter and number classes that do not depend on the Java version Spark runs on.

Java 17 supports Unicode 13 and does not recognize the thousands of characters added since as
letters or numbers. Arrow ships its own, newer Unicode tables.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, regexp_replace

_CLASSES = {r"\p{L}": pc.utf8_is_alpha, r"\p{N}": pc.utf8_is_numeric}
_UNASSIGNED = r"\p{Cn}"
_SURROGATES = range(0xD800, 0xE000)


def expand_unicode_classes(spark: SparkSession, pattern: str) -> str:
    r"""Enable Java's Unicode mode and extend ``\p{L}`` and ``\p{N}`` to cover Arrow's tables."""
    code_points = np.r_[1 : _SURROGATES.start, _SURROGATES.stop : sys.maxunicode + 1]
    characters = pa.array(code_points.astype(np.uint32).view("U1"))
    for char_class, is_member in _CLASSES.items():
        members = "".join(characters.filter(is_member(characters)).to_pylist())
        unknown_to_java = regexp_replace(lit(members), f"{char_class}+", "")
        (missing_chars,) = (
            spark.range(1, numPartitions=1)
            .select(unknown_to_java.alias("newer"))
            .first()
        )
        if missing_chars:
            # Intersect with the unassigned class so all other characters skip the range checks.
            pattern = pattern.replace(
                char_class,
                f"[{char_class}[{_UNASSIGNED}&&[{_to_regex_ranges(missing_chars)}]]]",
            )
    return f"(?U){pattern}"


def _to_regex_ranges(sorted_chars: str) -> str:
    code_points = np.fromiter(map(ord, sorted_chars), np.int64)
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
