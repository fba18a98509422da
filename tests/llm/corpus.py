"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Documents = Sequence[tuple[int | None, str | None]]

# Null ids and texts, blank and very long texts, a duplicate row, and an id with two texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, "A text without an id, which is long enough to have thirteen words in it."),
    (9004, "A row that comes twice, and is long enough to have thirteen words in it."),
    (9004, "A row that comes twice, and is long enough to have thirteen words in it."),
    (9005, "One of two texts under the same id"),
    (9005, "ÉCOLE İstanbul ΣΟΦΟΣ 漢字 😀 no\u00a0break\x00zero\x1fend"),
    (-7, " ".join(f"w{i % 7919}" for i in range(60_000))),
    (9006, "x" * 50_000),
]


def create_docs_df(
    spark: SparkSession, rows: Documents, **extra_columns: Sequence
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows and any extra columns, in up to three partitions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table({**columns, **extra_columns})).coalesce(3)


def generate_random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Sample ``n_words`` words with replacement from a synthetic vocabulary."""
    return [f"v{rng.randrange(vocab_size)}" for _ in range(n_words)]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def cluster_like(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins so tiny tables stay distributed."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
