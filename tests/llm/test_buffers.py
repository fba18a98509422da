"""Tests that Arrow batches sent to Python stay small, whichever operator runs first in a session."""

import pytest
from pyspark.sql.functions import lit, repeat

from panelcast.llm import language, simhash
from panelcast.llm.batches import limit_buffers
from tests.llm.corpus import create_docs_df

OPERATORS = {
    "language": lambda docs_df: language.identify_language(
        docs_df, language.LanguageModel([], [])
    ),
    "simhash": simhash.add_fingerprint,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_limits_arrow_batch_size(spark, name):
    session = spark.newSession()
    OPERATORS[name](create_docs_df(session, [(1, "A text")]))

    def measure_batches(batches):
        for batch in batches:
            yield batch.from_pydict({"n_bytes": [batch.nbytes]})

    texts_df = session.range(2000, numPartitions=1).select(repeat(lit("word "), 1000))
    batch_sizes = [
        n_bytes
        for (n_bytes,) in texts_df.mapInArrow(measure_batches, "n_bytes long").collect()
    ]
    assert max(batch_sizes) < 2.2e6 and sum(batch_sizes) > 10e6


def test_limit_buffers_preserves_existing_session_config(spark):
    session = spark.newSession()
    config_key = "parquet.hadoop.vectored.io.enabled"
    session.conf.set(config_key, "true")
    limit_buffers(session)
    assert session.conf.get(config_key) == "true"
