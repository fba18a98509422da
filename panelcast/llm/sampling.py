"""Training samples with a bounded size, regardless of the corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, shiftrightunsigned, xxhash64


def bounded_sample(
    docs: DataFrame, max_rows: int, max_chars: int, balance_by: Sequence[str] = ()
) -> DataFrame:
    """Sample distinct pairs of ``label`` and full ``text``, each with its smallest ``doc_id``.

    Pairs are taken in content-hash order until the next would exceed ``max_rows`` pairs or
    ``max_chars`` characters. The ``balance_by`` groups are sampled about equally, provided they
    have enough rows. Rows without a label or text are excluded.
    """
    eligible = docs.filter(
        col("label").isNotNull() & length("text").between(1, max_chars)
    )
    eligible = eligible.withColumn("draw", xxhash64("label", "text"))
    candidates = eligible.select(
        "label", "draw", length("text").alias("n_chars")
    ).distinct()
    sort_key = shiftrightunsigned("draw", 1).cast("double")
    if balance_by:
        candidates = candidates.join(
            candidates.groupBy(*balance_by).count(), list(balance_by)
        )
        sort_key = sort_key * col("count")
    ranked = candidates.select("draw", "n_chars", sort_key.alias("turn")).orderBy(
        "turn", "draw"
    )
    cumulative_chars = F.sum("n_chars").over(Window.orderBy("turn", "draw"))
    top_ranked = ranked.limit(max_rows).select("draw", cumulative_chars.alias("so_far"))
    sampled_hashes = broadcast(top_ranked.filter(col("so_far") <= max_chars))
    return (
        eligible.join(sampled_hashes, "draw", "left_semi")
        .groupBy("label", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )
