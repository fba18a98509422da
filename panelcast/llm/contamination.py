"""Benchmark contamination detection using a prefix-filtered set join (Xiao et al., 2008).

Benchmark items are split into sliding windows. Each window is a set of word shingles, ordered by
ascending corpus frequency. A document span that contains the window contains every shingle, so the
prefix only needs the rarest one. Documents are joined on that shingle, and candidates are
bounds-checked and then verified word by word. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.llm.rows import row_key, pack_columns, unpack_columns
from panelcast.llm.spans import merge_spans, span, total_length
from panelcast.llm.tables import materialize_intermediate
from panelcast.llm.text import count_plain_words, plain_words

# Hash table overhead per window row and per element (word or item id), excluding string content.
_ROW_BYTES, _ELEMENT_BYTES = 96, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Flag document spans that match ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has columns ``item_id`` and ``text``. Items shorter than the window must match in
    full, and items with no words never match. ASCII case and punctuation are ignored. Adds
    ``n_words``, ``hit_spans`` (disjoint ranges of word positions), ``n_hit`` (their word count),
    the sorted distinct ``item_ids``, and ``contaminated``. Items with a null id still match but
    are omitted from ``item_ids``.

    Windows are broadcast if their estimated size is at most ``max_broadcast_bytes``, and matches
    are then verified map-side. Otherwise shingles are shuffled, with identical results.
    """
    keyed_docs = pack_columns(docs).withColumn("key", row_key())
    windows = _build_windows(benchmark, window_words)
    n_bytes, shingle_sizes = _compute_window_stats(windows, shingle_words)
    use_broadcast = n_bytes <= max_broadcast_bytes

    words = keyed_docs.select("key", plain_words("text").alias("words"))
    shingles = _explode_shingles(words, shingle_sizes)
    prefixes = _build_prefix_index(windows, shingles, shingle_words, use_broadcast)
    start = col("place") - col("offset")
    length = F.size("window")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    if use_broadcast:
        candidates = shingles.join(prefixes, "shingle").filter(in_bounds)
    else:
        candidates = (
            shingles.drop("words")
            .join(prefixes, "shingle")
            .filter(in_bounds)
            .join(words, "key")
        )
    doc_window = F.slice("words", greatest(start, lit(0)) + 1, length)
    verified = candidates.filter(doc_window == col("window"))

    hits = verified.groupBy("key").agg(
        merge_spans(collect_set(span(start, start + length))).alias("hit_spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    docs_with_counts = keyed_docs.withColumn("n_words", count_plain_words("text"))
    hit_spans = coalesce("hit_spans", array())
    output_cols = {
        "n_words": col("n_words"),
        "hit_spans": hit_spans,
        "n_hit": total_length(hit_spans),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": col("hit_spans").isNotNull(),
    }
    return unpack_columns(
        docs_with_counts.join(
            materialize_intermediate(hits, "benchmark-hits"), "key", "left"
        ),
        docs,
        output_cols,
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per sliding ``window`` of words, with its ``item_id``."""
    items = benchmark.select("item_id", plain_words("text").alias("words"))
    last_start = greatest(F.size("words") - window_words + 1, lit(1))
    starts = when(F.size("words") > 0, sequence(lit(1), last_start))
    windows = transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item_id", explode(windows).alias("window"))


def _compute_window_stats(
    windows: DataFrame, shingle_words: int
) -> tuple[int, list[int]]:
    """Return the windows' estimated size in bytes and the shingle sizes they require."""
    elements = array_append("window", col("item_id").cast("string"))
    content_bytes = octet_length(array_join(elements, "")) + _ELEMENT_BYTES * F.size(
        elements
    )
    n_bytes, sizes = windows.agg(
        F.sum(content_bytes + _ROW_BYTES),
        collect_set(least(F.size("window"), lit(shingle_words))),
    ).first()
    return n_bytes or 0, sorted(sizes) or [shingle_words]


def _explode_shingles(words: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per word position (``place``) and ``shingle`` hash, retaining ``words``."""
    word_cols = [get("words", col("place") + offset) for offset in range(max(sizes))]
    hashes = [
        when(col("place") + size <= col("n_words"), xxhash64(*word_cols[:size]))
        for size in sizes
    ]
    # With a non-outer explode, Spark would tokenize each text again to filter out empty arrays.
    positions = posexplode_outer("words").alias("place", "word")
    exploded = words.select("key", "words", F.size("words").alias("n_words"), positions)
    return exploded.withColumn("shingle", explode(array(*hashes))).drop("word")


def _build_prefix_index(
    windows: DataFrame, shingles: DataFrame, shingle_words: int, use_broadcast: bool
) -> DataFrame:
    """Return each distinct window's ``item_ids``, rarest ``shingle`` and that shingle's ``offset``.

    Windows with a shingle that is missing from the corpus cannot match and are dropped.
    """
    size = least(F.size("window"), lit(shingle_words))
    starts = sequence(lit(1), F.size("window") - size + 1)
    hashes = transform(starts, lambda start: xxhash64(F.slice("window", start, size)))
    window_shingles = windows.select("*", posexplode(hashes).alias("offset", "shingle"))

    def broadcast_or_materialize(df: DataFrame, name: str) -> DataFrame:
        # Spark's skew join optimization applies only if neither side comes from an aggregate.
        return broadcast(df) if use_broadcast else materialize_intermediate(df, name)

    benchmark_shingles = broadcast_or_materialize(
        window_shingles.select("shingle").distinct(), "benchmark-shingles"
    )
    counts = (
        shingles.join(benchmark_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    prefixes = (
        window_shingles.join(
            broadcast_or_materialize(counts, "shingle-counts"), "shingle", "left"
        )
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"), collect_set("item_id").alias("item_ids"))
        .filter("rarest.count > 0")
        .select("window", "item_ids", "rarest.shingle", "rarest.offset")
    )
    return broadcast_or_materialize(prefixes, "window-prefixes")
