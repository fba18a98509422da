"""Line-level deduplication to remove boilerplate such as menus, footers and disclaimers.

Lines are counted across documents by a 128-bit hash. The distinct hashes of shared lines are
partitioned into shards, where a minimal perfect hash function maps each to a slot in three flat
arrays: a fingerprint, a document count, and the id of the document that retains the line (the
``keeper``). Lookups compare fingerprints to reject lines that are not in the index.
"""

from collections.abc import Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from panelcast.functions.arrays import record
from panelcast.llm.batches import (
    to_list_array,
    to_struct_array,
    map_lists,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ship_package_to_executors,
    broadcast_value,
    sizes_of,
)
from panelcast.llm.perfect_hash import PerfectHash, build_perfect_hash
from panelcast.llm.rows import row_key, pack_columns, unpack_columns
from panelcast.llm.tables import materialize_intermediate
from panelcast.llm.text import ASCII_WHITESPACE, ascii_lower, or_empty
from panelcast.operators.skew import get_parallelism
from panelcast.sources.storage import materialize

# Element dtype of each binary column in a shard.
_SHARD_ARRAY_DTYPES = {
    "words": np.uint64,
    "ranks": np.uint32,
    "widths": np.int64,
    "fingerprints": np.uint64,
    "counts": np.uint32,
    "keepers": np.int64,
}
_LOOKUP_RESULT_SCHEMA = "line_no int, n_docs long, keeper long"


class LineIndex(NamedTuple):
    """An index of shared lines with one row of arrays per shard, using about 21 bytes per line."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_chars: int


def build_line_index(
    docs: DataFrame, min_chars: int = 20, lines_per_shard: int = 500_000
) -> LineIndex:
    """Index lines of at least ``min_chars`` code points that appear in multiple documents.

    Lines are split on ``\\n`` and normalized by trimming ASCII whitespace and lowercasing ASCII
    letters. Rows with the same id count as one document, and rows with a null id are not counted.
    """
    hashes = _hash_lines(_split_lines("text"), min_chars)
    occurrences = (
        pack_columns(docs).select("doc_id", inline(hashes)).filter("high IS NOT NULL")
    )
    doc_counts = occurrences.groupBy("high", "low").agg(
        count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
    )
    shared_lines = materialize_intermediate(
        doc_counts.filter("n_docs > 1"), "shared-lines"
    )
    n_shards = max(
        get_parallelism(docs.sparkSession), ceil(shared_lines.count() / lines_per_shard)
    )

    ship_package_to_executors()
    schema = ", ".join(
        ["shard long", *[f"{name} binary" for name in _SHARD_ARRAY_DTYPES]]
    )
    by_shard = shared_lines.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
        "shard"
    )
    shards = materialize_intermediate(
        by_shard.applyInArrow(_build_shard, schema), "line-index"
    )
    n_bytes = shards.agg(
        F.sum(sum(length(name) for name in _SHARD_ARRAY_DTYPES))
    ).first()[0]
    return LineIndex(shards, n_shards, n_bytes or 0, min_chars)


def drop_shared_lines(
    docs: DataFrame,
    index: LineIndex,
    min_docs: int = 3,
    max_broadcast_bytes: int = 64 << 20,
    probes_per_task: int = 1_000_000,
) -> DataFrame:
    """Deduplicate lines of ``text`` that appear in at least ``min_docs`` documents.

    The document with the largest id retains every occurrence of such a line; all other rows,
    including those with a null id, drop it. Adds ``n_lines`` (before removal) and ``n_dropped``.
    Null or empty text counts as one empty line and is left unchanged.

    An index of up to ``max_broadcast_bytes`` is broadcast to avoid shuffling the documents.
    Otherwise, line hashes are shuffled to their shards, with about ``probes_per_task`` lookups per
    shard replica. Both strategies give the same results.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    rows = pack_columns(docs).withColumn("lines", _split_lines("text"))
    hashes = _hash_lines(col("lines"), index.min_chars)
    if index.n_bytes <= max_broadcast_bytes:
        probed = rows.withColumn("answers", _probe_with_broadcast(hashes, index))
    else:
        lines = rows.select(
            row_key().alias("key"), posexplode(hashes).alias("line_no", "hash")
        )
        matches = _probe_with_shuffle(lines, index, probes_per_task)
        joined = (
            pack_columns(docs).withColumn("key", row_key()).join(matches, "key", "left")
        )
        probed = joined.withColumn("lines", _split_lines("text"))

    def should_drop(match: Column) -> Column:
        return (match["n_docs"] >= min_docs) & ~match["keeper"].eqNullSafe(
            col("doc_id")
        )

    dropped_indices = coalesce(F.filter("answers", should_drop)["line_no"], array())
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(retained_indices, lambda line_no: col("lines")[line_no]), "\n"
    )
    cleaned = probed.withColumn("dropped", dropped_indices).withColumn(
        "text", when(size("dropped") > 0, cleaned_text).otherwise(col("text"))
    )
    counts = {
        "n_lines": size("lines").cast("long"),
        "n_dropped": size("dropped").cast("long"),
    }
    return unpack_columns(cleaned, docs, counts)


def _split_lines(text: str) -> Column:
    return split(or_empty(text), "\n")


def _hash_lines(lines: Column, min_chars: int) -> Column:
    """Return each normalized line's 128-bit hash as ``(high, low)``, or null if it is too short."""

    def hash_line(line: Column) -> Column:
        line_hash = record({"high": xxhash64(line), "low": xxhash64(lit("low"), line)})
        return when(length(line) >= min_chars, line_hash)

    normalized = transform(
        lines, lambda line: ascii_lower(btrim(line, lit(ASCII_WHITESPACE)))
    )
    return transform(normalized, hash_line)


def _build_shard(lines: pa.Table) -> pa.Table:
    high, low = (lines[name].to_numpy().view(np.uint64) for name in ("high", "low"))
    perfect_hash = build_perfect_hash(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    arrays = {
        **perfect_hash._asdict(),
        "fingerprints": low[slot_order],
        "counts": np.minimum(
            lines["n_docs"].to_numpy()[slot_order], np.iinfo(np.uint32).max
        ),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


def _probe_shard(
    shard: Mapping[str, bytes], high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return document counts and keeper ids as two rows. Lines not in the shard have count 0."""
    arrays = {
        name: np.frombuffer(shard[name], dtype)
        for name, dtype in _SHARD_ARRAY_DTYPES.items()
    }
    perfect_hash = PerfectHash(arrays["words"], arrays["ranks"], arrays["widths"])
    slots = perfect_hash.slots(high.view(np.uint64), low.view(np.uint64))
    is_indexed = (slots >= 0) & (arrays["fingerprints"][slots] == low.view(np.uint64))
    return np.stack([arrays["counts"][slots] * is_indexed, arrays["keepers"][slots]])


def _probe_with_broadcast(hashes: Column, index: LineIndex) -> Column:
    shards_by_id = {row["shard"]: row for row in index.shards.toArrow().to_pylist()}
    get_shards = broadcast_value(index.shards.sparkSession, shards_by_id)
    n_shards = index.n_shards

    def probe_batch(batch: pa.ListArray) -> pa.ListArray:
        sizes = sizes_of(batch)
        line_hashes = batch.flatten()
        valid_indices = np.flatnonzero(
            line_hashes.is_valid().to_numpy(zero_copy_only=False)
        )
        high, low = (field.to_numpy() for field in line_hashes.drop_null().flatten())
        order = np.argsort(high % n_shards)
        shard_ids, starts = np.unique(high[order] % n_shards, return_index=True)
        results = np.zeros((2, len(line_hashes)), np.int64)
        for shard_id, indices in zip(
            shard_ids.tolist(), np.split(order, starts[1:]), strict=False
        ):
            if shard_id in get_shards():
                results[:, valid_indices[indices]] = _probe_shard(
                    get_shards()[shard_id], high[indices], low[indices]
                )
        hits = np.flatnonzero(results[0])
        doc_indices = sizes_to_parent_indices(sizes)[hits]
        line_no = (hits - sizes_to_offsets(sizes)[doc_indices]).astype(np.int32)
        matches = to_struct_array(
            line_no=line_no, n_docs=results[0, hits], keeper=results[1, hits]
        )
        return to_list_array(np.bincount(doc_indices, minlength=len(sizes)), matches)

    return map_lists(hashes, probe_batch, f"array<struct<{_LOOKUP_RESULT_SCHEMA}>>")


def _probe_with_shuffle(
    lines: DataFrame, index: LineIndex, probes_per_task: int
) -> DataFrame:
    probes = lines.filter("hash IS NOT NULL").select("key", "line_no", "hash.*")
    probes = probes.withColumn("shard", pmod("high", lit(index.n_shards)))
    probes = materialize(probes, "line-probes")
    replica_counts = probes.groupBy("shard").agg(
        F.ceil(count("*") / probes_per_task).alias("n_copies")
    )
    replica_counts = materialize_intermediate(replica_counts, "shard-copies")
    probe_salt = pmod(xxhash64("key", "line_no"), col("n_copies"))
    all_salts = explode(sequence(lit(0), col("n_copies") - 1))

    def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(replica_counts, "shard").withColumn("copy", salt)
        return salted.drop("n_copies").groupBy("shard", "copy")

    def probe_group(lookups: pa.Table, shard: pa.Table) -> pa.Table:
        results = np.zeros((2, lookups.num_rows), np.int64)
        if shard.num_rows:
            results = _probe_shard(
                shard.to_pylist()[0],
                lookups["high"].to_numpy(),
                lookups["low"].to_numpy(),
            )
        columns = [lookups["key"], lookups["line_no"], *results]
        return pa.table(columns, ["key", "line_no", "n_docs", "keeper"]).filter(
            results[0] > 0
        )

    ship_package_to_executors()
    cogrouped = group_by_salted_shard(probes, probe_salt).cogroup(
        group_by_salted_shard(index.shards, all_salts)
    )
    key_type = probes.schema["key"].dataType.simpleString()
    hits = cogrouped.applyInArrow(
        probe_group, f"key {key_type}, {_LOOKUP_RESULT_SCHEMA}"
    )
    matches = collect_set(struct("line_no", "n_docs", "keeper")).alias("answers")
    return materialize_intermediate(hits.groupBy("key").agg(matches), "line-answers")
