"""Near-duplicate groups by SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within ``d`` bits differ by at most ``d // 2`` bits in one of their two halves. So
each distinct fingerprint is indexed by both halves, probes the Hamming ball of that radius around
each, and checks the full distance to every candidate. Identical fingerprints are deduplicated
first, and edges are contracted in the task that finds them.

Tables that grow with the corpus use sort-merge joins. Spark estimates their size from their files,
which are many times smaller than the table a broadcast join would build on one machine.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    xxhash64,
)

from panelcast.functions.arrays import expand_struct, let, record
from panelcast.llm.batches import limit_buffers, map_lists, sizes_to_offsets, sizes_of
from panelcast.llm.components import connected_components
from panelcast.llm.rows import row_key, pack_columns, unpack_columns
from panelcast.llm.tables import materialize_intermediate
from panelcast.llm.text import ascii_lower, split_on_whitespace

_SEGMENTS = 2
_SEGMENT_BITS = 32


def add_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a long with the bits set in more than half of the word shingle hashes.

    ASCII letters are lower-cased and every occurrence of a shingle counts. A text shorter than a
    shingle is treated as one shingle. Null texts and texts without words get fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            shingle = [get(words, start + offset) for offset in range(shingle_words)]
            return xxhash64(concat_ws(" ", *shingle))

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        return when(size(words) > 0, transform(starts, hash_at))

    limit_buffers(docs.sparkSession)
    hashes = let(split_on_whitespace(ascii_lower("text")), hash_shingles)
    # Spark cannot pass nested lambdas to a Python UDF, so a generator separates the two steps.
    hashed = pack_columns(docs).select("*", expand_struct(record({"hashes": hashes})))
    return unpack_columns(
        hashed, docs, {"fingerprint": map_lists(col("hashes"), _majority_bits, "long")}
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Texts without words and rows with a null id are grouped
    like any others. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _assign_components(fingerprints, max_distance)
    representatives = _select_representatives(members).select(
        "root", col("key.doc_id").alias("component_id")
    )
    components = members.join(representatives.hint("merge"), "root").select(
        "fingerprint", "component_id"
    )
    labelled = fingerprints.join(
        materialize_intermediate(components, "components").hint("merge"), "fingerprint"
    )
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_groups`.

    Null ids sort last. Ties are broken by text hash and then by the remaining columns. Only one
    copy of identical rows is kept.
    """
    representatives = _select_representatives(
        _assign_components(_compute_fingerprints(docs, shingle_words), max_distance)
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(col("carried").cast("string"))
    )
    deduplicated = (
        pack_columns(docs)
        .withColumn("key", row_key())
        .withColumn("turn", row_number)
        .filter("turn = 1")
    )
    return unpack_columns(deduplicated.join(representatives.hint("merge"), "key"), docs)


def hamming_links(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Find edges between distinct fingerprints, as rows of ``node`` and some of its ``neighbours``.

    Every pair within ``max_distance`` appears in at least one direction. A bucket with more than
    ``tile_size`` fingerprints is split into tiles, all of which are probed, in different tasks.
    """
    fingerprint = col("fingerprint")
    buckets = [
        shiftrightunsigned(fingerprint, segment * _SEGMENT_BITS).bitwiseAND(
            2**_SEGMENT_BITS - 1
        )
        + (segment << _SEGMENT_BITS)
        for segment in range(_SEGMENTS)
    ]
    entries = fingerprints.select(fingerprint, explode(array(*buckets)).alias("bucket"))
    tile_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    skewed_buckets = materialize_intermediate(
        tile_counts.filter("n_tiles > 1"), "crowded-buckets"
    )
    n_tiles = coalesce("n_tiles", lit(1))
    index = (
        entries.join(skewed_buckets, "bucket", "left")
        .groupBy("bucket", pmod(xxhash64(fingerprint), n_tiles).alias("tile"))
        .agg(collect_list(fingerprint).alias("filed"))
    )

    # Hamming distance is symmetric, so only the higher bucket of a pair needs to probe the other.
    probes = (
        entries.withColumn(
            "flips", explode(lit(_hamming_ball(max_distance // _SEGMENTS)))
        )
        .filter("(bucket ^ flips) <= bucket")
        .withColumn("bucket", expr("bucket ^ flips"))
        .join(skewed_buckets, "bucket", "left")
        .withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    )

    def is_neighbour(other: Column) -> Column:
        is_new_pair = (col("flips") != 0) | (other < fingerprint)
        return is_new_pair & (bit_count(fingerprint.bitwiseXOR(other)) <= max_distance)

    # Spark's size estimates ignore that each fingerprint explodes into dozens of probes.
    candidates = probes.join(index.hint("merge"), ["bucket", "tile"])
    return candidates.select(
        fingerprint.alias("node"), F.filter("filed", is_neighbour).alias("neighbours")
    )


def _hamming_ball(radius: int) -> list[int]:
    bits = [1 << position for position in range(_SEGMENT_BITS)]
    return [
        sum(flipped)
        for count in range(radius + 1)
        for flipped in combinations(bits, count)
    ]


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprinted = add_fingerprint(
        pack_columns(docs).withColumn("key", row_key()), shingle_words
    )
    return materialize_intermediate(
        fingerprinted.select("key", "fingerprint"), "fingerprints"
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its smallest ``key`` and its component's ``root``."""
    min_keys = fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    distinct = materialize_intermediate(min_keys, "distinct-fingerprints")
    roots = connected_components(hamming_links(distinct, max_distance)).hint("merge")
    members = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize_intermediate(
        members.withColumn("root", coalesce("root", "fingerprint")), "members"
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return materialize_intermediate(
        members.groupBy("root").agg(F.min("key").alias("key")), "leaders"
    )


def _majority_bits(hashes: pa.ListArray) -> pa.Array:
    sizes = sizes_of(hashes)
    values = hashes.flatten().to_numpy().view(np.uint64)
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    fingerprints = np.zeros(len(sizes), np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat((values >> bit) & 1, starts)
        fingerprints[non_empty[2 * bit_counts > sizes[non_empty]]] |= 1 << bit
    return pa.array(fingerprints.view(np.int64))
