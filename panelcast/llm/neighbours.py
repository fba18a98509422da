"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and buckets are partitioned into cells that fit in a
task. Queries are shuffled to the cells of the buckets they probe, where candidates are ranked by
exact cosine similarity. The probe count is tuned by measuring recall against brute-force search.

Inputs need ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id are skipped,
as are vectors that are null, empty or zero or contain a null, NaN or infinity. Rows are deduplicated
by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
"""

from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    xxhash64,
)

from panelcast.llm import cross_polytope
from panelcast.llm.batches import (
    to_list_array,
    map_lists,
    sizes_to_offsets,
    sizes_to_parent_indices,
    broadcast_value,
    sizes_of,
    slice_by_size,
)
from panelcast.llm.tables import materialize_intermediate
from panelcast.operators.skew import get_parallelism
from panelcast.operators.tasks import Batches, map_batches
from panelcast.sources.storage import materialize

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_MAX_BATCH_ELEMENTS = 2_000_000
_ROUNDING_TOLERANCE = 1e-9


class VectorIndex(NamedTuple):
    """An LSH index of all valid vectors and their bucket in each hash table."""

    rows: DataFrame
    n_rows: int
    tables: cross_polytope.CrossPolytopeLsh


class TuningResult(NamedTuple):
    """The number of probes per table and its measured recall on a sample of queries."""

    n_probes: int
    recall: float


def build_vector_index(
    vectors: DataFrame, n_tables: int = 4, bucket_size: int = 32, seed: int = 42
) -> VectorIndex:
    """Hash valid vectors into ``n_tables`` tables with about ``bucket_size`` vectors per bucket."""
    valid_vectors = materialize(_get_valid_vectors(vectors), "vectors")
    n_rows, n_dimensions = valid_vectors.agg(
        count("*"), F.max(F.size("embedding"))
    ).first()
    n_bits = (n_rows // bucket_size).bit_length()
    tables = cross_polytope.generate_hash_tables(
        n_dimensions or 1, n_bits, n_tables, seed
    )

    def assign_buckets(embeddings: pa.ListArray) -> pa.ListArray:
        return to_list_array(
            np.full(len(embeddings), n_tables),
            _compute_buckets(tables, embeddings, 1).ravel(),
        )

    buckets = map_lists(col("embedding"), assign_buckets, "array<long>", 32_000)
    return VectorIndex(valid_vectors.withColumn("buckets", buckets), n_rows, tables)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    n_probes: int | None = None,
    cell_size: int = 8192,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query never matches its own id. Scores are double-precision cosine similarities, and ties are
    broken by the smaller id. If ``n_probes`` is omitted, :func:`tune_probes` chooses it. Queries with
    too few results are retried with more probes until they have ``k`` or have probed every bucket.
    Cells hold about ``cell_size`` vectors; skewed cells are tiled so that no candidate is dropped.
    """
    pending = materialize_intermediate(_get_valid_vectors(queries), "queries")
    n_probes = n_probes or tune_probes(index, pending, k).n_probes
    results = None
    while True:
        neighbours = _select_top_k(
            _find_candidates(index, pending, k, n_probes, cell_size), k
        )
        neighbours = materialize_intermediate(neighbours, "neighbours")
        completed_ids = neighbours.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        pending = materialize_intermediate(
            pending.join(completed_ids, "vec_id", "left_anti"), "queries"
        )
        is_last = n_probes >= index.tables.n_buckets or pending.isEmpty()
        if not is_last:
            neighbours = neighbours.join(
                completed_ids.toDF("query_id"), "query_id", "left_semi"
            )
        results = neighbours if results is None else results.unionByName(neighbours)
        if is_last:
            return results
        n_probes *= 8


def tune_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    max_queries: int = 256,
) -> TuningResult:
    """Find the fewest probes that reach ``recall`` on a sample of up to ``max_queries`` queries.

    Ground truth comes from a brute-force comparison of the sample with every indexed vector.
    """
    sample_df = (
        _get_valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(max_queries)
    )
    sample = sample_df.toArrow().sort_by("vec_id")
    get_sample = broadcast_value(queries.sparkSession, sample)

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            ones = np.ones(len(get_sample()), np.int64)
            query_rows = get_sample().append_column(
                "buckets", to_list_array(ones, ones)
            )
            index_rows = pa.table(batch).append_column(
                "bucket", pa.repeat(1, len(batch))
            )
            yield from _rank_cell(query_rows, index_rows, k).to_batches()

    ground_truth = _select_top_k(
        map_batches(
            index.rows.select("vec_id", "embedding"), search_brute_force, _PAIR_SCHEMA
        ),
        k,
    )
    joined = index.rows.join(
        broadcast(materialize_intermediate(ground_truth, "true-neighbours")), "vec_id"
    )
    true_neighbours = joined.select("query_id", "buckets").collect()
    if not true_neighbours:
        return TuningResult(index.tables.n_buckets, 1.0)
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), [row.query_id for row in true_neighbours]
    )
    true_buckets = np.array([row.buckets for row in true_neighbours])
    embeddings = sample["embedding"].combine_chunks()

    probes_needed = np.full(len(true_neighbours), np.inf)
    probe_limit = 16
    while np.isfinite(probes_needed).mean() < recall:
        probe_limit *= 4
        for query_idx in np.unique(query_indices[np.isinf(probes_needed)]):
            probe_order = _compute_buckets(
                index.tables, embeddings[query_idx : query_idx + 1], probe_limit
            )
            is_hit = (
                probe_order == true_buckets[query_indices == query_idx, :, None]
            ).any(axis=1)
            first_hit = np.where(is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf)
            probes_needed[query_indices == query_idx] = first_hit
    n_probes = int(np.sort(probes_needed)[ceil(recall * len(probes_needed)) - 1])
    return TuningResult(n_probes, float((probes_needed <= n_probes).mean()))


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    is_valid = forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_valid)
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _find_candidates(
    index: VectorIndex, queries: DataFrame, k: int, n_probes: int, cell_size: int
) -> DataFrame:
    """Return each query's top ``k`` candidates from every tile of the cells it probes."""
    tables = index.tables
    min_cells = ceil(get_parallelism(queries.sparkSession) / tables.n_tables)
    n_cells = max(min_cells, ceil(index.n_rows / cell_size)) | 1
    tile_size = max(2 * ceil(index.n_rows / n_cells), min(cell_size, 256))

    def generate_probes(batches: Batches) -> Batches:
        max_elements = _MAX_BATCH_ELEMENTS // (2 * tables.n_tables * n_probes)
        for batch in batches:
            for chunk in slice_by_size(sizes_of(batch["embedding"]), max_elements):
                yield _probes_by_cell(batch[chunk], tables, n_probes, n_cells)

    vector_type = queries.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {vector_type}, cell long, buckets array<long>"
    query_rows = map_batches(queries, generate_probes, schema)
    index_rows = index.rows.select(
        "vec_id", "embedding", posexplode_outer("buckets").alias("table", "bucket")
    ).withColumn("cell", col("table").cast("long") * n_cells + col("bucket") % n_cells)

    def count_tiles(df: DataFrame, axis: str, size: int) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(count("*") / size).alias(f"n_{axis}"))

    tile_counts = count_tiles(index_rows, "down", tile_size).join(
        count_tiles(query_rows, "across", cell_size), "cell"
    )
    tile_counts = materialize_intermediate(tile_counts, "cell-tiles")

    def group_by_tile(df: DataFrame, salt_axis: str, replica_axis: str) -> GroupedData:
        return (
            df.join(tile_counts, "cell")
            .withColumn(salt_axis, pmod(xxhash64("vec_id"), col(f"n_{salt_axis}")))
            .withColumn(
                replica_axis, explode(sequence(lit(0), col(f"n_{replica_axis}") - 1))
            )
            .drop("n_down", "n_across")
            .groupBy("cell", "down", "across")
        )

    cogrouped = group_by_tile(query_rows, "across", "down").cogroup(
        group_by_tile(index_rows, "down", "across")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _rank_cell(left, right, k), _PAIR_SCHEMA
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` distinct pairs. Duplicates across tables share a score and rank."""
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", dense_rank().over(nearest_first))
    return (
        ranked.filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _to_scaled_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to avoid overflow without changing cosines."""
    sizes = sizes_of(embeddings)
    matrix = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_buckets(
    tables: cross_polytope.CrossPolytopeLsh, embeddings: pa.ListArray, n_probes: int
) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings, tables.width)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return tables.buckets(unit_vectors[:, : tables.width], n_probes)


def _probes_by_cell(
    queries: pa.RecordBatch,
    tables: cross_polytope.CrossPolytopeLsh,
    n_probes: int,
    n_cells: int,
) -> pa.RecordBatch:
    buckets = _compute_buckets(tables, queries["embedding"], n_probes)
    query_indices, table_indices, _ = np.indices(buckets.shape).reshape(3, -1)
    cells = table_indices * n_cells + buckets.ravel() % n_cells
    query_cell_keys = query_indices * tables.n_tables * n_cells + cells
    _, first_indices, counts = np.unique(
        query_cell_keys, return_index=True, return_counts=True
    )
    probed_buckets = to_list_array(counts, buckets.ravel()[np.argsort(query_cell_keys)])
    query_rows = queries.take(query_indices[first_indices]).append_column(
        "cell", pa.array(cells[first_indices])
    )
    return query_rows.append_column("buckets", probed_buckets)


def _rank_cell(query_rows: pa.Table, index_rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` among the indexed vectors in its ``buckets``."""
    index_rows = index_rows.sort_by("bucket")
    query_ids = query_rows["vec_id"].to_numpy()
    vec_ids = index_rows["vec_id"].to_numpy()
    embeddings = [
        side["embedding"].combine_chunks() for side in (query_rows, index_rows)
    ]
    width = max(sizes_of(side).max(initial=1) for side in embeddings)
    queries, vectors = (_to_scaled_matrix(side, width) for side in embeddings)
    query_norms = np.sqrt(_dot_products(queries, queries))
    norms = np.sqrt(_dot_products(vectors, vectors))
    unit_vectors = vectors / norms[:, None]
    vector_buckets = index_rows["bucket"].to_numpy()

    results = [(query_ids[:0], vec_ids[:0], norms[:0])]
    for chunk in slice_by_size(
        np.full(len(query_rows), len(index_rows)), _MAX_BATCH_ELEMENTS // 4
    ):
        probes = query_rows["buckets"][chunk].combine_chunks()
        approx_scores = _probed_cosines(
            queries[chunk] / query_norms[chunk, None],
            probes,
            unit_vectors,
            vector_buckets,
        )
        approx_scores[query_ids[chunk, None] == vec_ids] = -np.inf
        kth_score = (
            np.partition(approx_scores, -k)[:, -k, None]
            if len(index_rows) > k
            else -np.inf
        )
        rows, columns = np.nonzero(
            (approx_scores >= kth_score - _ROUNDING_TOLERANCE)
            & np.isfinite(approx_scores)
        )
        rows += chunk.start
        scores = _dot_products(queries, vectors, rows, columns) / (
            query_norms[rows] * norms[columns]
        )
        order = np.lexsort([vec_ids[columns], -scores, rows])
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append((query_ids[rows[top_k]], vec_ids[columns[top_k]], scores[top_k]))
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _probed_cosines(
    queries: np.ndarray,
    probes: pa.ListArray,
    vectors: np.ndarray,
    vector_buckets: np.ndarray,
) -> np.ndarray:
    """Return pairwise cosines of unit vectors, or ``-inf`` if the vector's bucket is not probed."""
    cosines = np.full((len(queries), len(vectors)), -np.inf)
    probed_buckets = probes.flatten().to_numpy()
    query_indices = sizes_to_parent_indices(sizes_of(probes))[
        np.argsort(probed_buckets)
    ]
    buckets, counts = np.unique(probed_buckets, return_counts=True)
    bucket_slices = map(
        slice,
        np.searchsorted(vector_buckets, buckets),
        np.searchsorted(vector_buckets, buckets, "right"),
    )
    for (start, end), bucket_slice in zip(
        pairwise(sizes_to_offsets(counts)), bucket_slices, strict=True
    ):
        cosines[query_indices[start:end], bucket_slice] = (
            queries[query_indices[start:end]] @ vectors[bucket_slice].T
        )
    return cosines


def _dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_rows: np.ndarray | slice = np.s_[:],
    right_rows: np.ndarray | slice = np.s_[:],
) -> np.ndarray:
    """Compute row-wise dot products, summing in coordinate order so equal vectors tie exactly."""
    return sum(
        a[left_rows] * b[right_rows] for a, b in zip(left.T, right.T, strict=True)
    )
