"""Tests for SimHash fingerprinting, indexing and connected components."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql.functions import explode, xxhash64

from panelcast.llm import queries, simhash
from panelcast.llm.components import connected_components
from panelcast.llm.tables import materialize_intermediate, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    cluster_like,
    create_docs_df,
    get_physical_plan,
    generate_random_words,
)


def compute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    majority_bits = [
        "1" if 2 * bits.count("1") > len(hashes) else "0"
        for bits in zip(*hashes, strict=True)
    ]
    return int("".join(majority_bits) or "0", 2)


def brute_force_simhash_dedup(rows):
    fingerprints = [(doc_id, compute_fingerprint(text)) for doc_id, text in rows]
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a][1] ^ fingerprints[b][1]).bit_count() <= 3:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, fingerprint), label in zip(fingerprints, labels, strict=True):
        member_ids = {
            fingerprints[i][0]
            for i, other_label in enumerate(labels)
            if other_label == label
        }
        yield doc_id, fingerprint, min(member_ids - {None}, default=None)


def generate_near_duplicates():
    rng, rows = random.Random(1), []
    for group_id in range(3):
        words = generate_random_words(rng, 500)
        for variant_id in rng.sample(range(30), 30):
            words[rng.randrange(500)] = "Changed"
            rows.append((100 * group_id + variant_id, " ".join(words)))
    return [*rows, (400, "one"), (401, "ONE "), (402, "one two"), *EDGE_CASE_ROWS]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = generate_near_duplicates()
    groups_df = simhash.near_duplicate_groups(
        create_docs_df(spark, rows, fingerprint=["x"] * len(rows))
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups_df.collect()
    ]
    assert to_multiset(unsigned_rows) == to_multiset(brute_force_simhash_dedup(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = generate_near_duplicates()
    deduplicated_df = simhash.drop_near_duplicates(
        create_docs_df(spark, rows, key=["k"] * len(rows))
    )
    with cluster_like(spark):
        assert get_physical_plan(deduplicated_df).count("Exchange ") == 2
        result_rows = deduplicated_df.collect()
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id in brute_force_simhash_dedup(rows)
        if doc_id == component_id
    }
    assert to_multiset(
        (row.doc_id, compute_fingerprint(row.text)) for row in result_rows
    ) == to_multiset(expected)
    assert {row.key for row in result_rows} == {"k"}


def test_hamming_links_finds_all_pairs_in_skewed_buckets(spark):
    rng = random.Random(2)
    bit_masks = [1 << position for position in rng.sample(range(63), 14)]
    fingerprints = sorted(
        {-1 ^ sum(rng.sample(bit_masks, rng.randrange(7))) for _ in range(400)}
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    for max_distance in 3, 4:
        edges_df = simhash.hamming_links(fingerprints_df, max_distance, tile_size=4)
        actual = {
            tuple(sorted(pair))
            for pair in to_multiset(edges_df.select("node", explode("neighbours")))
        }
        expected = {
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        }
        assert actual == expected


def test_connected_components_merges_long_chains_and_hubs_across_tasks(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [(a, [b]) for a, b in pairwise(chain)] + [
        (500, list(range(200, 400))),
        (7, [7]),
    ]
    with cluster_like(spark):
        edges_df = spark.createDataFrame(edges, "node long, neighbours array<long>")
        roots = to_multiset(connected_components(edges_df, links_at_once=16))
    hub_roots = [(node, 200) for node in [*range(201, 400), 500]]
    assert roots == to_multiset([(node, 0) for node in range(1, 100)] + hub_roots)


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(create_docs_df(spark, [])).collect() == []


def test_query_formats_fingerprints_as_hex(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_simhash_dedup(rows)
    ]
    assert to_multiset(queries.simhash_dedup(spark, tiny_dir)) == to_multiset(expected)


def test_probes_are_not_broadcast_for_small_materialized_fingerprints(spark):
    fingerprints_df = materialize_intermediate(
        spark.range(200).select(xxhash64("id").alias("fingerprint")), "prints"
    )
    edges_df = simhash.hamming_links(fingerprints_df, 3)
    edges_df.collect()
    joins = [
        line
        for line in get_physical_plan(edges_df).splitlines()
        if "Join" in line and "Inner" in line
    ]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_assigns_groups_without_broadcast(spark):
    groups_df = simhash.near_duplicate_groups(
        create_docs_df(spark, [(1, "one"), (2, "ONE"), (3, "two")])
    )
    assert {(row.doc_id, row.component_id) for row in groups_df.collect()} == {
        (1, 1),
        (2, 1),
        (3, 3),
    }
    assert "Broadcast" not in get_physical_plan(groups_df)
