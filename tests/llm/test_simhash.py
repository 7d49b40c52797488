"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from callmeter.llm import simhash
from callmeter.llm.queries import simhash_components
from callmeter.operators.agent_graph import connected_components
from callmeter.session import settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_random_text,
    read_input_rows,
    table,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def pairwise_hamming_distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))


def connected_component_labels(labels: np.ndarray, adjacency: np.ndarray) -> list[int]:
    while (
        labels != (next_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def generate_nearby_fingerprints(count: int, free_bits: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng, fingerprints = random.Random(count), [0]
    while len(fingerprints) < count:
        value = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        for bit in rng.sample(range(free_bits), rng.randint(1, 4)):
            value ^= 1 << bit
        fingerprints.append(value)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\x0bB\x0cc\r\nd",
        "É é x\x1cy z w",
        "a a a a a b",
    ]
    actual = collect_rows(documents(spark, texts).select(simhash.fingerprint()))
    assert [fingerprint % 2**64 for (fingerprint,) in actual] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_has_one_child_per_distance_and_finds_pairs_within_radius(radius):
    fingerprints = generate_nearby_fingerprints(1200, free_bits=64)
    parents = simhash.build_bk_tree(fingerprints)
    distances = pairwise_hamming_distances(fingerprints)
    edges = {
        (parent, distances[node, parent]) for node, parent in enumerate(parents) if node
    }
    assert len(edges) == len(fingerprints) - 1
    actual = np.hstack(
        list(simhash.search_bk_tree(fingerprints, parents, fingerprints, radius))
    ).T.tolist()
    assert (
        sorted(actual)
        == fingerprints[np.argwhere((distances > 0) & (distances <= radius))].tolist()
    )


@pytest.mark.parametrize(
    ("radius", "free_bits", "size"), [(2, 64, 32), (2, 14, 4), (3, 64, 32)]
)
def test_splitting_buckets_and_shards_preserves_connected_components(
    spark, radius, free_bits, size
):
    fingerprints = generate_nearby_fingerprints(900, free_bits)
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints.tolist()))
    component_ids = dict(
        collect_rows(
            connected_components(
                simhash.find_near_duplicate_edges(fingerprints_df, radius, size)
            )
        )
    )
    expected = connected_component_labels(
        fingerprints, pairwise_hamming_distances(fingerprints) <= radius
    )
    assert [
        component_ids.get(value, value) for value in fingerprints.tolist()
    ] == expected


def test_bucket_size_is_bounded_for_dense_fingerprints(spark):
    dense_df = spark.range(2**12).select(F.shiftleft("id", 52).alias("fingerprint"))
    bucket_sizes_df = (
        simhash._buckets(dense_df, radius=2, most=50).groupBy("bucket").count()
    )
    assert max(collect_rows(bucket_sizes_df, "count")) <= (50,)


def test_bk_trees_are_broadcast_only_below_threshold(spark):
    fingerprints_df = table(spark, "fingerprint long", [(0,), (3,), (-1,)])
    assert "BroadcastHashJoin" in get_physical_plan(
        simhash.find_near_duplicate_edges(fingerprints_df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        edges_df = simhash.find_near_duplicate_edges(fingerprints_df)
        assert "Broadcast" not in get_physical_plan(edges_df)
        assert set(collect_rows(edges_df)) == {(3, 0)}


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = read_input_rows(data_dir, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [plain_fingerprint(row["text"]) for row in rows]
    component_ids = connected_component_labels(
        np.array(ids),
        pairwise_hamming_distances(np.array(fingerprints, np.uint64)) <= 2,
    )
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), component_ids
    )
    assert_same_rows(simhash_components(spark, data_dir), expected)


def test_handles_null_and_duplicate_ids(spark):
    text = generate_random_text(1, 3000)
    other_text = generate_random_text(2, 50)
    rows = [
        (None, text),
        (7, text + " more"),
        (5, text.upper()),
        (5, text.upper()),
        (5, other_text),
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, (None, "alone"), (9, None), (8, " ")])
    )
    assert_same_rows(
        simhash.find_near_duplicate_groups(docs).select("doc_id", "component_id"),
        [(None, 5), (7, 5), (5, 5), (5, 5), (5, 5), (None, None), (9, 8), (8, 8)],
    )
    assert_same_rows(
        simhash.drop_near_duplicates(docs).select("doc_id", "text"),
        [(5, text.upper()), (5, other_text), (None, "alone"), (8, " ")],
    )
    assert simhash.find_near_duplicate_groups(docs.limit(0)).isEmpty()
