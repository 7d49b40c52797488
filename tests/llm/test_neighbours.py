"""Tests for inverted multi-index nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from callmeter.llm import neighbours
from callmeter.llm.queries import nearest_neighbours
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import read_input_rows, table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            vec_id: math.fsum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_nearest_cells_are_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebook_a = rng.normal(size=(7, 3))
    codebook_b = rng.normal(size=(5, 2))
    query = rng.random(5)
    cells = neighbours.IndexCells(codebook_a, codebook_b, rng.integers(0, 4, 35))
    ranked_cells = np.argsort(
        -np.add.outer(codebook_a @ query[:3], codebook_b @ query[3:]).ravel()
    )
    nonempty_cells = [cell for cell in ranked_cells if cells.sizes[cell]]
    assert list(dict(neighbours.nearest_cells(cells, query, 10**9))) == nonempty_cells
    num_probes = np.searchsorted(np.cumsum(cells.sizes[nonempty_cells]), 20) + 1
    assert (
        list(dict(neighbours.nearest_cells(cells, query, 20)))
        == nonempty_cells[:num_probes]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_and_exact_scores_on_sample_embeddings(spark, data_root, scale):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_input_rows(data_root / scale, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_rows(nearest_neighbours(spark, str(data_root / scale)))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.95
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_skewed_cell_is_sharded_and_ties_break_by_lowest_id(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 9)) * rng.uniform(0.1, 3, (600, 1))
    points[::3] = 2 * points[1]
    vectors = dict(zip(rng.permutation(600).tolist(), points.tolist()))
    index = neighbours.build_index(table(spark, VECTOR_SCHEMA, vectors.items()))
    queries_df = index.entries.filter("vec_id < 100")
    exhaustive_df = neighbours.search(index, queries_df, 5, depth=600, block_rows=64)
    assert_same_rows(exhaustive_df, brute_force_neighbours(vectors, range(100), 5))
    assert_same_rows(
        neighbours.search(index, queries_df, 5, depth=40, block_rows=64),
        neighbours.search(index, queries_df, 5, depth=40),
    )


def test_salting_replicates_each_shard_by_its_query_count(spark):
    schema = "vec_id long, shard long"
    queries_df = table(spark, schema, enumerate([0] * 1000 + [1] * 3))
    entries_df = table(spark, schema, enumerate(range(3)))
    salted_queries_df, replicas_df = neighbours.salt_shards(queries_df, entries_df, 100)
    group_sizes = collect_rows(salted_queries_df.groupBy("shard", "group").count())
    assert dict(collect_rows(replicas_df.groupBy("shard").count())) == {0: 10, 1: 1}
    assert_same_rows(
        replicas_df.select("shard", "group"), [row[:2] for row in group_sizes]
    )
    assert (
        sum(row[2] for row in group_sizes) == 1003
        and max(row[2] for row in group_sizes) < 150
    )


def test_clustered_vectors_reach_target_recall_at_low_search_depth(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 16)).repeat(100, axis=0) + rng.normal(
        0, 0.1, (3000, 16)
    )
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist())
    )
    index = neighbours.build_index(
        table(spark, VECTOR_SCHEMA, vectors.items()), sample_size=1000
    )
    queries_df = index.entries.filter("vec_id % 30 = 0")
    depth, measured_recall = neighbours.calibrate(index, queries_df, 10)
    actual = collect_rows(neighbours.search(index, queries_df, 10, depth))
    assert index.cells.sizes.sum() == 3000 and depth < 450
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 3000, 30), 10))
        == measured_recall
        >= 0.97
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {0: [1.0, 2.0, 0.0], -20: [0.0, -1.0, 5.0], 3: [-1e30, 0.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan, 1, 1],
        [-math.inf, 1, 1],
        [1.0],
    ]
    rows = [*valid.items(), *valid.items(), (None, [9.0] * 3), *enumerate(invalid, 40)]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    index = neighbours.build_index(vectors_df)
    result_df = neighbours.search(
        index, vectors_df, 20, neighbours.calibrate(index, vectors_df, 20).depth
    )
    assert_same_rows(result_df, brute_force_neighbours(valid, valid, 20))


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = table(spark, VECTOR_SCHEMA, rows)
    index = neighbours.build_index(vectors_df)
    depth = neighbours.calibrate(index, vectors_df, 3).depth
    assert collect_rows(neighbours.search(index, vectors_df, 3, depth)) == []
