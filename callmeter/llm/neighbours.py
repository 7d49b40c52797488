"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each vector is split into two subvectors that are quantised separately, and the pair of centroids
defines its cell. The distance from a query subvector to a centroid is their negated inner product,
so the two distances are additive. A query traverses cells nearest first using a heap until it has
at least `depth` candidates, which are then reranked by exact inner product.

Cells are range-partitioned into equal-sized shards, which also splits skewed cells. Each query is
routed to the shards that contain its cells, and only each shard's top-k results are merged.
The required search depth depends on the data, so `calibrate` measures it against brute force.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.llm.columns import draw
from callmeter.session import materialize

MIN_CENTROIDS, MAX_CENTROIDS = 64, 256

_ENTRIES_PER_CELL = 16
_K_MEANS_ITERATIONS = 12
_QUERIES_PER_BATCH = 256
_QUERIES_PER_TRAVERSAL = 2048
_RESULT_SCHEMA = "query_id long, vec_id long, cell int, score double"


class IndexCells(NamedTuple):
    """The centroids of each subspace and the entry count of each cell (centroid pair)."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray


class MultiIndex(NamedTuple):
    """The indexed entries (`vec_id`, `embedding`, `cell`) and their cell metadata."""

    entries: DataFrame
    cells: IndexCells


class Calibration(NamedTuple):
    """A search depth and its recall on the sampled queries, measured against brute force."""

    depth: int
    recall: float


def build_index(
    vectors: DataFrame, sample_size: int = 20_000, seed: int = 0
) -> MultiIndex:
    """Index all valid rows, fitting centroids on at most `sample_size` of them.

    A row is dropped if its id is null, or if its vector is null, is all zeros, differs from the
    most common dimension or has a null or non-finite component. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored. Empty input produces
    an index that returns no results.
    """
    valid_df = _filter_valid_vectors(vectors)
    dim_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dim, count = dim_counts_df.orderBy(F.desc("count"), "length").first() or (2, 0)
    deduplicated_df = _deduplicate_vectors(valid_df, dim)
    sample_df = deduplicated_df.filter(draw("vec_id") * count < sample_size).orderBy(
        draw("vec_id")
    )
    sample = _to_matrix(sample_df.limit(sample_size).toArrow()["embedding"], dim)
    num_centroids = min(
        max(math.isqrt(count // _ENTRIES_PER_CELL), MIN_CENTROIDS), MAX_CENTROIDS
    )
    rng = np.random.default_rng(seed)
    first, second = (
        _fit_k_means(subvectors, num_centroids, rng)
        for subvectors in _split_subvectors(sample)
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        left, right = _split_subvectors(_to_matrix(embeddings, dim))
        return pa.array(
            _find_nearest_centroids(left, first) * len(second)
            + _find_nearest_centroids(right, second),
            pa.int32(),
        )

    entries_df = materialize(
        deduplicated_df.withColumn(
            "cell", F.arrow_udf(assign_cells, "int")("embedding")
        )
    )
    sizes = np.zeros(len(first) * len(second), np.int64)
    for cell_id, size in entries_df.groupBy("cell").count().collect():
        sizes[cell_id] = size
    return MultiIndex(entries_df, IndexCells(first, second, sizes))


def calibrate(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    max_queries: int = 256,
) -> Calibration:
    """Find the minimum depth that reaches `target_recall` at `k` on up to `max_queries` queries."""
    cells = index.cells
    dim = _vector_dimension(index.cells)
    sample = (
        _deduplicate_vectors(_filter_valid_vectors(queries), dim)
        .orderBy(draw("vec_id"))
        .limit(max_queries)
        .toArrow()
    )
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["embedding"], dim)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_vectors = _to_matrix(batch["embedding"], dim)
            yield _select_top_k(
                query_ids,
                query_vectors,
                batch,
                entry_vectors,
                query_vectors @ entry_vectors.T,
                k,
            )

    ground_truth_df = _rank_top_k(
        index.entries.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
    )
    neighbour_cells = dict(
        ground_truth_df.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    required_depths = []
    for query_id, vector in zip(query_ids.tolist(), query_vectors):
        cell_order = np.argsort(
            np.add.outer(*_centroid_distances(cells, vector)).ravel()
        )
        cell_offsets = np.empty_like(cells.sizes)
        cell_offsets[cell_order] = (
            np.cumsum(cells.sizes[cell_order]) - cells.sizes[cell_order]
        )
        required_depths.extend(
            cell_offsets[cell_id] + 1 for cell_id in neighbour_cells.get(query_id, ())
        )
    if not required_depths:
        return Calibration(k + 1, 1.0)
    depth = max(
        int(np.quantile(required_depths, target_recall, method="higher")), k + 1
    )
    return Calibration(depth, float(np.mean(np.array(required_depths) <= depth)))


def search(
    index: MultiIndex, queries: DataFrame, k: int, depth: int, block_rows: int = 1 << 15
) -> DataFrame:
    """Return the top `k` of at least `depth` candidates per query: `query_id, rank, vec_id, score`.

    Scores are exact double-precision inner products, with ties broken by the smaller id. A query
    never matches its own id, and queries that `build_index` would drop return no results. Each task
    holds about `block_rows` entries and as many queries at a time.
    """
    cells = index.cells
    dim = _vector_dimension(index.cells)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shard_rows = min(block_rows, int(cells.sizes.sum()) // parallelism + 1)
    cell_offsets = np.cumsum(cells.sizes) - cells.sizes
    first_shard = cell_offsets // shard_rows
    last_shard = (cell_offsets + cells.sizes - 1) // shard_rows

    def assign_shards(entry_cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        cell_ids = entry_cells.to_numpy()
        return pa.array(
            (cell_offsets[cell_ids] + id_hashes.to_numpy() % cells.sizes[cell_ids])
            // shard_rows
        )

    def route_queries(embeddings: pa.Array) -> pa.Array:
        """Return each query's shards, encoding its probed cells as a distance cutoff (`reach`)."""
        routes, shards = [], np.arange(last_shard[-1] + 1)
        for vector in _to_matrix(embeddings, dim):
            distances = dict(nearest_cells(cells, vector, max(depth, k + 1)))
            probed_cells, max_distance = np.sort(np.fromiter(distances, int)), max(
                distances.values(), default=0
            )
            num_started = np.searchsorted(
                first_shard[probed_cells], shards, side="right"
            )
            num_ended = np.searchsorted(last_shard[probed_cells], shards)
            routes.append(
                [
                    (shard, max_distance)
                    for shard in shards[num_started > num_ended].tolist()
                ]
            )
        return pa.array(
            routes, pa.list_(pa.struct({"shard": pa.int64(), "reach": pa.float64()}))
        )

    def rerank(shard_queries: pa.Table, shard_entries: pa.Table) -> pa.Table:
        shard_entries = shard_entries.sort_by("cell")
        entry_vectors = _to_matrix(shard_entries["embedding"], dim)
        cell_ids = shard_entries["cell"].to_numpy()
        results = []
        for start in range(0, max(len(shard_queries), 1), _QUERIES_PER_BATCH):
            batch = shard_queries.slice(start, _QUERIES_PER_BATCH)
            query_vectors = _to_matrix(batch["embedding"], dim)
            scores = _score_candidates(
                cells, query_vectors, batch["reach"].to_numpy(), entry_vectors, cell_ids
            )
            results.append(
                _select_top_k(
                    batch["vec_id"].to_numpy(),
                    query_vectors,
                    shard_entries,
                    entry_vectors,
                    scores,
                    k,
                )
            )
        return pa.Table.from_batches(results)

    valid_queries_df = _deduplicate_vectors(_filter_valid_vectors(queries), dim)
    num_partitions = max(
        valid_queries_df.count() // _QUERIES_PER_TRAVERSAL, parallelism
    )
    route = F.arrow_udf(route_queries, "array<struct<shard: long, reach: double>>")(
        "embedding"
    )
    routes_df = materialize(
        valid_queries_df.repartition(num_partitions).withColumn("route", route)
    )
    shard = F.arrow_udf(assign_shards, "long")("cell", F.xxhash64("vec_id"))
    salted_queries_df, salted_entries_df = salt_shards(
        routes_df.select("vec_id", "embedding", F.inline("route")),
        index.entries.withColumn("shard", shard),
        block_rows,
    )
    cogrouped = salted_queries_df.groupBy("shard", "group").cogroup(
        salted_entries_df.groupBy("shard", "group")
    )
    results_df = _rank_top_k(cogrouped.applyInArrow(rerank, _RESULT_SCHEMA), k)
    return results_df.select("query_id", "rank", "vec_id", "score")


def salt_shards(
    queries: DataFrame, entries: DataFrame, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each `shard`'s queries into groups of about `group_size`; replicate entries per `group`.

    Replication therefore scales with a shard's own query count rather than the total. Entries of
    shards with no queries are dropped.
    """
    num_groups = F.ceil(F.count("*") / group_size).alias("groups")
    group_counts_df = materialize(queries.groupBy("shard").agg(num_groups))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(group_counts_df, "shard", "left")
            .withColumn("group", salt)
            .drop("groups")
        )

    query_salt = F.pmod(F.xxhash64("vec_id"), "groups")
    all_salts = F.sequence(F.lit(0), F.col("groups") - 1)
    return add_salt(queries, query_salt), add_salt(entries, F.explode(all_salts))


def nearest_cells(
    cells: IndexCells, vector: np.ndarray, depth: int
) -> Iterator[tuple[int, float]]:
    """Yield non-empty cells and summed distances, nearest first, until they cover `depth` entries.

    Each subspace's centroids are sorted by distance, so the heap needs only the next pair per row.
    """
    distances = _centroid_distances(cells, vector)
    rows, columns = (np.argsort(dists, kind="stable").tolist() for dists in distances)
    row_distances, column_distances = (np.sort(dists).tolist() for dists in distances)
    heap = [(row_distances[0] + column_distances[0], 0, 0)]
    while heap and depth > 0:
        distance, row, column = heapq.heappop(heap)
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )
        if column + 1 < len(columns):
            heapq.heappush(
                heap,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        cell_id = rows[row] * len(columns) + columns[column]
        if size := cells.sizes.item(cell_id):
            depth -= size
            yield cell_id, distance


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _deduplicate_vectors(valid_df: DataFrame, dim: int) -> DataFrame:
    matching_dim_df = valid_df.filter(F.size("embedding") == dim)
    return matching_dim_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _rank_top_k(results_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _vector_dimension(cells: IndexCells) -> int:
    return cells.first.shape[1] + cells.second.shape[1]


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dim)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _centroid_distances(
    cells: IndexCells, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    left, right = _split_subvectors(vectors)
    return -(left @ cells.first.T), -(right @ cells.second.T)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - 0.5 * (centroids * centroids).sum(axis=1)).argmax(
        axis=1
    )


def _fit_k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = rng.permutation(np.unique(points, axis=0))[:num_centroids]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _score_candidates(
    cells: IndexCells,
    query_vectors: np.ndarray,
    max_distances: np.ndarray,
    entry_vectors: np.ndarray,
    cell_ids: np.ndarray,
) -> np.ndarray:
    """Return each query's inner products with entries in its probed cells, and -inf elsewhere."""
    unique_cells, offsets, sizes = np.unique(
        cell_ids, return_index=True, return_counts=True
    )
    row_distances, column_distances = (
        dists.T for dists in _centroid_distances(cells, query_vectors)
    )
    rows, columns = np.divmod(unique_cells, len(cells.second))
    tolerances = 1e-12 * (
        np.abs(row_distances).max(axis=0) + np.abs(column_distances).max(axis=0)
    )
    is_probed = (
        row_distances[rows] + column_distances[columns] <= max_distances + tolerances
    )
    scores = np.full((len(query_vectors), len(entry_vectors)), -np.inf)
    for query_indices, start, size in zip(
        map(np.flatnonzero, is_probed), offsets, sizes
    ):
        scores[query_indices, start : start + size] = (
            query_vectors[query_indices] @ entry_vectors[start : start + size].T
        )
    return scores


def _select_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    entries: pa.Table | pa.RecordBatch,
    entry_vectors: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Select the top `k` entries for each query from a score matrix.

    Matrix multiplication may round the scores of identical vectors differently. Candidates in or
    within rounding error of the top `k` are therefore rescored with a sequential sum over their
    components before ties are broken.
    """
    entry_ids = entries["vec_id"].to_numpy()
    scores[query_ids[:, None] == entry_ids] = -np.inf
    tolerances = (
        1e-9 * np.abs(query_vectors).sum(axis=1) * np.abs(entry_vectors).max(initial=0)
    )
    result_query_ids = []
    result_indices = []
    result_scores = []
    for query_id, vector, row, tolerance in zip(
        query_ids, query_vectors, scores, tolerances
    ):
        candidates = np.flatnonzero(row > -np.inf)
        if len(candidates) > k:
            candidates = candidates[
                row[candidates] >= np.partition(row[candidates], -k)[-k] - tolerance
            ]
        exact_scores = np.cumsum(entry_vectors[candidates] * vector, axis=1)[:, -1]
        top_k = np.lexsort((entry_ids[candidates], -exact_scores))[:k]
        result_query_ids += [query_id] * len(top_k)
        result_indices += candidates[top_k].tolist()
        result_scores += exact_scores[top_k].tolist()
    return pa.record_batch(
        {
            "query_id": np.array(result_query_ids, np.int64),
            "vec_id": entry_ids[result_indices],
            "cell": entries["cell"].to_numpy()[result_indices],
            "score": np.array(result_scores, np.float64),
        }
    )
