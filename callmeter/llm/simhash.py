"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated, then assigned to one bucket for each of `radius + 1` bit bands. Two
fingerprints that differ in at most `radius` bits match on at least one band, so they share a
bucket. Oversized buckets are split recursively by the same rule, and buckets are hashed to shards.

Each shard is indexed by one or a few BK-trees. The trees are stored as rows and joined to the
fingerprints of the same shard, so Spark broadcasts them if their stored size is under the broadcast
threshold and shuffles them otherwise. A search emits a spanning forest, not every matching pair.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.llm.columns import document_key, pack_rows
from callmeter.llm.text_arrays import apply_text_udf
from callmeter.operators.agent_graph import connected_components
from callmeter.operators.joins import null_safe_join
from callmeter.session import collect_bounded, materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TREE_SIZE = 4096

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_PROBES_PER_BATCH = 512
# Up to this size, searching all trees of a bucket costs less than splitting it again.
_TREES_PER_BUCKET = 4


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Fingerprints that differ in at most `radius` bits share an edge, and each connected component
    is a group. Null and blank texts have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. Rows with a null id are grouped too, but nulls are ignored when choosing
    `component_id`, and sharing an id does not connect rows. Other columns are ignored, and empty
    input gives an empty result.
    """
    members = _assign_groups(documents, shingle_words, radius, tree_size)
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return null_safe_join(members, component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest id, nulls last."""
    members = _assign_groups(documents, shingle_words, radius, TREE_SIZE)
    first_key = F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    canonical_keys = members.groupBy("group").agg(first_key.alias("key")).select("key")
    # Spark also applies a row_number limit before the shuffle, so duplicates do not cause skew.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    row_without_text = F.col("row").withField("text", F.lit(0))
    deduplicated = (
        pack_rows(documents, key=document_key())
        .withColumn("tie", F.xxhash64(row_without_text.cast("string")))
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text` as the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Tied bits are set to 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        n_shingles = 0
        while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(
                -1, _FINGERPRINT_BITS
            )
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
            n_shingles = n_shingles + len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
        )

    return apply_text_udf(
        lambda texts: [list(map(compute_simhash, texts))], {"bits": pa.int64()}
    )["bits"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return (`high`, `low`) edges that transitively connect all fingerprints within `radius`."""
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {_FINGERPRINT_BITS - 1}")
    n_shards = 2 * (radius + 1) * fingerprints.count() // tree_size + 1
    buckets = _buckets(fingerprints, radius, _TREES_PER_BUCKET * tree_size)
    entries = buckets.select("fingerprint", F.pmod("bucket", n_shards).alias("shard"))
    oversized_shards = (
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / tree_size).alias("trees"))
        .filter(F.col("trees") > 1)
    )
    tree_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("trees", F.lit(1)))
    trees = materialize(
        entries.join(materialize(oversized_shards), "shard", "left")
        .groupBy("shard", tree_id.alias("tree"))
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("nodes"))
        .withColumn("parents", F.arrow_udf(_build_bk_trees, "array<int>")("nodes"))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["nodes"], batch["parents"], batch["probes"]):
                nodes, parents, probes = (cell.values.to_numpy() for cell in row)
                forest = np.zeros((2, 0), np.int64)
                for matches in search_bk_tree(nodes, parents, probes, radius):
                    forest = _build_spanning_forest(np.hstack([forest, matches]))
                yield pa.record_batch(list(forest), ["high", "low"])

    probes = trees.select(
        "shard", F.col("tree").alias("origin"), F.col("nodes").alias("probes")
    )
    n_partitions = int(trees.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        probes.join(trees, "shard")
        .filter(F.col("origin") <= F.col("tree"))
        .repartition(n_partitions, "shard", "origin", "tree")
        .mapInArrow(search_partition, "high long, low long")
    )


def build_bk_tree(nodes: np.ndarray) -> np.ndarray:
    """Build a BK-tree of distinct fingerprints and return each node's parent index.

    The first node is the root, and a parent has at most one child per Hamming distance. Insertion
    is vectorised over all nodes, one level at a time.
    """
    parents = np.zeros(len(nodes), np.int32)
    pending = np.arange(1, len(nodes))
    while len(pending):
        parent_indices = parents[pending].astype(np.intp)
        edges = parent_indices * (_FINGERPRINT_BITS + 1) + _hamming_distance(
            nodes[pending], nodes[parent_indices]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        child = pending[first_indices][inverse]
        pending, child = pending[child != pending], child[child != pending]
        parents[pending] = child
    return parents


def search_bk_tree(
    nodes: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of (probe, match) pairs within `radius`, excluding exact matches.

    At distance d from a node, only its edges from d - radius to d + radius can lead to a match.
    """
    children = np.zeros((len(nodes), _FINGERPRINT_BITS + 1 + 2 * radius), np.int32)
    edge_distances = _hamming_distance(nodes[1:], nodes[parents[1:]])
    children[parents[1:], edge_distances + radius] = np.arange(1, len(nodes))
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    for start in range(0, len(probes), _PROBES_PER_BATCH):
        active_probes = probes[start : start + _PROBES_PER_BATCH]
        frontier = np.zeros(len(active_probes), np.intp)
        matches = []
        while len(active_probes):
            distance = _hamming_distance(active_probes, nodes[frontier])
            is_match = (distance > 0) & (distance <= radius)
            matches.append([active_probes[is_match], nodes[frontier[is_match]]])
            candidates = child_windows[frontier, distance].ravel()
            valid_indices = np.flatnonzero(candidates)
            active_probes = active_probes[valid_indices // (2 * radius + 1)]
            frontier = candidates[valid_indices]
        yield np.hstack(matches)


def _assign_groups(
    documents: DataFrame, shingle_words: int, radius: int, tree_size: int
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `fingerprint` and `group` (lowest connected fingerprint)."""
    keyed = documents.select("doc_id", document_key(), fingerprint(shingle_words))
    fingerprints = materialize(keyed.toDF("doc_id", "key", "fingerprint"))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, radius, tree_size)
    )
    return fingerprints.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    ).withColumn("group", F.coalesce("group", "fingerprint"))


def _buckets(fingerprints: DataFrame, radius: int, most: int) -> DataFrame:
    """Bucket distinct fingerprints so that any two within `radius` share a `bucket`.

    A bucket holds the fingerprints that match on its `fixed` bits, and is split if it has more than
    `most` entries. Each split fixes more bits, so even the densest near-duplicate group needs only
    a few iterations.
    """
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    bucket = F.xxhash64("fixed", F.col("fingerprint").bitwiseAND(F.col("fixed")))
    can_split = F.bit_count("fixed") < _FINGERPRINT_BITS - radius
    masks, final_buckets = [0], []
    while masks:
        refined_masks = F.create_map(
            *(F.lit(x) for mask in masks for x in (mask, _refine_mask(mask, radius)))
        )
        entries = pending.distinct().withColumn(
            "fixed", F.explode(refined_masks[F.col("fixed")])
        )
        entries = entries.withColumn("bucket", bucket)
        sizes = entries.groupBy("bucket", "fixed").count()
        oversized_buckets = materialize(
            sizes.filter((F.col("count") > most) & can_split)
        )
        if masks := collect_bounded(oversized_buckets.select("fixed").distinct()):
            pending = materialize(
                entries.join(oversized_buckets, "bucket", "left_semi").drop("bucket")
            )
            entries = entries.join(oversized_buckets, "bucket", "left_anti")
        final_buckets.append(entries.select("fingerprint", "bucket"))
    return reduce(DataFrame.union, final_buckets)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return `mask` combined with each band of its unset bits, as signed 64-bit integers."""
    unset_bits = [
        bit
        for bit in (np.int64(1) << np.arange(_FINGERPRINT_BITS)).tolist()
        if not mask & bit
    ]
    return [mask + sum(unset_bits[band :: radius + 1]) for band in range(radius + 1)]


def _build_bk_trees(trees: pa.Array) -> pa.Array:
    return pa.array(
        [build_bk_tree(nodes.values.to_numpy()) for nodes in trees],
        pa.list_(pa.int32()),
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Use union-find to reduce `pairs` to edges from each value to its component's minimum."""
    values, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    parents = np.arange(len(values))
    endpoints = endpoints.reshape(2, -1)
    while (np.not_equal(*(roots := parents[endpoints]))).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    non_roots = np.flatnonzero(parents != np.arange(len(values)))
    return values[np.array([non_roots, parents[non_roots]])]
