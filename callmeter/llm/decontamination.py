"""Detect benchmark contamination in training text with spaced seeds (Ma, Tromp and Li, 2002).

A seed is a hash of the words selected by a fixed mask, so changes to skipped words do not affect
it. Benchmark and document seeds are joined, and the words around each hit are compared. A leak is
any `WINDOW` consecutive words that match an item with at most `SUBSTITUTIONS` mismatches. There are
no false negatives: wherever the mismatches fall, at least one mask avoids them. Shorter items are
compared over their own length, with shorter masks and fewer allowed mismatches.

Documents are read once and their text is never shuffled. A Bloom filter of benchmark seeds drops
nearly all document seeds before the join, and the rest include only a few words of context.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmeter.llm.columns import document_key, pack_rows, unpack_rows
from callmeter.llm.text_arrays import (
    iter_text_blocks,
    to_code_points,
    normalise_text,
    hash_uint64,
    to_utf8_bytes,
    hash_words,
)
from callmeter.session import materialize

WINDOW = 13
SUBSTITUTIONS = 2
# `#` marks a word included in the seed and `-` a word that is skipped.
MASKS = ("#-######", "###-####", "####--#--##")
# Masks for items shorter than a window, mapped to the item lengths (in words) they apply to.
SHORT_MASKS = {"###": range(3, 5), "##-##": range(5, 10), "###-###": range(10, WINDOW)}
SHORTEST_ITEM = min(lengths.start for lengths in SHORT_MASKS.values())

_ALL_MASKS = (*MASKS, *SHORT_MASKS)
# A window containing a seed starts at most this many words before it.
_LEAD = WINDOW - min(map(len, MASKS))
# Cap the Bloom filter at 2**22 64-bit words (32 MB). Overfilling it only adds false positives.
_MAX_FILTER_BITS = 22
_BIT_SHIFTS = (0, 6, 12)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `contaminated` and `leaks` (the `item_id`, `first_word` and `last_word` of each overlap).

    Words are alphanumeric runs, indexed from 0; case, punctuation and whitespace are ignored.
    Items shorter than a window must match at full length, with proportionally fewer substitutions:
    one is allowed for seven or more words. Items under `SHORTEST_ITEM` words are too short to
    indicate contamination and are ignored. A passage shared by several items is listed for each.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Null ids and
    duplicate rows are preserved, and each row is evaluated on its own full text.
    Result columns replace input columns of the same name; all other columns pass through.
    """
    leak = F.struct("first_word", "last_word", "item_id")
    by_document = _find_overlaps(documents, benchmark).groupBy("key")
    leaks = materialize(
        by_document.agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )
    return unpack_rows(
        pack_rows(documents, key=document_key()).join(leaks, "key", "left"),
        contaminated=F.col("leaks").isNotNull(),
        leaks=F.coalesce("leaks", F.array()),
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows `find_leaks` would not flag, unchanged. Extra columns may have any name."""
    matches = _find_verified_matches(documents, _extract_benchmark_seeds(benchmark))
    contaminated_keys = materialize(matches.select("key").distinct())
    return (
        pack_rows(documents, key=document_key())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the verified word span for each document `key`, benchmark item and alignment."""
    benchmark_seeds = materialize(_extract_benchmark_seeds(benchmark))
    return (
        _find_verified_matches(documents, benchmark_seeds)
        .join(benchmark_seeds, ["seed", "expected"])
        .groupBy(
            "key", "item_id", (F.col("position") - F.col("offset")).alias("alignment")
        )
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )


def _extract_benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    renames = {"key": "item_id", "position": "offset", "context": "expected"}
    return _extract_seeds(benchmark, F.col("item_id")).withColumnsRenamed(renames)


def _find_verified_matches(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Return the seed hits that fall within a leak, deduplicating shared item contexts first."""
    contexts = materialize(items.select("seed", "mask", "expected").distinct())
    mask_ids = [mask_id for (mask_id,) in contexts.select("mask").distinct().collect()]
    seeds = _extract_seeds(
        documents, document_key(), _build_bloom_filter(contexts), mask_ids
    )
    hits = seeds.drop("mask").join(contexts, "seed")

    def count_matches(start: Column) -> Column:
        """Count the matching words in a window; return null if it extends beyond either text."""
        return F.aggregate(
            F.slice("same", start + 1, WINDOW), F.lit(0), lambda acc, x: acc + x
        )

    window_starts = F.sequence(F.lit(0), F.lit(_LEAD))
    item_length = F.size(F.array_compact("expected"))
    mismatch_count = F.size(F.filter("same", lambda is_match: is_match == 0))
    is_short_item_match = (
        (item_length < WINDOW)
        & (F.size(F.array_compact("same")) == item_length)
        & (mismatch_count * WINDOW <= item_length * SUBSTITUTIONS)
    )
    context_start = F.col("position") - _LEAD
    item_start = (
        context_start + F.array_position(F.transform("expected", F.isnotnull), True) - 1
    )
    first_word = F.coalesce(context_start + F.array_min("windows"), item_start)
    end = F.coalesce(
        context_start + F.array_max("windows") + WINDOW, item_start + item_length
    )
    match_flags = F.zip_with(
        "context", "expected", lambda word, expected: (word == expected).cast("int")
    )
    is_verified = (F.size("windows") > 0) | is_short_item_match
    span = F.struct(first_word.alias("first_word"), (end - 1).alias("last_word"))
    return (
        hits.withColumn("same", match_flags).withColumn(
            "windows",
            F.filter(
                window_starts,
                lambda start: count_matches(start) >= WINDOW - SUBSTITUTIONS,
            ),
        )
        # A filter would be pushed down into the join and repeat the word comparison per window.
        .select(
            "key",
            "seed",
            "expected",
            "position",
            F.inline(F.when(is_verified, F.array(span))),
        )
    )


def _extract_seeds(
    texts: DataFrame,
    key: Column,
    bloom: np.ndarray | None = None,
    mask_ids: Sequence[int] = range(len(_ALL_MASKS)),
) -> DataFrame:
    """Return `key`, `seed`, `mask`, `position` and `context` for seeds that pass the Bloom filter.

    `context` holds the hash of every word that a window around the seed can cover, null-padded at
    text boundaries. Without a filter, texts are benchmark items and masks are chosen by length.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, block in iter_text_blocks(batch["text"]):
                text_indices, columns = _extract_block_seeds(block, bloom, mask_ids)
                if len(text_indices):
                    yield pa.record_batch(
                        {"key": batch["key"].take(row_offset + text_indices), **columns}
                    )

    keyed = texts.select(key.alias("key"), to_utf8_bytes().alias("text"))
    key_type = keyed.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, seed long, mask long, position long, context array<int>"
    return keyed.mapInArrow(extract, schema)


def _extract_block_seeds(
    texts: Sequence[bytes], bloom: np.ndarray | None, mask_ids: Sequence[int]
) -> tuple[np.ndarray, dict]:
    code_points, character_bounds = to_code_points(
        [normalise_text(text) for text in texts]
    )
    word_hashes, word_starts = hash_words(code_points)
    bounds = np.searchsorted(word_starts, character_bounds)
    results = [np.zeros((4, 0), np.int64)]
    for mask_id in mask_ids:
        mask = _ALL_MASKS[mask_id]
        seeds = np.zeros(max(len(word_hashes) - len(mask) + 1, 0), np.uint64)
        factors = (
            hash_uint64(
                np.arange(len(mask), dtype=np.uint64) + np.uint64(1 + mask_id * WINDOW)
            )
            | 1
        )
        for offset, (symbol, factor) in enumerate(zip(mask, factors)):
            if symbol == "#":
                seeds += word_hashes[offset:][: len(seeds)] * factor
        seed_starts = (
            np.arange(len(seeds))
            if bloom is None
            else _probe_bloom_filter(bloom, seeds)
        )
        text_indices = np.searchsorted(bounds, seed_starts, side="right") - 1
        is_valid = seed_starts + len(mask) <= bounds[text_indices + 1]
        if bloom is None:
            lengths = np.minimum(np.diff(bounds), WINDOW)
            is_valid &= np.isin(lengths, SHORT_MASKS.get(mask, WINDOW))[text_indices]
        seed_starts = seed_starts[is_valid]
        results.append(
            [
                text_indices[is_valid],
                seed_starts,
                seeds[seed_starts].view(np.int64),
                np.full(len(seed_starts), mask_id),
            ]
        )
    text_indices, seed_starts, seeds, seed_mask_ids = np.hstack(results)

    context_indices = seed_starts[:, None] + np.arange(-_LEAD, WINDOW)
    out_of_bounds = (context_indices < bounds[text_indices, None]) | (
        context_indices >= bounds[text_indices + 1, None]
    )
    context_hashes = word_hashes.take(context_indices, mode="clip").astype(np.int32)
    context = pa.ListArray.from_arrays(
        np.arange(len(seed_starts) + 1) * context_indices.shape[1],
        pa.array(context_hashes.ravel(), mask=out_of_bounds.ravel()),
    )
    position = seed_starts - bounds[text_indices]
    return text_indices, {
        "seed": seeds,
        "mask": seed_mask_ids,
        "position": position,
        "context": context,
    }


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits pick a word, its low bits set three bits."""
    size_bits = min((4 * items.count() + 1).bit_length(), _MAX_FILTER_BITS)
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int((seed >> {n}) & 63))" for n in _BIT_SHIFTS)
    )
    word_index = F.shiftrightunsigned("seed", 64 - size_bits).alias("word")
    nonzero_words = (
        items.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom = np.zeros(1 << size_bits, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    filter_words = bloom.take((seeds >> (65 - len(bloom).bit_length())).view(np.int64))
    indices = np.flatnonzero(filter_words)
    for shift in _BIT_SHIFTS:
        indices = indices[
            (filter_words[indices] >> (seeds[indices] >> shift & 63) & 1) == 1
        ]
    return indices
