"""Helpers for processing texts with numpy in blocks, to bound each task's memory use.

A text is never split across blocks, so a task's memory use is proportional to `BLOCK_BYTES` plus
its longest text, regardless of the total input size.
"""

import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 1 << 18

# Code points of Chinese and Japanese scripts, which have no spaces between words.
_CJK_CODE_POINTS = range(0x2E80, 0xA000)
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary, treating null as empty, so that invalid UTF-8 reaches Python safely."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def iter_text_blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (start index, texts) for consecutive blocks of about `BLOCK_BYTES`."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    block_starts = np.flatnonzero(
        np.diff(end_offsets // BLOCK_BYTES, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*block_starts, len(texts)]):
        yield start, texts[start:stop].to_pylist()


def apply_text_udf(
    compute: Callable[[list[bytes]], Sequence], fields: Mapping[str, pa.DataType]
) -> Column:
    """Build a struct column from blocks of `text`. `compute` returns one sequence per field."""
    struct = pa.struct(fields.items())

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(
                list(map(pa.array, compute(block), fields.values())),
                fields=list(struct),
            )
            for _, block in iter_text_blocks(texts)
        ]
        return pa.chunked_array(results, struct).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(struct))(to_utf8_bytes())


def normalise_text(text: bytes) -> str:
    """Decode a text, then apply NFKC normalisation and case folding."""
    return unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated code points and text boundaries, with a space on both sides of each text."""
    joined = "".join(f" {text} " for text in texts)
    bounds = np.cumsum([0, *(len(text) + 2 for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), bounds


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each 64-bit value."""
    for multiplier in _HASH_MULTIPLIERS:
        values = values * multiplier
        values ^= values >> 31
    return values


def hash_words(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each word (an alphanumeric run or one CJK character)."""
    alnum_indices = np.flatnonzero(np.strings.isalnum(code_points.view("<U1")))
    chars = code_points[alnum_indices]
    is_cjk = (chars >= _CJK_CODE_POINTS.start) & (chars < _CJK_CODE_POINTS.stop)
    is_word_start = (np.diff(alnum_indices, prepend=-2) > 1) | is_cjk
    is_word_start[1:] |= is_cjk[:-1]
    word_starts = np.flatnonzero(is_word_start)
    positions = np.arange(len(alnum_indices)) - np.repeat(
        word_starts, np.diff(word_starts, append=len(alnum_indices))
    )
    char_hashes = hash_uint64((positions << 21 | chars).view(np.uint64))
    return np.add.reduceat(char_hashes, word_starts), alnum_indices[word_starts]


def find_segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map each of the sorted `positions` to the index of its segment, as delimited by `bounds`."""
    return np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.searchsorted(positions, bounds))
    )
