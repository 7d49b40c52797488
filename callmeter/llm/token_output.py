"""Tokenise a corpus into ordered binary files and read them back.

Texts are range-partitioned on the sort keys in a single shuffle. Each task tokenises its partition
and streams it into files in the `plane_files` format. A file is renamed to its final name only once
complete, and retries are idempotent: they write the same bytes under the same names. The manifest,
a Parquet table written last, lists each file with the corpus offset of its first token:

    <output_dir>/part-<task>-<number>.planes
    <output_dir>/manifest
"""

import re
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callmeter.llm.plane_files import TOKEN_ID_DTYPE, PlaneReader, PlaneWriter
from callmeter.llm.text_arrays import to_utf8_bytes
from callmeter.sources.files import Directory

_REMEMBERED_WORDS = 1 << 21
_WORD_CACHE_BYTES = 1 << 27
_WORDS_PER_BATCH = 256
_IDS_PER_BATCH = 1 << 21
# Capture the task number and the per-task file counter in Spark's output file names.
_FILE_NUMBER_PATTERNS = (r"/part-(\d+)[^/]*$", r"[-.]c(\d+)\.[^/]*$")


def stored_order() -> list[Column]:
    """Return sort keys that preserve the input files' row order, as `order` for `write_tokens`.

    Spark pads task numbers to five digits and file counters to three, so a large table's file names
    do not sort correctly as strings. Both are therefore compared numerically.
    """
    file = F.input_file_name()
    file_numbers = (
        F.regexp_extract(file, pattern, 1).try_cast("long")
        for pattern in _FILE_NUMBER_PATTERNS
    )
    return [
        *file_numbers,
        file,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def write_tokens(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_token_id: int,
    *,
    order: Sequence[Column | str] = ("doc_id",),
    by_word: bool = False,
    block_ids: int = 1 << 16,
    plane_bits: int = 8,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenise each `text` without truncation, append `eos_token_id` and write to `output_dir`.

    A null or empty text produces only `eos_token_id`. Nulls sort first, ties are broken by a hash
    of the text, and duplicate rows are preserved. Empty input gives an empty manifest. A file is
    closed once it holds `file_ids` tokens, and no document is split across files. Columns other
    than `doc_id`, `text` and those in `order` are ignored.

    `by_word` caches the encoding of each distinct word, which is several times faster. It requires
    a tokenizer that drops whitespace, and raises `ValueError` if a test string shows otherwise.
    `output_dir` must be new or empty, and may be on any file system accessible to both Spark and
    pyarrow, such as a shared disk, HDFS or S3.
    """
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if plane_bits not in (1, 8):
        raise ValueError("a plane is 1 or 8 bits wide")
    per_word_ids = b"".join(_encode(tokenizer, word) for word in (b"a", b"b", b"c"))
    if by_word and _encode(tokenizer, b" a \n\tb  c") != per_word_ids:
        raise ValueError("by_word needs a tokenizer that drops white space")
    directory = Directory(spark, output_dir)
    if directory.names():
        raise FileExistsError(f"{directory.path} is not empty")
    directory.create()
    location = directory.path
    eos_bytes = struct.pack("<I", eos_token_id)
    # A Python worker unpickles a broadcast only once, so the word cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, bytes]]:
        worker_tokenizer, cache = broadcast_state.value
        for batch in batches:
            if by_word:
                batch_ids = (
                    ids.as_py()
                    for ids in encode_by_word(worker_tokenizer, batch["text"], cache)
                )
            else:
                batch_ids = (
                    _encode(worker_tokenizer, text.as_py()) for text in batch["text"]
                )
            yield from zip(
                batch["doc_id"].to_pylist(), (ids + eos_bytes for ids in batch_ids)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), rows = _resolve_file_system(location), encode_batches(batches)
        for file_index, first_row in enumerate(rows):
            filename = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.planes"
            )
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                writer = PlaneWriter(stream, block_ids, plane_bits)
                for row in chain([first_row], rows):
                    writer.add(*row)
                    if writer.n_tokens >= file_ids:
                        break
                writer.finish()
            fs.move(temp_path, f"{root}/{filename}")
            yield pa.record_batch({"file": [filename], "n_tokens": [writer.n_tokens]})

    sort_keys = [f"key_{n}" for n in range(len(order) + 1)]
    manifest = (
        documents.select("doc_id", to_utf8_bytes(), *order, F.xxhash64("text"))
        .toDF("doc_id", "text", *sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, "file string, n_tokens long")
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{location}/manifest")


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (corpus offset), `n_tokens` and `ids`.

    `ids` is binary: little-endian unsigned 32-bit integers, ending with the EOS token id.
    """
    location = Directory(spark, input_dir).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_file_system(location)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                yield from _documents(PlaneReader(file), entry["start"])

    manifest = spark.read.parquet(f"{location}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _documents(reader: PlaneReader, file_start: int) -> Iterator[pa.RecordBatch]:
    bounds = np.cumulative_sum(reader.documents["n_tokens"], include_initial=True)
    batch_starts = np.flatnonzero(
        np.diff(bounds[1:] // _IDS_PER_BATCH, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*batch_starts, len(reader.documents)]):
        records = reader.documents[start:stop]
        offsets = bounds[start : stop + 1]
        ids = np.split(
            reader.ids(int(offsets[0]), int(offsets[-1])), offsets[1:-1] - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(records["doc_id"].copy(), mask=~records["has_id"]),
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": [token_ids.tobytes() for token_ids in ids],
            }
        )


def encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, pa.Array]
) -> pa.Array:
    """Return the token ids of binary texts, encoding only the words missing from `cache`.

    When the cache exceeds its word limit, it keeps the earliest words, as those tend to be the most
    frequent.
    """
    words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    cached_words, ids = (
        cache.get(key, pa.array([], pa.binary())) for key in ("words", "ids")
    )
    dict_encoded = pa.concat_arrays(
        [cached_words, words.values.view(pa.binary())]
    ).dictionary_encode()
    new_ids = (
        _encode_words(
            tokenizer,
            dict_encoded.dictionary.slice(start, _WORDS_PER_BATCH).to_pylist(),
        )
        for start in range(
            len(cached_words), len(dict_encoded.dictionary), _WORDS_PER_BATCH
        )
    )
    ids = pa.concat_arrays([ids, *new_ids])
    cache_size = len(ids) if len(ids) <= _REMEMBERED_WORDS else _REMEMBERED_WORDS // 2
    cache.update(words=dict_encoded.dictionary[:cache_size], ids=ids[:cache_size])
    if sum(array.nbytes for array in cache.values()) > _WORD_CACHE_BYTES:
        cache.clear()
    ids_per_text = pa.ListArray.from_arrays(
        words.offsets, ids.take(dict_encoded.indices[len(cached_words) :])
    )
    return pc.binary_join(ids_per_text, b"")


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> pa.Array:
    """Return each word's token ids using one tokenizer call, at half the cost of per-word calls."""
    line = b" ".join(words).decode(errors="replace")
    encoding = tokenizer.encode(line, add_special_tokens=False)
    word_starts = np.cumsum([0, *(len(word) + 1 for word in line.split(" "))])
    bounds = (
        np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        * TOKEN_ID_DTYPE.itemsize
    )
    buffers = (bounds.astype(np.int32), np.array(encoding.ids, TOKEN_ID_DTYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    ids = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow file system and path."""
    return FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", location).removeprefix("file:")
    )
