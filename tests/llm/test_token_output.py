"""Tests for token files: lossless round trips, ordering and random access."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callmeter import session
from callmeter.llm.plane_files import (
    TOKEN_ID_DTYPE,
    PlaneReader,
    PlaneWriter,
    to_planes,
)
from callmeter.llm.queries import TOKENIZER_FILENAME, token_planes
from callmeter.llm.token_output import (
    encode_by_word,
    read_tokens,
    stored_order,
    write_tokens,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_random_text,
    read_input_rows,
)


def tokenizer_path(filename: str = TOKENIZER_FILENAME) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def reference_token_ids(
    texts, tokenizer_filename: str = TOKENIZER_FILENAME
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_filename))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [
        np.array([*encoding.ids, 2], TOKEN_ID_DTYPE).tobytes() for encoding in encodings
    ]


def serialize_token_file(
    id_lists: list[list[int]], ids_per_block: int, plane_bits: int
) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, ids_per_block, plane_bits)
    for doc_id, token_ids in enumerate(id_lists):
        writer.add(doc_id, np.array(token_ids, TOKEN_ID_DTYPE).tobytes())
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_splits_token_ids_into_byte_or_bit_planes():
    token_ids = np.array([0x04030201, 0x08070602], TOKEN_ID_DTYPE)
    assert to_planes(token_ids, 8).tolist() == [[1, 2], [2, 6], [3, 7], [4, 8]]
    assert to_planes(token_ids, 1)[:3].tolist() == [[0b1000_0000], [0b0100_0000], [0]]


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=30), max_size=6),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_arbitrary_token_ranges_round_trip(id_lists, ids_per_block, plane_bits, data):
    token_ids = [token_id for id_list in id_lists for token_id in id_list]
    reader = PlaneReader(
        pa.BufferReader(serialize_token_file(id_lists, ids_per_block, plane_bits))
    )
    start, stop = sorted(data.draw(st.integers(0, len(token_ids))) for _ in range(2))
    assert reader.ids(start, stop).tolist() == token_ids[start:stop]
    assert reader.documents["n_tokens"].tolist() == list(map(len, id_lists))


def test_corruption_is_detected_and_isolated_to_affected_chunk():
    file_bytes = serialize_token_file([list(range(1000))], 100, 8)
    # Deliberately corrupt one byte of the first chunk.
    reader = PlaneReader(
        pa.BufferReader(file_bytes[:40] + bytes([file_bytes[40] ^ 1]) + file_bytes[41:])
    )
    assert reader.ids(100, 103).tolist() == [100, 101, 102]
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError, match="not a whole file"):
        PlaneReader(pa.BufferReader(file_bytes[:-1]))


def test_encoding_by_word_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr("callmeter.llm.token_output._REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    cache = {}
    edge_cases = st.sampled_from(
        [*" \n\x1c\xa0a'İ\u0301\u0323\u0344\u1100\u1161", "<|endoftext|>"]
    )

    @settings(derandomize=True, database=None, deadline=None, max_examples=500)
    @given(
        st.lists(
            st.lists(edge_cases | st.characters(codec="utf-8"), max_size=30).map(
                "".join
            )
        )
    )
    def assert_encodings_match(texts):
        actual = encode_by_word(
            tokenizer, pa.array(texts, pa.binary()), cache
        ).to_pylist()
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            np.frombuffer(buffer, TOKEN_ID_DTYPE).tolist() for buffer in actual
        ] == expected
        assert len(cache["words"]) <= 50

    assert_encodings_match()


def test_sample_corpus_matches_reference_tokenizer(spark, data_dir):
    rows = sorted(read_input_rows(data_dir, "documents"), key=lambda row: row["doc_id"])
    token_buffers = reference_token_ids(row["text"] for row in rows)
    token_counts = [len(buffer) // 4 for buffer in token_buffers]
    doc_ids = (row["doc_id"] for row in rows)
    offsets = accumulate(token_counts, initial=0)
    expected = zip(doc_ids, offsets, token_counts, map(zlib.crc32, token_buffers))
    assert_same_rows(token_planes(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("name", "options"),
    [(TOKENIZER_FILENAME, {"by_word": True}), ("byte_bpe_50k.json", {"plane_bits": 1})],
)
def test_preserves_order_across_tasks_files_and_blocks(spark, tmp_path, name, options):
    edge_cases = ["it 's  ΟΔΟΣ a ́é\x0bx\x1cy z\x85w", "a<|endoftext|> b İ ²3 '", None]
    texts = [*edge_cases, *(generate_random_text(n, n) for n in range(60))]
    docs = documents(spark, texts).repartition(5)
    output_dir = tmp_path / "a b%20c"
    with session.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            docs,
            output_dir,
            tokenizer_path(name),
            2,
            block_ids=50,
            file_ids=200,
            **options,
        )
    token_buffers = reference_token_ids(texts, name)
    token_counts = [len(buffer) // 4 for buffer in token_buffers]
    expected = zip(
        range(len(texts)),
        accumulate(token_counts, initial=0),
        token_counts,
        token_buffers,
    )
    assert_same_rows(read_tokens(spark, output_dir), expected)
    assert len(list(output_dir.glob("*.planes"))) > 12


def test_writes_all_edge_case_rows_with_null_ids_first(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    write_tokens(docs, tmp_path, tokenizer_path(), 2, by_word=True)
    doc_ids, texts = zip(*collect_rows(docs, "doc_id", "text"))
    actual = collect_rows(
        read_tokens(spark, tmp_path).orderBy("start"), "doc_id", "ids"
    )
    assert_same_rows(actual, zip(doc_ids, reference_token_ids(texts)))
    assert [doc_id for doc_id, _ in actual] == [None, None, *range(8), 50, 50, 50]


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    write_tokens(documents(spark, []), tmp_path, tokenizer_path(), 2)
    assert collect_rows(read_tokens(spark, tmp_path)) == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ["text"]), tmp_path, tokenizer_path(), 2)


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    byte_bpe_path = tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        write_tokens(
            documents(spark, ["a b"]), tmp_path, byte_bpe_path, 2, by_word=True
        )


def test_preserves_stored_order_when_file_numbers_exceed_zero_padding(spark, tmp_path):
    part_numbers = [(7, 999), (7, 1000), (99_999, 0), (100_000, 0)]
    for doc_id, (task_id, file_index) in enumerate(part_numbers):
        arrow_table = pa.table({"doc_id": [doc_id], "text": ["word"]})
        pq.write_table(
            arrow_table,
            tmp_path / f"part-{task_id:05d}-job-c{file_index:03d}.snappy.parquet",
        )
    docs = spark.read.parquet(str(tmp_path))
    output_dir = tmp_path / "tokens"
    write_tokens(docs, output_dir, tokenizer_path(), 2, order=stored_order())
    tokens_df = read_tokens(spark, output_dir).orderBy("start")
    assert collect_rows(tokens_df, "doc_id") == [(0,), (1,), (2,), (3,)]
