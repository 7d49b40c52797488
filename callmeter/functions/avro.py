"""Arrow UDFs for Avro binary encoding and decoding of flat records.

Spark's `from_avro` requires an extra package and accepts malformed strings and overlong varints,
which this pipeline must route to dead letters. These functions support the subset of Avro used by
event schemas: primitive fields, optionally in a union with null. They are vectorized, processing
one field across a whole Arrow batch at a time, so no Python code runs per row.
"""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors can run the UDFs without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Arrow type for each Avro primitive. Strings stay binary until Spark has validated them.
PRIMITIVES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "bytes": pa.binary(),
    "string": pa.binary(),
}


class Field(NamedTuple):
    """An Avro record field. `null_branch` is the union index of null, or None if required."""

    name: str
    kind: str
    null_branch: int | None = None


def decode(
    schema_id: Column, payload: Column, schemas: Mapping[int, Sequence[Field]]
) -> Column:
    """Decode each payload by its schema ID into a struct containing the fields of all schemas.

    The struct is null if the ID is unknown or the payload does not start with a well-formed record.
    """
    types = {
        field.name: PRIMITIVES[field.kind]
        for fields in schemas.values()
        for field in fields
    }
    record_type = pa.struct(types)

    @F.arrow_udf(from_arrow_type(record_type))
    def decode_avro(ids: pa.Array, payloads: pa.Array) -> pa.Array:
        ids = pc.if_else(payloads.is_valid(), ids, None).fill_null(-1).to_numpy()
        arrays = [pa.nulls(1, record_type)]
        take_indices = np.zeros(len(ids), np.int64)
        for known_id in schemas.keys() & np.unique(ids).tolist():
            rows = np.flatnonzero(ids == known_id)
            take_indices[rows] = sum(map(len, arrays)) + np.arange(len(rows))
            arrays.append(
                _VectorizedReader(payloads.take(rows)).records(
                    schemas[known_id], record_type
                )
            )
        return pa.concat_arrays(arrays).take(take_indices)

    return decode_avro(schema_id, payload)


def encode(fields: Sequence[Field], values: Sequence[Column]) -> Column:
    """Encode one column per field as a minimal-length Avro record. Types must already match."""

    @F.arrow_udf("binary")
    def encode_avro(*arrays: pa.Array) -> pa.Array:
        return _concat_binary(*map(_encode_field, fields, arrays))

    return encode_avro(*values)


class _VectorizedReader:
    """Batch Avro reader with one cursor per record. The `sound` mask is False if malformed."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        self.data = np.frombuffer(data, np.uint8)
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.sound = np.ones(len(payloads), bool)

    def records(
        self, fields: Sequence[Field], record_type: pa.StructType
    ) -> pa.StructArray:
        decoded = {field.name: self._field(field) for field in fields}
        nulls = pa.nulls(len(self.sound))
        arrays = [
            decoded.get(field.name, nulls).cast(field.type) for field in record_type
        ]
        return pa.StructArray.from_arrays(
            arrays, type=record_type, mask=pa.array(~self.sound)
        )

    def _field(self, field: Field) -> pa.Array:
        present = self.sound.copy()
        if field.null_branch is not None:
            branch = self._integers(present, 64)
            self.sound &= (branch == 0) | (branch == 1)
            present = self.sound & (branch != field.null_branch)

        arrow_type = PRIMITIVES[field.kind]
        if field.kind in ("string", "bytes"):
            return self._byte_strings(present)
        if field.kind in ("int", "long"):
            values = self._integers(present, arrow_type.bit_width)
        elif field.kind == "boolean":
            flags = self._fixed_width(present, np.dtype("u1"))
            self.sound &= flags <= 1
            values = flags == 1
        else:
            values = self._fixed_width(present, np.dtype(f"<f{arrow_type.byte_width}"))
        return pa.array(values, mask=~(present & self.sound))

    def _integers(self, present: np.ndarray, bits: int) -> np.ndarray:
        """Read zigzag varints of at most `bits` bits, returning 0 where the field is absent."""
        zigzag = np.zeros(len(present), np.uint64)
        rows = np.flatnonzero(present)
        for shift in range(0, bits, 7):
            in_bounds = self.position[rows] < self.end[rows]
            self.sound[rows[~in_bounds]] = False
            rows = rows[in_bounds]
            byte = self.data[self.position[rows]]
            self.position[rows] += 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if bits - shift < 7:
                self.sound[rows[byte >> (bits - shift) != 0]] = False
            rows = rows[byte >= 0x80]
            if not rows.size:
                break
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def _advance(self, lengths: np.ndarray) -> np.ndarray:
        """Advance the cursors by `lengths` bytes and return their previous positions."""
        start = self.position
        self.sound &= (lengths >= 0) & (lengths <= self.end - start)
        self.position = start + np.where(self.sound, lengths, 0)
        return start

    def _fixed_width(self, present: np.ndarray, dtype: np.dtype) -> np.ndarray:
        start = self._advance(present * dtype.itemsize)
        mask = present & self.sound
        values = np.zeros(len(present), dtype)
        values[mask] = (
            self.data[start[mask, None] + np.arange(dtype.itemsize)].ravel().view(dtype)
        )
        return values

    def _byte_strings(self, present: np.ndarray) -> pa.Array:
        start = self._advance(self._integers(present, 64))
        # Split the buffer at each value's start and end, so the even-indexed slices are the values.
        slices = _build_binary_array(
            np.column_stack([start, self.position]).ravel(), self.data
        )
        return slices.take(pa.array(np.arange(0, len(slices), 2), mask=~present))


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_binary(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*(part.cast(pa.binary()) for part in parts), b"")


def _encode_varints(values: pa.Array) -> pa.Array:
    signed = values.cast(pa.int64()).fill_null(0).to_numpy()
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bits = max(int(zigzag.max(initial=0)).bit_length(), 1)
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    mask = shifted != 0
    mask[:, 0] = True
    encoded = shifted.astype(np.uint8) & 0x7F | (shifted > 0x7F).astype(np.uint8) << 7
    return _build_binary_array(
        np.concatenate([[0], mask.sum(axis=1).cumsum()]), encoded[mask]
    )


def _encode_field(field: Field, values: pa.Array) -> pa.Array:
    if field.kind in ("string", "bytes"):
        encoded = _concat_binary(_encode_varints(pc.binary_length(values)), values)
    elif field.kind in ("int", "long"):
        encoded = _encode_varints(values)
    else:
        fixed_width = values.cast(pa.uint8()) if field.kind == "boolean" else values
        encoded = fixed_width.view(pa.binary(fixed_width.type.byte_width))

    if field.null_branch is None:
        if values.null_count:
            raise ValueError(f"the required field {field.name} is null")
        return encoded
    present = values.is_valid()
    branch = _encode_varints(
        pc.if_else(present, 1 - field.null_branch, field.null_branch)
    )
    return _concat_binary(branch, pc.if_else(present, encoded.cast(pa.binary()), b""))
