"""Message wire format: a zero magic byte, a four-byte big-endian schema ID, then the payload."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = b"\x00"
HEADER_BYTES = 5


def add_header(payload: Column, schema_id: int) -> Column:
    """Prepend the magic byte and schema ID to a payload."""
    return F.concat(F.lit(MAGIC + schema_id.to_bytes(4, "big")), payload)


def _if_framed(value: Column, expr: Column) -> Column:
    return F.when(F.length(value) >= HEADER_BYTES, expr)


def _read_unsigned_int(value: Column, position: int, length: int) -> Column:
    return F.conv(F.hex(F.substring(value, position, length)), 16, 10).cast("long")


def magic_byte(value: Column) -> Column:
    """Return the first byte (0 to 255), or null if the value is shorter than a header."""
    return _if_framed(value, _read_unsigned_int(value, 1, 1).cast("int"))


def schema_id(value: Column) -> Column:
    """Return the header's schema ID, or null if the value is shorter than a header."""
    return _if_framed(value, _read_unsigned_int(value, 2, 4))


def extract_payload(value: Column) -> Column:
    """Return the bytes after the header, or null if the value is shorter than a header."""
    return _if_framed(value, F.substr(value, F.lit(HEADER_BYTES + 1)))


def has_magic(value: Column) -> Column:
    """Check whether the value starts with the magic byte."""
    return F.substring(value, 1, 1) == F.lit(MAGIC)
