"""Fixed and variable-length integer payloads as Column expressions.

* 8-byte big-endian two's complement longs (published word counts).
* 4-byte big-endian unsigned ints (schema ids in registry frames).
* Zig-zag variable-length longs (Avro ``int``/``long``), 7 bits per byte, low
  groups first, high bit set on every byte but the last.
* 8-byte little-endian IEEE doubles (Avro ``double``).

All of them are hex-string manipulations of built-in functions, so they run
in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def long_to_be8(col: str | Column) -> Column:
    """A 64-bit integer as 8 bytes, big-endian two's complement; null stays null."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("bigint")), 16, "0"))


def be8_to_long(col: str | Column) -> Column:
    """8 big-endian bytes back to a signed 64-bit integer; any other length gives null."""
    c = _c(col)
    return F.when(F.octet_length(c) == 8, F.conv(F.hex(c), 16, -10).cast("bigint"))


def uint_to_be4(col: str | Column) -> Column:
    """A non-negative integer below 2^32 as 4 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("bigint")), 8, "0"))


def be4_to_uint(col: str | Column) -> Column:
    """4 big-endian bytes as an unsigned integer (BIGINT)."""
    return F.conv(F.hex(_c(col)), 16, 10).cast("bigint")


def zigzag_varint(col: str | Column) -> Column:
    """A 64-bit integer as an Avro ``long`` (or ``int``): zig-zag, then base-128 groups."""
    n = _c(col).cast("bigint")
    zz = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    pieces = []
    for i in range(10):
        group = F.shiftrightunsigned(zz, 7 * i).bitwiseAND(F.lit(0x7F))
        if i < 9:
            rest = F.shiftrightunsigned(zz, 7 * (i + 1))
            byte = F.when(rest != 0, group.bitwiseOR(F.lit(0x80))).otherwise(group)
        else:
            # The tenth group holds the top bit only; JVM shifts are taken mod 64,
            # so there is no "rest" to test beyond it.
            byte = group
        piece = F.lpad(F.hex(byte), 2, "0")
        if i > 0:
            piece = F.when(F.shiftrightunsigned(zz, 7 * i) != 0, piece)
        pieces.append(piece)
    return F.unhex(F.concat_ws("", *pieces))


def double_le8(col: str | Column) -> Column:
    """A double as its 8 IEEE-754 bytes, little-endian."""
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), _c(col).cast("double")).cast("bigint")
    h = F.lpad(F.hex(bits), 16, "0")
    return F.unhex(F.concat(*[F.substring(h, 15 - 2 * i, 2) for i in range(8)]))


def avro_string(col: str | Column) -> Column:
    """A string as Avro writes it: zig-zag byte length, then the UTF-8 bytes."""
    b = _c(col).cast("binary")
    return F.concat(zigzag_varint(F.octet_length(b)), b)


def avro_boolean(col: str | Column) -> Column:
    """A boolean as one byte, 00 or 01."""
    return F.unhex(F.when(_c(col), F.lit("01")).otherwise(F.lit("00")))
