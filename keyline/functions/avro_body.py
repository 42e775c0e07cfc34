"""Reading Avro bodies of flat records with Column expressions.

Where a field begins depends on the fields before it.  A fold over the fields'
layouts therefore cuts a body into the bytes of each field first; the values
are then computed from those bytes, all fields at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyline.functions import binary

# 0001-01-01 to the end of 9999, the range of Spark's timestamps.
MIN_MICROS = -62_135_596_800_000_000
MAX_MICROS = 253_402_300_799_999_999

# One character per byte: up to nine with the high bit, which says that more follow, and one without.
_WHOLE_NUMBER = r"^[\x80-\xff]{0,9}[\x00-\x7f]"

# How many bytes a value takes; numbers of variable length and texts with their length in front are marked.
NUMBER, SIZED = -1, -2
_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8, "int": NUMBER, "long": NUMBER, "string": SIZED, "bytes": SIZED}


def branches(kind: object) -> tuple:
    """The branches of a union; any other type is its own single branch."""
    return kind[1] if isinstance(kind, tuple) and kind[0] == "union" else (kind,)


def plain(kind: object) -> str:
    """The primitive type that a value is written as."""
    return kind if isinstance(kind, str) else kind[1]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bytes(value: Column, at: Column, size: Column | int) -> Column:
    size = F.lit(size) if isinstance(size, int) else size
    return F.substring(value, (at + 1).cast("int"), size.cast("int"))


def whole_number(digits: Column) -> Column:
    """The number that zig-zag base-128 ``digits`` (one character per byte) stand for."""
    digit = lambda i: F.ascii(F.substring(digits, i + 1, F.lit(1))).cast("long").bitwiseAND(F.lit(127))
    places = F.when(F.length(digits) > 0, F.sequence(F.lit(0), F.length(digits) - 1))
    bits = F.aggregate(places, F.lit(0).cast("long"), lambda n, i: n.bitwiseOR(F.call_function("shiftleft", digit(i), i * 7)))
    return _let(bits, lambda b: F.shiftrightunsigned(b, 1).bitwiseXOR(-b.bitwiseAND(F.lit(1))))


def cut(value: Column, start: Column, kinds: tuple) -> Column:
    """Cut the body of ``value`` that begins at ``start`` into the bytes of its fields, in ``parts``.

    A body that doesn't fit the ``kinds`` of its fields gets an ``error`` and
    the parts in front of it.  A null in a union is a null part.
    """
    total = F.octet_length(value)
    layouts = F.array(*[F.struct(F.lit(len(branches(k)) > 1 or k != branches(k)[0]).alias("union"), F.array(*[F.lit(_SIZES[plain(b)]) for b in branches(k)]).alias("sizes")) for k in kinds])

    def state(at: Column, error: Column | str | None, parts: Column) -> Column:
        error = error if isinstance(error, Column) else F.lit(error).cast("string")
        return F.struct(at.cast("int").alias("at"), error.alias("error"), parts.alias("parts"))

    def number(at: Column, parts: Column, use: Callable[[Column], Column]) -> Column:
        """``use`` the digits of the number at ``at``."""
        def found(text: Column) -> Column:
            short = F.when(F.length(text) < 10, F.lit("truncated")).otherwise(F.lit("varint too long"))
            return _let(F.regexp_extract(text, _WHOLE_NUMBER, 0), lambda d: F.when(d == "", state(at, short, parts)).otherwise(use(d)))

        return _let(F.decode(_bytes(value, at, 10), "ISO-8859-1"), found)

    def take(at: Column, size: Column, parts: Column, null: Column = F.lit(False)) -> Column:
        part = F.when(~null, _bytes(value, at, size))
        return F.when((size < 0) | (at + size > total), state(at, "truncated", parts)).otherwise(state(at + size, None, F.array_append(parts, part)))

    def one(at: Column, size: Column, parts: Column) -> Column:
        sized = lambda d: F.when(size == NUMBER, take(at, F.length(d), parts)).otherwise(_let(whole_number(d), lambda n: take(at + F.length(d), n, parts)))
        return F.when(size >= 0, take(at, size, parts, size == 0)).otherwise(number(at, parts, sized))

    def step(so_far: Column, layout: Column) -> Column:
        at, parts, sizes = so_far["at"], so_far["parts"], layout["sizes"]
        inside = lambda d: lambda branch: F.when(
            branch.between(0, F.size(sizes) - 1), _let(F.get(sizes, branch.cast("int")), lambda size: one(at + F.length(d), size, parts))
        ).otherwise(state(at, "bad union branch", parts))
        chosen = F.when(layout["union"], number(at, parts, lambda d: _let(whole_number(d), inside(d)))).otherwise(one(at, F.get(sizes, F.lit(0)), parts))
        return F.when(so_far["error"].isNotNull(), so_far).otherwise(chosen)

    def finish(s: Column) -> Column:
        left = F.when(s["error"].isNull() & (s["at"] < total), F.lit("bytes left over after the body")).otherwise(s["error"])
        return state(s["at"], left, s["parts"])

    return F.when(start.isNotNull(), F.aggregate(layouts, state(start, None, F.array().cast("array<binary>")), step, finish))


def rough(part: Column, kind: str) -> Column:
    """What a field's bytes say, before it is checked: a long, a text, or digits."""
    if kind in ("int", "long"):
        return _let(F.decode(part, "ISO-8859-1"), whole_number)
    if kind == "string":
        return part.cast("string")
    return F.hex(part) if kind in ("boolean", "float", "double") else part


def _real(digits: Column, size: int) -> Column:
    """A real number from the hex digits of its bytes, lowest first."""
    turned = F.concat(*[F.substring(digits, 2 * i - 1, 2) for i in range(size, 0, -1)])
    if size == 8:
        return F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), F.conv(turned, 16, -10).cast("long")).cast("double")
    # Digits from 8 on have the top bit set: they stand for a negative number.
    extended = F.concat(F.when(turned >= "8", F.lit("FFFFFFFF")).otherwise(F.lit("")), turned)
    return F.reflect(F.lit("java.lang.Float"), F.lit("intBitsToFloat"), F.conv(extended, 16, -10).cast("int")).cast("float")


def checked(found: Column, kind: str, time_unit: str | None = None) -> tuple[Column, Column]:
    """The value of a field from its :func:`rough` one, and what is wrong with it or null."""
    fine = F.lit(None).cast("string")
    if time_unit:
        size, build = (1000, F.timestamp_millis) if time_unit == "timestamp-millis" else (1, F.timestamp_micros)
        fits = found.between(-(-MIN_MICROS // size), MAX_MICROS // size)
        return F.when(fits, build(found)), F.when(~fits, F.lit("time out of range"))
    if kind == "int":
        fits = found.between(-(2**31), 2**31 - 1)
        return F.when(fits, found.cast("int")), F.when(~fits, F.lit("int out of range"))
    if kind == "string":
        return found, F.when(~F.is_valid_utf8(found), F.lit("string is not UTF-8"))
    if kind == "boolean":
        return found == "01", F.when(~found.isin("00", "01"), F.lit("bad boolean"))
    if kind in ("float", "double"):
        return F.when(found.isNotNull(), _real(found, 8 if kind == "double" else 4)), fine
    return found, fine


def with_first_text(value: Column, start: int, text: Column) -> Column:
    """``value`` with the text at ``start`` (the first field of a sound body) replaced; all other bytes stay."""
    at = F.lit(start)
    digits = F.regexp_extract(F.decode(_bytes(value, at, 10), "ISO-8859-1"), _WHOLE_NUMBER, 0)
    after = at + F.length(digits) + whole_number(digits)
    return F.concat(F.substring(value, 1, start), binary.avro_string(text), _bytes(value, after, F.octet_length(value) - after))
