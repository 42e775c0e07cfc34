"""Avro binary payloads for flat records, without the spark-avro package.

Supported schemas are records whose fields are primitives (``null``,
``boolean``, ``int``, ``long``, ``float``, ``double``, ``bytes``, ``string``),
the ``timestamp-millis`` / ``timestamp-micros`` logical types, and unions of
those.  Other schemas are rejected on the driver.

* Encoding is pure Column expressions (:func:`encode_record`).
* Decoding is Column expressions too (:mod:`keyline.functions.avro_body`);
  fields resolve to the reader schema by name (:func:`resolve`).
* The schema fingerprint is CRC-64-AVRO over the Parsing Canonical Form, both
  as the Avro specification defines them.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyline.functions import binary

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Frame headers: a registry frame is 00 + 4-byte big-endian schema id; a
# single-object frame is C3 01 + 8-byte little-endian fingerprint.
REGISTRY_MAGIC = b"\x00"
SINGLE_OBJECT_MAGIC = b"\xc3\x01"

# CRC-64-AVRO: the empty fingerprint, also the polynomial of the table.
_CRC64_EMPTY = 0xC15D213AA4D7A795


def _crc64_table() -> list[int]:
    table = []
    for i in range(256):
        fp = i
        for _ in range(8):
            fp = (fp >> 1) ^ (_CRC64_EMPTY & -(fp & 1))
        table.append(fp)
    return table


_CRC64_TABLE = _crc64_table()


class UnsupportedSchema(ValueError):
    """A schema outside the flat-record subset this module handles."""


@dataclass(frozen=True)
class Field:
    name: str
    type: object  # a primitive name, ("union", [branches]) or ("logical", base, logical)
    default: object
    has_default: bool


@dataclass(frozen=True)
class RecordSchema:
    fullname: str
    fields: tuple[Field, ...]
    text: str

    @property
    def name(self) -> str:
        return self.fullname.rsplit(".", 1)[-1]


def _field_type(t):
    if isinstance(t, str):
        if t not in PRIMITIVES:
            raise UnsupportedSchema(f"type {t!r} is not a primitive")
        return t
    if isinstance(t, list):
        return ("union", tuple(_field_type(b) for b in t))
    if isinstance(t, dict):
        base = t.get("type")
        logical = t.get("logicalType")
        if base in PRIMITIVES:
            if logical in ("timestamp-millis", "timestamp-micros") and base == "long":
                return ("logical", base, logical)
            return base
    raise UnsupportedSchema(f"field type {t!r} is not supported")


def parse_schema(text: str) -> RecordSchema:
    """Parse a flat record schema, rejecting anything this module cannot handle."""
    s = json.loads(text)
    if not isinstance(s, dict) or s.get("type") != "record":
        raise UnsupportedSchema("only record schemas are supported")
    name = s["name"]
    ns = s.get("namespace")
    fullname = name if ("." in name or not ns) else f"{ns}.{name}"
    fields = []
    for f in s["fields"]:
        fields.append(Field(f["name"], _field_type(f["type"]), f.get("default"), "default" in f))
    return RecordSchema(fullname, tuple(fields), text)


def _canonical_type(t) -> str:
    if isinstance(t, str):
        return json.dumps(t)
    if t[0] == "union":
        return "[" + ",".join(_canonical_type(b) for b in t[1]) + "]"
    return json.dumps(t[1])  # logical types keep only their base type


def canonical_form(schema: RecordSchema) -> str:
    """Parsing Canonical Form: full names, only parsing attributes, fixed key order, no spaces."""
    fields = ",".join(
        '{"name":' + json.dumps(f.name) + ',"type":' + _canonical_type(f.type) + "}" for f in schema.fields
    )
    return '{"name":' + json.dumps(schema.fullname) + ',"type":"record","fields":[' + fields + "]}"


def fingerprint64(schema: RecordSchema) -> bytes:
    """CRC-64-AVRO of the Parsing Canonical Form, as 8 little-endian bytes."""
    fp = _CRC64_EMPTY
    for b in canonical_form(schema).encode("utf-8"):
        fp = (fp >> 8) ^ _CRC64_TABLE[(fp ^ b) & 0xFF]
    return struct.pack("<Q", fp)


_SPARK_TYPES: dict[str, DataType] = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "bytes": BinaryType(),
    "string": StringType(),
}


def spark_type(t) -> DataType:
    """The Spark type a field decodes to."""
    if isinstance(t, str):
        if t == "null":
            return StringType()
        return _SPARK_TYPES[t]
    if t[0] == "logical":
        return TimestampType()
    branches = [b for b in t[1] if b != "null"]
    if len(branches) != 1:
        raise UnsupportedSchema("only unions of null and one other type are supported")
    return spark_type(branches[0])


def record_struct(schema: RecordSchema, names: dict[str, str] | None = None) -> StructType:
    """The Spark struct of a record, optionally renaming fields."""
    names = names or {}
    return StructType([StructField(names.get(f.name, f.name), spark_type(f.type)) for f in schema.fields])


# ----------------------------------------------------------------------------
# Encoding, as Column expressions.


def _encode_value(t, col: Column) -> Column:
    if isinstance(t, tuple) and t[0] == "logical":
        unit = F.unix_millis(col) if t[2] == "timestamp-millis" else F.unix_micros(col)
        return binary.zigzag_varint(unit)
    if t in ("int", "long"):
        return binary.zigzag_varint(col)
    if t == "string":
        return binary.avro_string(col)
    if t == "bytes":
        b = col.cast("binary")
        return F.concat(binary.zigzag_varint(F.octet_length(b)), b)
    if t == "boolean":
        return binary.avro_boolean(col)
    if t == "double":
        return binary.double_le8(col)
    raise UnsupportedSchema(f"cannot encode {t!r} with Column expressions")


def encode_record(schema: RecordSchema, columns: dict[str, Column]) -> Column:
    """The Avro binary body of ``schema`` from one Column per field.

    Every field must be non-null (callers validate required fields first);
    unions are not encoded here.
    """
    return F.concat(*[_encode_value(f.type, columns[f.name]) for f in schema.fields])


def registry_frame(schema_id: int, body: Column) -> Column:
    """00, the schema id as 4 big-endian bytes, then the body."""
    return F.concat(F.unhex(F.lit("00" + f"{schema_id:08x}")), body)


def single_object_frame(schema: RecordSchema, body: Column) -> Column:
    """C3 01, the schema's 8-byte fingerprint, then the body (header computed once)."""
    return F.concat(F.unhex(F.lit((SINGLE_OBJECT_MAGIC + fingerprint64(schema)).hex())), body)


# ----------------------------------------------------------------------------
# Schema resolution.


def _promotable(writer, reader) -> bool:
    if writer == reader:
        return True
    w = writer[1] if isinstance(writer, tuple) and writer[0] == "logical" else writer
    r = reader[1] if isinstance(reader, tuple) and reader[0] == "logical" else reader
    if w == r:
        return True
    return (w, r) in {
        ("int", "long"), ("int", "float"), ("int", "double"), ("long", "float"),
        ("long", "double"), ("float", "double"), ("string", "bytes"), ("bytes", "string"),
    }


@dataclass(frozen=True)
class Resolution:
    """How a writer schema's fields map onto a reader schema."""

    writer_types: tuple
    targets: tuple  # reader field index per writer field, or -1 to skip
    defaults: tuple  # (reader index, default value) for reader fields the writer lacks
    error: str | None


def resolve(writer: RecordSchema, reader: RecordSchema) -> Resolution:
    """Match writer fields to reader fields by name, as Avro schema resolution does."""
    if writer.name != reader.name:
        return Resolution((), (), (), "record type differs from the reader's")
    index = {f.name: i for i, f in enumerate(reader.fields)}
    targets = []
    for f in writer.fields:
        i = index.get(f.name, -1)
        if i >= 0 and not _promotable(f.type, reader.fields[i].type):
            return Resolution((), (), (), f"field {f.name} has an incompatible type")
        targets.append(i)
    present = {f.name for f in writer.fields}
    defaults = []
    for i, f in enumerate(reader.fields):
        if f.name not in present:
            if not f.has_default:
                return Resolution((), (), (), f"writer lacks field {f.name}, which has no default")
            defaults.append((i, f.default))
    return Resolution(tuple(f.type for f in writer.fields), tuple(targets), tuple(defaults), None)
