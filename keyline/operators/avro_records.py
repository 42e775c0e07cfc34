"""Framed Avro records: header inspection, decoding by writer schema, validation."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions import avro, avro_body
from keyline.functions.avro import RecordSchema


def snake_case(name: str) -> str:
    """``measureDescription`` -> ``measure_description``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def frame_kind(value: Column) -> Column:
    """``registry_id`` (00 + 4-byte id), ``single_object`` (C3 01 + 8-byte fingerprint) or ``other``."""
    head = F.hex(F.substring(value, 1, 2))
    return (
        F.when((F.octet_length(value) >= 5) & F.startswith(head, F.lit("00")), F.lit("registry_id"))
        .when((F.octet_length(value) >= 10) & (head == F.lit("C301")), F.lit("single_object"))
        .otherwise(F.lit("other"))
    )


def writer_ref(value: Column) -> Column:
    """The writer reference of a frame: decimal schema id, or the fingerprint's 16 hex digits."""
    kind = frame_kind(value)
    return (
        F.when(kind == "registry_id", F.conv(F.hex(F.substring(value, 2, 4)), 16, 10))
        .when(kind == "single_object", F.lower(F.hex(F.substring(value, 3, 8))))
    )


def registry_id(value: Column) -> Column:
    """The schema id of a registry frame (null for other frames)."""
    return F.when(frame_kind(value) == "registry_id", F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"))


def _time_unit(kind: object) -> str | None:
    """The unit of a time type, also in a union with null."""
    return next((b[2] for b in avro_body.branches(kind) if isinstance(b, tuple)), None)


def _read_bodies(df: DataFrame, value: str, start: Column, resolution: avro.Resolution, reader: RecordSchema, out: str) -> DataFrame:
    """Read one writer's bodies into ``<out>_<field number>`` and ``<out>_error``."""
    cut = df.withColumn("_body", avro_body.cut(F.col(value), start, resolution.writer_types))
    fields = []
    for n, (kind, target) in enumerate(zip(resolution.writer_types, resolution.targets)):
        written = [avro_body.plain(b) for b in avro_body.branches(kind) if b != "null"]
        if len(written) == 1:  # of other unions the reader takes nothing
            fields.append((n, written[0], target))
    rough = cut.withColumns({f"_part_{n}": avro_body.rough(F.get("_body.parts", F.lit(n)), kind) for n, kind, _ in fields})
    values, errors = {}, []
    for n, kind, target in fields:
        wanted = reader.fields[target].type if target >= 0 else None
        found, error = avro_body.checked(F.col(f"_part_{n}"), kind, wanted and _time_unit(wanted))
        errors.append(error)
        if wanted:
            values[f"{out}_{target}"] = found.cast(avro.spark_type(wanted))
    for i, default in resolution.defaults:
        values[f"{out}_{i}"] = F.lit(default).cast(avro.spark_type(reader.fields[i].type))
    values[f"{out}_error"] = F.coalesce(*errors, F.col("_body.error"))
    return rough.withColumns(values).drop("_body", *[f"_part_{n}" for n, _, _ in fields])


def decode(
    df: DataFrame,
    registry: dict[int, RecordSchema],
    reader: RecordSchema,
    framing: str = "registry_id",
    expected_ids: set[int] | None = None,
    names: dict[str, str] | None = None,
    value: str = "value",
) -> DataFrame:
    """Add ``writer_id``, ``error`` and the reader schema's fields decoded from ``value``.

    ``framing`` is ``"registry_id"`` (00 + 4-byte id), ``"single_object"``
    (C3 01 + fingerprint) or ``"auto"`` (either, told apart by the first
    bytes).  ``registry`` maps schema ids to writer schemas; ``expected_ids``
    restricts which writer ids are accepted.  Rows that fail get null fields
    and an ``error``, and a null writer_id when the header is bad.
    """
    if framing not in ("registry_id", "single_object", "auto"):
        raise ValueError(f"unknown framing {framing!r}")
    keep, frame = df.columns, F.col(value)
    kind = frame_kind(frame) if framing == "auto" else F.when(frame_kind(frame) == framing, F.lit(framing)).otherwise(F.lit("other"))
    framed = df.withColumn("_frame", kind).withColumn("_ref", F.when(F.col("_frame") != "other", writer_ref(frame)))
    refs = {str(i): i for i in registry} | {avro.fingerprint64(schema).hex(): i for i, schema in registry.items()}
    ids = F.create_map(*[F.lit(x) for pair in refs.items() for x in pair])
    framed = framed.withColumn("_writer", F.try_element_at(ids, F.col("_ref")).cast("int"))

    resolutions = {i: avro.resolve(schema, reader) for i, schema in registry.items()}
    refused = F.when(frame.isNull(), "null value").when(F.col("_frame") == "other", "bad header")
    refused = refused.when(F.col("_writer").isNull(), F.when(F.col("_frame") == "registry_id", "unknown schema id").otherwise("unknown fingerprint"))
    if expected_ids is not None:
        refused = refused.when(~F.col("_writer").isin(*expected_ids), "unexpected schema id")
    for i, resolution in resolutions.items():
        if resolution.error:
            refused = refused.when(F.col("_writer") == i, resolution.error)
    read = framed.withColumn("_refused", refused)

    writers = [i for i, r in resolutions.items() if not r.error and (expected_ids is None or i in expected_ids)]
    header = F.when(F.col("_frame") == "registry_id", 5).otherwise(10)
    for i in writers:
        read = _read_bodies(read, value, F.when(F.col("_refused").isNull() & (F.col("_writer") == i), header), resolutions[i], reader, f"_w{i}")
    read = read.withColumn("_error", F.coalesce("_refused", *[f"_w{i}_error" for i in writers]))
    fields = []
    for n, field in enumerate(avro.record_struct(reader, names).fields):
        found = F.lit(None)
        for i in (i for i in writers if f"_w{i}_{n}" in read.columns):
            found = F.when(F.col("_writer") == i, F.col(f"_w{i}_{n}")).otherwise(found)
        fields.append(F.when(F.col("_error").isNull(), found).cast(field.dataType).alias(field.name))
    # The fields leave through a one-row generator, so that filters on them are
    # evaluated on computed values and not by reading the body again.
    return read.select(*keep, F.inline(F.array(F.struct(F.col("_writer").alias("writer_id"), F.col("_error").alias("error"), *fields))))


def required_violations(columns: list[str]) -> Column:
    """Names of the null columns among ``columns``, in the given order; empty when none."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def encode_framed(schema_id: int, schema: RecordSchema, columns: dict[str, Column]) -> Column:
    """00 + schema id + the record body encoded from ``columns``."""
    return avro.registry_frame(schema_id, avro.encode_record(schema, columns))
