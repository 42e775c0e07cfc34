"""The schema registry table: schema ids, subjects and Avro schema texts.

A registry holds a handful of schemas per subject, so it is read to the driver
once (behind a size check) to build decoders; its rows travel to executors
with the decoding function, never the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from keyline.functions.avro import RecordSchema, UnsupportedSchema, fingerprint64, parse_schema

# Largest registry read to the driver; larger ones are an error, not a truncation.
MAX_SCHEMAS = 10_000


def load_registry(schemas: DataFrame, max_schemas: int = MAX_SCHEMAS) -> dict[int, RecordSchema]:
    """Parse the ``(schema_id, schema_json)`` rows into writer schemas.

    Schemas outside the supported flat-record subset are left out, so records
    written with them decode as unknown; their ids are logged as a warning.
    """
    rows = schemas.select("schema_id", "schema_json").limit(max_schemas + 1).collect()
    if len(rows) > max_schemas:
        raise ValueError(f"schema registry has more than {max_schemas} schemas")
    registry, unread = {}, []
    for r in rows:
        try:
            registry[int(r.schema_id)] = parse_schema(r.schema_json)
        except (UnsupportedSchema, ValueError, KeyError):
            unread.append(r.schema_id)
    if unread:
        logging.getLogger(__name__).warning("records of these schema ids can't be decoded: %s", sorted(unread))
    return registry


def fingerprint_table(spark: SparkSession, registry: dict[int, RecordSchema]) -> DataFrame:
    """One row per schema: schema_id and its fingerprint as 16 lower-case hex digits (stored byte order)."""
    rows = [(sid, fingerprint64(s).hex()) for sid, s in sorted(registry.items())]
    return spark.createDataFrame(rows, "schema_id INT, fingerprint STRING")

