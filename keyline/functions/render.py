"""Rendering records as text lines and JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(columns: list[str], keep_nulls: bool) -> Column:
    """A compact JSON object of ``columns`` in order; nulls written as null or left out."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false" if keep_nulls else "true"})


def labelled(label: str, *parts: Column, sep: str = ", ") -> Column:
    """``[label]: a, b`` with ``null`` printed for null parts, as Java string formatting does."""
    fmt = f"[{label.replace('%', '%%')}]: " + sep.join(["%s"] * len(parts))
    return F.format_string(fmt, *parts)


def receipt(value: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """``Receive record: <value> from <topic>-<partition>@<offset>``."""
    return F.format_string("Receive record: %s from %s-%s@%s", value, topic, partition, offset)
