"""The JSON count payload: an object whose only member is ``count``.

Decoding follows the strictness of a bean-bound JSON reader with a nullable
64-bit ``count`` field:

* ``ok`` -- one JSON object (any JSON white space) whose only member is
  ``count`` (exact case) holding an integer, an integer in a string (``"42"``),
  a number with a fraction or exponent (truncated toward zero) or ``null``;
  ``{}`` decodes with a null count.
* ``empty`` -- the value is null or zero bytes.
* ``invalid`` -- anything else, with a reason: ``malformed`` (not UTF-8, not one
  complete JSON object), ``unknown_field`` (a member other than ``count``) or
  ``bad_type`` (booleans, other strings, nested values, out of 64-bit range).

Everything is a built-in Column expression over the variant type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"
EMPTY = "empty"
INVALID = "invalid"

# A value that starts with an object and ends with one, JSON white space aside;
# the parser itself stops after the first complete value.
_OBJECT_SHAPE = r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*\z"

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# The one member a count payload may have.
FIELD = "count"

# The common clean form, {"count":N} with JSON white space and at most 18
# digits (always within 64 bits).  Rows matching it skip the JSON parser.
_CLEAN = r'^[ \t\n\r]*\{[ \t\n\r]*"count"[ \t\n\r]*:[ \t\n\r]*(-?(?:0|[1-9][0-9]{0,17}))[ \t\n\r]*\}[ \t\n\r]*\z'


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_count_decode(df: DataFrame, col: str = "value", prefix: str = "") -> DataFrame:
    """Add ``count``, ``status`` and ``reason`` decoded from the payload column ``col``.

    ``count`` is null unless status is ``ok``; ``reason`` is null unless status
    is ``invalid``.  Each expensive step (UTF-8 check, parse, key listing,
    member typing) is its own projection over the previous one's columns, so
    every function runs once per row instead of once per branch that uses it.
    Payloads in the clean ``{"count":N}`` form are read by one regular
    expression; the parser and the variant functions run only for the rest,
    so they stay cheap.
    """
    raw = F.col(col)
    keep = list(df.columns)
    a = df.withColumn("_jc_text", raw.cast("string"))
    a = a.withColumn("_jc_clean", F.regexp_extract(F.col("_jc_text"), _CLEAN, 1))
    clean = F.coalesce(F.col("_jc_clean") != F.lit(""), F.lit(False))
    b = a.withColumn(
        "_jc_parsed",
        F.when(
            ~clean & F.is_valid_utf8(F.col("_jc_text")) & F.col("_jc_text").rlike(_OBJECT_SHAPE),
            F.try_parse_json(F.concat(F.lit("["), "_jc_text", F.lit("]"))),
        ),
    )
    # The parser stops after the first value.  Text behind it shows as a second
    # element of an array, or breaks an object that holds the value.
    b = b.withColumn(
        "_jc_parsed",
        F.when(
            F.col("_jc_parsed").isNotNull()
            & F.try_variant_get("_jc_parsed", "$[1]", "variant").isNull()
            & F.try_parse_json(F.concat(F.lit('{"v":'), "_jc_text", F.lit("}"))).isNotNull(),
            F.try_variant_get("_jc_parsed", "$[0]", "variant"),
        ),
    )
    c = b.withColumns(
        {
            "_jc_keys": F.when(F.col("_jc_parsed").isNotNull(), F.json_object_keys(F.col("_jc_text"))),
            "_jc_member": F.try_variant_get(F.col("_jc_parsed"), f"$.{FIELD}", "variant"),
        }
    )
    d = c.withColumns(
        {
            "_jc_kind": F.schema_of_variant(F.col("_jc_member")),
            "_jc_long": F.try_variant_get(F.col("_jc_member"), "$", "bigint"),
        }
    )
    kind = F.col("_jc_kind")
    keys = F.col("_jc_keys")
    only_field = (F.size(keys) == 0) | ((F.size(keys) == 1) & (F.element_at(keys, 1) == F.lit(FIELD)))
    numeric = kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    value_ok = (
        F.col("_jc_member").isNull()
        | (kind == F.lit("VOID"))
        | ((numeric | (kind == F.lit("STRING"))) & F.col("_jc_long").isNotNull())
    )
    empty = raw.isNull() | (F.octet_length(raw) == 0)
    e = d.withColumns(
        {
            "_jc_empty": empty,
            prefix + "reason": F.when(empty | clean, F.lit(None).cast("string"))
            .when(F.col("_jc_parsed").isNull() | keys.isNull(), F.lit("malformed"))
            .when(~only_field, F.lit("unknown_field"))
            .when(~value_ok, F.lit("bad_type")),
        }
    )
    f = e.withColumn(
        prefix + "status",
        F.when(F.col("_jc_empty"), F.lit(EMPTY)).when(F.col(prefix + "reason").isNotNull(), F.lit(INVALID)).otherwise(F.lit(OK)),
    )
    g = f.withColumn(
        prefix + "count",
        F.when(clean, F.col("_jc_clean").cast("bigint")).when(F.col(prefix + "status") == F.lit(OK), F.col("_jc_long")),
    )
    # The decoded fields leave through a one-row generator: filters on them are
    # then evaluated above it, on computed values, instead of being rewritten
    # into the decode expressions and run a second time below.
    fields = F.struct(*[F.col(prefix + n).alias(prefix + n) for n in ("count", "status", "reason")])
    return g.select(*keep, F.inline(F.array(fields)))


def count_json(col: str | Column) -> Column:
    """A count as the compact JSON payload ``{"count":N}``, ``{"count":null}`` for null."""
    return F.to_json(F.struct(_c(col).cast("bigint").alias("count")), {"ignoreNullFields": "false"})
