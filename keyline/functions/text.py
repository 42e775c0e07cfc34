"""Text payloads: UTF-8 decoding, case folding, the word tokenizer, JSON string literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters outside ASCII letters, digits and underscore: the
# separator of the word tokenizer (java.util.regex "\W+" without Unicode flags).
WORD_SEPARATORS = "[^A-Za-z0-9_]+"

# One JSON string literal with optional JSON white space around it.
JSON_STRING_LITERAL = (
    r'^[ \t\n\r]*"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"[ \t\n\r]*\z'
)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(col: str | Column) -> Column:
    """Bytes as UTF-8 text; each maximal invalid sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(_c(col).cast("string"))


def utf8_repaired(col: str | Column) -> Column:
    """True where the bytes held invalid UTF-8 (null for null input)."""
    return ~F.is_valid_utf8(_c(col).cast("string"))


def utf8_bytes(col: str | Column) -> Column:
    """Text back to UTF-8 bytes."""
    return _c(col).cast("binary")


def fold_case(col: str | Column) -> Column:
    """Unicode default lower-case mapping, the same on every machine.

    Plain ``lower`` follows the JVM's locale, where Turkish turns I into a
    dotless i; under a Unicode collation it follows none.
    """
    return F.collate(F.lower(F.collate(_c(col), "UNICODE")), "UTF8_BINARY")


def split_words(col: str | Column, separators: str = WORD_SEPARATORS) -> Column:
    """Tokenize a line the way ``String.split(regex)`` does.

    Cut at every separator run, keep a leading empty token and drop trailing
    ones: ``''`` gives ``['']``, a non-empty line made only of separators gives
    ``[]``, ``' a'`` gives ``['', 'a']`` and ``'a b.'`` gives ``['a', 'b']``.
    Separator runs are maximal, so an empty token can only stand first or
    last.  Built from ``split``/``slice`` so it stays inside code generation.
    """
    c = _c(col)
    return words_between(c, split_at(c, separators), separators)


def split_at(col: str | Column, separators: str = WORD_SEPARATORS) -> Column:
    """The text between all separator runs, empty ends included."""
    return F.split(_c(col), separators, -1)


def words_between(col: str | Column, parts: str | Column, separators: str = WORD_SEPARATORS) -> Column:
    """The tokens of ``split_words``, given the line and what ``split_at`` made of it.

    Both are used several times, so for speed they should be computed columns.
    """
    c, parts = _c(col), _c(parts)
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(c.rlike(f"^(?:{separators})$"), F.array().cast("array<string>"))
        .when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, F.lit(1), F.size(parts) - 1))
        .otherwise(parts)
    )


def json_string_literal(col: str | Column) -> Column:
    """Text as a JSON string literal: quoted, with quote, backslash and control characters escaped."""
    return F.to_json(_c(col).cast("variant"))


def decode_json_string(col: str | Column) -> Column:
    """Decode one JSON string literal (JSON white space around it allowed), else null.

    The literal is checked against the JSON string grammar first, so trailing
    tokens, bare numbers and unescaped control characters are rejected; then
    all escapes are resolved and surrogate pairs joined.
    """
    c = _c(col)
    return F.when(
        c.rlike(JSON_STRING_LITERAL),
        F.try_variant_get(F.try_parse_json(c), "$", "string"),
    )
