"""Keyed pseudonyms as Column expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def pseudonym(handle: Column, secret: str) -> Column:
    """HMAC-SHA256 of a handle's bytes under ``secret``, as 64 lower-case hex digits; null stays null.

    The two key blocks are worked out once, on the driver.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, handle.cast("binary")), 256))), 256)
