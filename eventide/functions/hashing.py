"""The visitor bitmap's slot hash.

The slot of a user is a polynomial hash over the characters of the user id
written in decimal: ``h = h * seed + code(c)``, kept to ``bits`` bits. The
mask is applied after every step, which gives the same result as masking at
the end and never overflows a long (so ANSI mode stays quiet).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults of the visitor bitmap: 2^29 slots and multiplier 61.
DEFAULT_BITS = 29
DEFAULT_SEED = 61


def slot_hash(user: str | Column, seed: int = DEFAULT_SEED,
              bits: int = DEFAULT_BITS) -> Column:
    """Slot in ``[0, 2^bits)`` of each value, hashed over its decimal text."""
    col = F.col(user) if isinstance(user, str) else user
    mask = (1 << bits) - 1
    chars = F.split(col.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("long"),
        lambda h, c: F.when(c == "", h).otherwise(
            (h * F.lit(seed) + F.ascii(c).cast("long")).bitwiseAND(F.lit(mask))))


def slot_hash_py(text: str, seed: int = DEFAULT_SEED, bits: int = DEFAULT_BITS) -> int:
    """The same hash in plain Python, for checks and small lookups."""
    mask = (1 << bits) - 1
    h = 0
    for ch in text:
        h = (h * seed + ord(ch)) & mask
    return h
