"""Portable, seeded pseudo-random draws from a key.

``rand`` and ``randomSplit`` depend on partitioning, so every draw here is
a hash of the key instead: ``H(salt)`` is the first 8 hexadecimal digits
of ``md5("<salt>:<seed>:<key>")`` read as an unsigned integer.  The same
definition is easy to write in any SQL engine, which makes splits,
folds and mini-batches reproducible everywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
# Modulus of the mini-batch draw: the Mersenne prime 2^31 - 1.
BATCH_MODULUS = 2**31 - 1
DEFAULT_TRAIN_FRACTION = 0.8


def _digest(salt: str, key: str | Column, seed: int) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key_col.cast("string")))


def _hex_to_long(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def key_hash(salt: str, key: str | Column = "row_id", seed: int = DEFAULT_SEED) -> Column:
    """H(salt): digits 1-8 of the salted MD5 digest as an unsigned 32-bit value."""
    return _hex_to_long(F.substring(_digest(salt, key, seed), 1, 8))


def key_hash_pair(salt: str, key: str | Column = "row_id", seed: int = DEFAULT_SEED) -> tuple[Column, Column]:
    """Digits 1-8 and 9-16 of the salted digest, as two unsigned values."""
    d = _digest(salt, key, seed)
    return _hex_to_long(F.substring(d, 1, 8)), _hex_to_long(F.substring(d, 9, 8))


def split_threshold(train_fraction: float = DEFAULT_TRAIN_FRACTION) -> int:
    """Rows with H('split') below this value are training rows."""
    return math.floor(train_fraction * 2**32)


def batch_threshold(batch_fraction: float) -> int:
    """Rows whose batch draw is below this value are in the mini-batch."""
    return math.floor(batch_fraction * BATCH_MODULUS)


def batch_draw(h1: str | Column, h2: str | Column, t: str | Column) -> Column:
    """The draw ``(h1 + t * h2) mod p`` of a row at descent step ``t``."""
    h1c = F.col(h1) if isinstance(h1, str) else h1
    h2c = F.col(h2) if isinstance(h2, str) else h2
    tc = F.col(t) if isinstance(t, str) else t
    return F.pmod(h1c + tc.cast("long") * h2c, F.lit(BATCH_MODULUS))
