"""Exact key bounds of row prefixes without sorting the table.

A prefix of ``n`` rows by a numeric key is the rows whose key is at most
the ``n``-th smallest key.  Sorting all keys, or a ``row_number`` window
over the whole table, would put every key through one task.  Instead the
key range of each wanted rank is narrowed by histograms: one aggregation
per round counts the rows in equal-width buckets of every open range,
and the bucket holding the rank becomes the next range, until that is a
single key.
Every round is one small aggregate over the table, and the number of
rounds grows with the logarithm of the key range.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def key_at_ranks(df: DataFrame, key: str, ranks: Sequence[int],
                 buckets: int = BUCKETS) -> dict[int, int | None]:
    """The ``r``-th smallest value (from 1) of the integer column ``key`` for each rank.

    Repeated key values count once per row.  A rank above the row count
    maps to None.  Null keys are ignored.
    """
    keys = df.select(F.col(key).cast("long").alias("k")).where(F.col("k").isNotNull())
    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.min("k").alias("lo"), F.max("k").alias("hi")).collect()[0]
    total, lo, hi = stats["n"], stats["lo"], stats["hi"]
    out: dict[int, int | None] = {}
    # Open searches: rank -> (lo, hi, rows below lo).
    open_: dict[int, tuple[int, int, int]] = {}
    for r in ranks:
        if r < 1:
            raise ValueError("ranks start at 1")
        if r > total:
            out[r] = None
        else:
            open_[r] = (lo, hi, 0)
    while open_:
        out.update({r: a for r, (a, b, _) in open_.items() if a == b})
        open_ = {r: s for r, s in open_.items() if r not in out}
        if not open_:
            break
        # One aggregation buckets the rows of every open range.
        tags = []
        for i, (r, (a, b, _)) in enumerate(open_.items()):
            width = (b - a) // buckets + 1
            # Wider than 64 bits, since keys may lie further apart than the largest long.
            bucket = F.call_function("div", F.col("k").cast("decimal(20,0)") - Decimal(a), F.lit(Decimal(width)))
            tags.append(F.when((F.col("k") >= a) & (F.col("k") <= b), F.struct(F.lit(i).alias("i"), bucket.alias("b"))))
        hist = (keys.select(F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
                .groupBy("t.i", "t.b").agg(F.count(F.lit(1)).alias("c")).collect())
        per: dict[int, list[tuple[int, int]]] = {}
        for row in hist:
            per.setdefault(row["i"], []).append((row["b"], row["c"]))
        nxt = {}
        for i, (r, (a, b, below)) in enumerate(open_.items()):
            width = (b - a) // buckets + 1
            acc = below
            for bk, c in sorted(per.get(i, [])):
                if acc + c >= r:
                    na = a + bk * width
                    nb = min(b, na + width - 1)
                    nxt[r] = (na, nb, acc)
                    break
                acc += c
        open_ = nxt
    return out
