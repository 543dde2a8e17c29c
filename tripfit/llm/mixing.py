"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source gets the same expected number of copies, target size over source size.
Its whole part is taken as is; the fraction is an inclusion probability. Sampling each document on
its own would leave the source's total off by chance, so the probabilities are moved instead: as
long as three documents are undecided, there is a direction that changes neither the expected
number of documents nor the expected number of words, and moving along it until a probability
reaches 0 or 1 decides a document at no cost. Two documents are left at most: the landing problem.

The moves run in small groups side by side. What each group leaves undecided is grouped again,
until one group a source is left, so no task ever holds a whole source.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.llm.stages import settled
from tripfit.sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2.0
GROUP_ROWS = 1000
#: Probabilities this close to 0 or 1 are decided.
CLOSE = 1e-9


def _move(chances: list[float], sizes: list[float], draw: float) -> None:
    """Move up to three undecided chances until one is 0 or 1, keeping what can be kept.

    With three, the number of documents and of words stay; with two, the number of words. The
    direction is drawn so that each chance keeps its expected value.
    """
    if len(chances) == 3:
        a, b, c = sizes
        way = [c - b, a - c, b - a]
        if not any(way):
            way = [1.0, -1.0, 0.0]
    else:
        a, b = sizes
        way = [b, -a] if a and b else [float(not a), float(bool(a))]
    up = min((1 - p) / w if w > 0 else p / -w for p, w in zip(chances, way) if w)
    down = min(p / w if w > 0 else (1 - p) / -w for p, w in zip(chances, way) if w)
    step = up if draw * (up + down) < down else -down
    for i, w in enumerate(way):
        chances[i] = min(1.0, max(0.0, chances[i] + step * w))


def flight(chances: list[float], sizes: list[float], rng: random.Random, last: bool = False) -> list[float]:
    """Decide all documents but two at most; with last, decide these too (the landing)."""
    chances = list(chances)
    held: list[int] = []
    undecided = [i for i, p in enumerate(chances) if CLOSE < p < 1 - CLOSE]
    while undecided or last and held:
        while undecided and len(held) < 3:
            held.append(undecided.pop())
        if len(held) < 3 and not last:
            break
        if len(held) == 1:
            chances[held[0]] = float(rng.random() < chances[held[0]])
        else:
            moved = [chances[i] for i in held]
            _move(moved, [sizes[i] for i in held], rng.random())
            for i, p in zip(held, moved):
                chances[i] = p
        held = [i for i in held if CLOSE < chances[i] < 1 - CLOSE]
    return [float(round(p)) if min(p, 1 - p) <= CLOSE else p for p in chances]


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MAX_COPIES
) -> DataFrame:
    """source, source_size and target from rows of (source, size).

    The sources, in code-point order with null last, take `weights` in turn and share `share` times
    all words by weight. A target stops at `most` times its source's size, and what is over is
    shared again by weight among the others. Sources that reach their limit are the first in the
    order of limit to weight, so one pass over the sources in that order finds the final share.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1)))
    listed = listed.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    everything = Window.partitionBy(F.lit(0))
    in_turn = everything.orderBy("full_at", F.col("source").asc_nulls_last())
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    rate = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The rate offered to a source once those before it are full; the first one that it doesn't fill sets it for the rest.
    listed = listed.withColumns({"rate": rate, "turn": F.row_number().over(in_turn)})
    listed = listed.withColumn("fills", F.col("rate") >= F.col("full_at"))
    final = F.min(F.when(~F.col("fills"), F.struct("turn", "rate"))).over(everything)["rate"]
    target = F.when(F.col("fills"), F.col("limit")).otherwise(F.col("weight") * final)
    return listed.select("source", "source_size", F.least(target, F.col("limit")).alias("target"))


def _decide(last: bool) -> Callable[[pa.Table], pa.Table]:
    def decide(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("size", "ascending"), ("chance", "ascending")])
        rng = random.Random(f"{rows.num_rows} {rows['draw'][0]}")
        chances = flight(rows["chance"].to_pylist(), rows["size"].to_pylist(), rng, last)
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))

    return decide


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    seed: int = 7,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    group_rows: int = GROUP_ROWS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """doc_id, size, source_size, target, copies and taken for every row of `docs`.

    size is the number of words, 0 for a null or empty text; copies, from 0 to 2, is how often the
    mix takes the document, and taken the words that gives. Documents of a source differ by one
    copy at most. A null source is a source of its own. The draws depend on doc_id and size alone,
    so reruns agree; repeated rows are documents of their own, and rows alike in everything that is
    returned may swap their results. `keep` names further columns to return.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", words.alias("size"), *keep)
    narrow = settled(spark, sized)
    targets = source_targets(narrow, weights, share)
    totals = targets.join(
        narrow.groupBy("source").agg(F.count("*").alias("rows")).withColumnRenamed("source", "same"),
        F.col("source").eqNullSafe(F.col("same")),
    ).drop("same")
    totals = settled(spark, totals)
    most = totals.agg(F.max("rows")).first()[0] or 0
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(MAX_COPIES)))
    rows = (
        narrow.join(totals.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same")))
        .drop("same")
        .withColumn("ratio", F.coalesce(ratio, F.lit(0.0)))
        .withColumn("copies", F.floor("ratio").cast("long"))
        .withColumn("chance", F.col("ratio") - F.col("copies"))
        .withColumn("draw", F.xxhash64(F.lit(seed), F.col("doc_id")))
        .drop("ratio")
    )
    done = None
    while True:
        last = most <= group_rows
        groups = F.greatest(F.ceil(F.col("rows") / group_rows), F.lit(1))
        grouped = rows.withColumn("part", F.pmod(F.xxhash64("draw", F.lit(most)), groups))
        decided = settled(spark, grouped.groupBy("source", "part").applyInArrow(_decide(last), grouped.schema).drop("part"))
        sure = decided.where(F.col("chance").isin(0.0, 1.0))
        done = sure if done is None else done.unionByName(sure)
        if last:
            break
        # Each group leaves two documents at most.
        rows = decided.where(~F.col("chance").isin(0.0, 1.0)).withColumn("rows", 2 * F.ceil(F.col("rows") / group_rows))
        most = 2 * -(-most // group_rows)
    copies: Column = F.col("copies") + F.col("chance").cast("long")
    return done.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"), *keep
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents: what it takes of each."""
    return mix_sources(spark, load(spark, base_dir, "documents"))
