"""Best-fit packing of tokenised documents into training sequences of fixed length.

Only lengths matter for a good packing, and there are no more lengths than a sequence has places.
So the plan is made on the number of pieces of each length, which has the same size for any corpus:
it lists how many sequences hold which lengths. The pieces then find their places in it in
parallel, by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.llm.stages import settled
from tripfit.llm.tokens import text_encoder, tokenizer_json
from tripfit.sources.tables import load

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
_PART_ROWS = 50_000


def _groups(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Sequences as (lengths in order, number of such sequences), for counts[length] pieces.

    Pieces above a third of the capacity go first. A sequence holds two of them at most: from the
    longest down, each is matched with the longest other that still fits. The rest go, from the
    longest down, where they leave the smallest gap; a new sequence is begun if they fit nowhere.
    """
    left = counts.astype(np.int64).tolist()
    open_by_gap: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    smallest_large = capacity // 3 + 1
    for length in range(capacity, smallest_large - 1, -1):
        partner = min(length, capacity - length)
        while left[length]:
            while partner >= smallest_large and (not left[partner] or partner == length and left[length] < 2):
                partner -= 1
            if partner < smallest_large:
                open_by_gap[capacity - length].append(([length], left[length]))
                left[length] = 0
            else:
                pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
                left[length] -= pairs
                left[partner] -= pairs
                open_by_gap[capacity - length - partner].append(([length, partner], pairs))
    for length in range(smallest_large - 1, 0, -1):
        gap = length
        while left[length]:
            while gap <= capacity and not open_by_gap[gap]:
                gap += 1
            if gap > capacity:
                each = capacity // length
                open_by_gap[capacity].append(([], -(-left[length] // each)))
                gap = capacity
            held, number = open_by_gap[gap].pop()
            each = min(gap // length, max(1, left[length] // number))
            used = min(number, left[length] // each)
            left[length] -= used * each
            open_by_gap[gap - each * length].append((held + [length] * each, used))
            if number > used:
                open_by_gap[gap].append((held, number - used))
            gap = length
    return [(held, number) for groups in open_by_gap for held, number in groups if held]


def packing_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), in that order.

    The piece of a length with rank r goes, by the last row with first rank <= r, to sequence
    first sequence + r - first rank, at that offset.
    """
    taken = [0] * (capacity + 1)
    rows, sequence = [], 0
    for held, number in _groups(counts, capacity):
        offset = 0
        for length in held:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += number
            offset += length
        sequence += number
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every whole text.

    A text (null: empty) is encoded and ended with `end_id`. Only what is longer than `capacity` is
    cut, from its end, so that the first piece is the one that may be shorter.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer, drops_space=False), end_id.to_bytes(4, "little")
        for part in parts:
            rows = []
            for row, text in enumerate(part.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                stops = range(total % capacity or capacity, total + 1, capacity) if total > capacity else [total]
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start = stop
            row, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(row)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """The pieces of all documents with the sequence_id and offset where each is placed.

    Every row of `docs` is packed, repeated rows each on their own; a null or empty text is its end
    id alone. Sequences have no gaps. An empty table gives no rows.
    """
    pieces = settled(spark, token_pieces(docs, tokenizer, end_id, capacity))
    parts = pieces.count() // _PART_ROWS + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, number in per_part.groupBy("length").agg(F.sum("pieces")).collect():  # one row a length
        counts[length] = number
    plan = packing_plan(counts, capacity)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = per_part.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (
        pieces.withColumn("place", F.row_number().over(within) - 1)
        .join(first, ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("place")).alias("rank"))
    )

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
        for part in rows:
            length, rank = (part.column(i).to_numpy() for i in (3, 5))
            found = np.empty(len(rank), dtype=np.int64)
            for each in np.unique(length):
                own = length == each
                found[own] = begin[each] + np.searchsorted(plan[begin[each] : begin[each + 1], 1], rank[own], "right") - 1
            sequence = plan[found, 2] + rank - plan[found, 1]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:5], pa.array(sequence), pa.array(plan[found, 3])],
                [*part.schema.names[:5], "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(
        batches,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, packed into sequences of 2048 tokens."""
    return pack_documents(spark, load(spark, base_dir, "documents"), tokenizer_json(TOKENIZER))
