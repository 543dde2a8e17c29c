"""Token ids of a corpus in ORC files that can be searched by document id.

ORC keeps integers in run-length encoded streams, split into stripes that tasks read on their own.
Row indexes and Bloom filters on doc_id let a reader that wants some documents skip the stripes and
row groups without them. Files and their rows follow ascending doc_id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfit.llm.stages import settled
from tripfit.llm.tokens import text_encoder, tokenizer_json
from tripfit.sources.tables import fresh_dir, load

END_ID = 2
TOKENIZER = "word_bpe_49k.json"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(16 << 20),
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text (null: empty), end it with `end_id` and write the ids to `path`.

    Rows hold part and place, which number the files and the rows in them, doc_id and ids. A null
    doc_id comes first; rows with the same doc_id are kept, side by side.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer, drops_space=True), end_id.to_bytes(4, "little")
        number, place = TaskContext.get().partitionId(), 0
        for whole in parts:
            for first in range(0, whole.num_rows, 500):
                part = whole.slice(first, 500)
                ids = [encode(text.as_py()) + end for text in part.column(1)]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), number, dtype=np.int32)),
                        pa.array(np.arange(place, place + len(ids), dtype=np.int64)),
                        part.column(0),
                        pa.ListArray.from_arrays(pa.array(offsets), values),
                    ],
                    ["part", "place", "doc_id", "ids"],
                )
                place += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(batches, f"part int, place long, doc_id {kind}, ids array<int>")
    rows.write.options(**ORC_OPTIONS).orc(path)


def stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files at `path`.

    start counts the ids of all documents before it.
    """
    stored = spark.read.orc(path)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            ids = part.column(3)
            offsets = ids.offsets.to_numpy().astype(np.int64)
            data = memoryview(ids.values.to_numpy()).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], pa.array(np.diff(offsets)), pa.array(sums, pa.int64())],
                ["part", "place", "doc_id", "n_tokens", "ids_crc32"],
            )

    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = settled(
        spark,
        stored.select("part", "place", "doc_id", "ids").mapInArrow(
            batches, f"part int, place long, doc_id {kind}, n_tokens long, ids_crc32 long"
        ),
    )
    earlier_files = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_file = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    per_file = per_file.select("part", F.coalesce(F.sum("total").over(earlier_files), F.lit(0)).alias("first"))
    earlier_rows = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier_rows), F.lit(0)))
        .join(per_file, "part")
        .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC files and list what these hold."""
    path = fresh_dir(spark, "tokens")
    write_tokens(load(spark, base_dir, "documents"), path, tokenizer_json(TOKENIZER))
    return stored_tokens(spark, path)
