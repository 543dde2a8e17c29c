"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of (spark, docs, base_dir); its result is written as Parquet and is the
next stage's docs. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.llm.line_dedup import without_repeated_lines
from tripfit.llm.mixing import mix_sources
from tripfit.llm.ngram_join import similar_texts
from tripfit.llm.packing import TOKENIZER, pack_documents
from tripfit.llm.quality import keep_quality
from tripfit.llm.stages import settled
from tripfit.llm.tokens import tokenizer_json
from tripfit.sources.tables import load


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that meet the quality rules."""
    return keep_quality(docs)


def lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without repeated lines; those with nothing left go."""
    return without_repeated_lines(spark, docs, counted_as=None).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of similar ones; those without doc_id stay.

    Equal rows of a kept doc_id become one; if their texts differ, each text stays.
    """
    groups = similar_texts(spark, docs, words=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id IS NULL"))


def mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    copies = mix_sources(spark, docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    # As one column each, the two sides have no names that could clash.
    rows, taken = docs.select(F.struct(*docs.columns).alias("row")), copies.select(F.struct("*").alias("taken"))
    joined = rows.join(taken, F.col("row.doc_id").eqNullSafe(F.col("taken.doc_id"))).where("taken.copies > 0")
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("taken.copies")))).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(spark, docs, tokenizer_json(TOKENIZER))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", near_duplicates),
    ("mixing sources", mixture),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = load(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settled(spark, stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
