"""Groups of things that links hold together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.llm.stages import settled


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component (the smallest node it is linked with, over any number of links).

    `links` has two columns of one type; only nodes with a link to another node are returned. Each
    round points every node and its larger neighbours to the smallest node next to it, then every
    node's smaller neighbours too, until nothing changes. Long chains shorten by half or more.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    edges, before = settled(spark, edges), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b > least").select("b", "least")
        edges = settled(spark, small.union(least).distinct().toDF("a", "b"))
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to size-1, the smallest node that the links (a, b) connect each with."""
    labels = np.arange(size)
    while True:
        least = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new
