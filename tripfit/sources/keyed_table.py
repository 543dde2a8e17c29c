"""A stored table with one row for each key, kept current by merging batches of versions into it.

The rows lie in parts by a hash of the key.  A merge reads and rewrites only the parts whose keys it
touches.  Every part has two places on disk: the merge writes the one that is not in use, and a last,
small write names the places that count from then on.  A merge that stops before that write has changed
nothing, and the table takes up to twice its size, however many merges there have been.

Which version of a key stays depends on the versions alone, so batches may come in any order, and one
that comes again changes nothing.  One job at a time may merge.  A DataFrame read from the table is good
until the second merge after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfit.sources.tables import path_exists

# Rows of one part; the number of parts doubles when they get larger.
PART_ROWS = 2_000_000
COMMIT = "merge long, part int, place int, rows long"


def chosen_versions(rows: DataFrame, key: str, order: Sequence[str], newest: bool) -> DataFrame:
    """One row per key: the greatest (or least) by the columns of ``order``, all columns unchanged.

    Other columns settle what ``order`` leaves open.  A struct compares field by field, so one
    aggregation picks the version, and a key with many of them is reduced before the shuffle.
    """
    rest = [c for c in rows.columns if c != key and c not in order]
    best = (F.max if newest else F.min)(F.struct(*order, *rest)).alias("_v")
    return rows.groupBy(key).agg(best).select(
        *[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in rows.columns])


class KeyedTable:
    """The table at ``path``, with the newest (or oldest) version of each ``key`` by ``order``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 order: Sequence[str], newest: bool = True, part_rows: int = PART_ROWS):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.order, self.newest, self.part_rows = list(order), newest, part_rows

    def _commit(self) -> tuple[int, dict[int, tuple[int, int]]]:
        """The number of the last merge, and the place in use and row count of every part."""
        found = (0, {})
        for side in (0, 1):
            folder = f"{self.path}/commits/{side}"
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                rows = self.spark.read.schema(COMMIT).parquet(folder).collect()
                if rows and rows[0]["merge"] > found[0]:
                    found = rows[0]["merge"], {r["part"]: (r["place"], r["rows"]) for r in rows}
        return found

    def _read(self, places: dict[int, int]) -> DataFrame:
        """The rows of the given parts, with their part, each read from the given place."""
        schema = T.StructType([*self.schema.fields, T.StructField("part", T.IntegerType())])
        if not places:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path}/rows/place={place}/part={part}" for part, place in sorted(places.items())]
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*folders).select(
            schema.fieldNames())

    def rows(self) -> DataFrame:
        """The table as the last merge left it; empty before the first."""
        return self._read({part: place for part, (place, n) in self._commit()[1].items() if n}).drop("part")

    def merge(self, versions: DataFrame) -> None:
        """Insert new keys, and replace the row of a known key where a version comes before it in order."""
        merge, held = self._commit()
        new = chosen_versions(versions.select(self.schema.fieldNames()), self.key, self.order, self.newest)
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            most = new.count() + sum(n for _, n in held.values())
            parts = max(len(held), 1)
            while most > parts * self.part_rows:
                parts *= 2
            grows = parts != len(held)
            old = {part: place for part, (place, n) in held.items() if n}
            part = F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int").alias("part")
            keys = self._read(old).select(self.key).union(new.select(self.key)) if grows else new
            touched = [r["part"] for r in keys.select(part).distinct().collect()]
            if not touched:
                return
            met = {p: place for p, place in old.items() if grows or p in touched}
            merged = new
            if met:
                rows = self._read(met).drop("part").unionByName(new)
                merged = chosen_versions(rows, self.key, self.order, self.newest)
            free = {p: 1 - held[p][0] if p in held else 0 for p in touched}
            places = self.spark.createDataFrame(list(free.items()), "part int, place int")
            (merged.select("*", part).join(F.broadcast(places), "part").repartition("part")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("place", "part").parquet(f"{self.path}/rows"))
        finally:
            new.unpersist()
        counts = {r["part"]: r["count"] for r in self._read(free).groupBy("part").count().collect()}
        # A part that no key falls into after growing is empty, whatever its places hold.
        state = {p: (held.get(p, (0, 0))[0], 0) for p in range(parts)} if grows else held
        state = state | {p: (place, counts[p]) for p, place in free.items()}
        commit = [(merge + 1, p, place, n) for p, (place, n) in sorted(state.items())]
        self.spark.createDataFrame(commit, COMMIT).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/commits/{(merge + 1) % 2}")
