import random

import pytest

from tripfit.plans import quality
from tripfit.sources.keyed_table import KeyedTable

SCHEMA = "id string, seen long, n long, note string"


def _table(spark, path, newest=True, part_rows=4):
    return KeyedTable(spark, path, spark.createDataFrame([], SCHEMA).schema, "id", ["seen", "n"], newest, part_rows)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("newest", [True, False])
def test_any_order_of_batches_gives_the_same_table(spark, scratch, newest):
    rng = random.Random(6)
    versions = [(f"k{rng.randrange(12)}", rng.randrange(5), n, rng.choice(["a", None])) for n in range(60)]
    pick = max if newest else min
    best = sorted({pick((v for v in versions if v[0] == k), key=lambda v: v[1:3]) for k in {v[0] for v in versions}})
    for order in range(2):
        rng.shuffle(versions)
        for first in range(0, 60, 15):
            table = _table(spark, f"{scratch}/{order}", newest)
            table.merge(spark.createDataFrame(versions[first:first + 15], SCHEMA))
        assert _rows(table.rows()) == best
        table.merge(spark.createDataFrame(versions[:15], SCHEMA))  # a batch that comes again
        assert _rows(table.rows()) == best


def test_only_touched_parts_are_rewritten(spark, scratch):
    table = _table(spark, scratch)
    table.merge(spark.createDataFrame([(f"k{i}", 1, i, None) for i in range(40)], SCHEMA))
    _, before = table._commit()
    table.merge(spark.createDataFrame([("k3", 2, 0, "new")], SCHEMA))
    _, after = table._commit()
    assert len(before) >= 10
    assert sum(before[p][0] != after[p][0] for p in before) == 1
    assert dict((r.id, r.note) for r in table.rows().collect())["k3"] == "new"


def test_a_merge_that_stops_before_its_commit_changes_nothing(spark, scratch, monkeypatch):
    table = _table(spark, scratch)
    table.merge(spark.createDataFrame([("a", 1, 1, None), ("b", 1, 1, None)], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_read", lambda self, places: 1 / 0 if places == {0: 1} else read(self, places))
        with pytest.raises(ZeroDivisionError):
            table.merge(spark.createDataFrame([("a", 2, 1, "new")], SCHEMA))
    assert _rows(table.rows()) == [("a", 1, 1, None), ("b", 1, 1, None)]
    table.merge(spark.createDataFrame([("a", 3, 1, "newer")], SCHEMA))
    assert _rows(table.rows()) == [("a", 3, 1, "newer"), ("b", 1, 1, None)]


read = KeyedTable._read


def test_empty_batches(spark, scratch):
    table = _table(spark, scratch)
    table.merge(spark.createDataFrame([], SCHEMA))
    assert table.rows().count() == 0
    table.merge(spark.createDataFrame([("a", 1, 1, None)], SCHEMA))
    table.merge(spark.createDataFrame([], SCHEMA))
    assert table.rows().count() == 1


def test_latest_trips_stay_in_their_table(spark, odd_dir, scratch):
    first = _rows(quality.latest_trips(spark, odd_dir, scratch).select("id", "row_id"))
    assert _rows(quality.latest_trips(spark, odd_dir, scratch).select("id", "row_id")) == first
    assert _rows(quality.trips_table(spark, scratch).rows().select("id", "row_id")) == first
