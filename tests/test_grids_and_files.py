"""Grids from lists of values, the spread between folds, and lines read from files."""

import statistics
from itertools import product
from pathlib import Path

import pytest

from tripfit.plans import csv_jobs, tuning
from tripfit.sources import csv_lines, tables


def test_built_grid_has_every_combination_and_keeps_the_others(spark, sf_small, scratch):
    steps, types, strengths = (0.1, 0.05), ("l2", None), (0.3, 0.1, 0.2)
    built = tuning.build_tuning_grid(spark, sf_small, "default", steps, (1.0,), types, strengths, grids_dir=scratch)
    rows = [tuple(r) for r in built.where("grid_name = 'default'").orderBy("config_no").collect()]
    assert rows == [("default", i, *x) for i, x in enumerate(product(steps, (1.0,), types, strengths))]
    saved = tables.load(spark, sf_small, tables.GRIDS).where("grid_name != 'default'")
    kept = built.where("grid_name != 'default'")
    assert sorted(map(str, kept.collect())) == sorted(map(str, saved.select(kept.columns).collect()))
    found = tuning.grid_search(spark, sf_small, "default", grids_dir=scratch)
    assert found.count() == len(rows)
    with pytest.raises(ValueError, match="reg_type"):
        tuning.build_tuning_grid(spark, sf_small, reg_types=())


def test_grids_saved_in_turn_are_all_found(spark, sf_small, scratch):
    for name, steps in (("007", (0.1,)), ("7", (0.2, 0.3)), ("007", (0.4,))):
        built = tuning.build_tuning_grid(spark, sf_small, name, steps, (1.0,), (None,), (0.0,), grids_dir=scratch)
    saved = tables.load(spark, sf_small, tables.GRIDS).select(built.columns)
    rows = sorted(map(str, built.collect()))
    assert rows == sorted([*map(str, saved.collect()), *map(str, built.where("grid_name IN ('007', '7')").collect())])
    assert sorted((r.grid_name, r.step) for r in built.where("grid_name IN ('007', '7')").collect()) == [
        ("007", 0.4), ("7", 0.2), ("7", 0.3)]
    assert tuning.grid_search(spark, sf_small, "7", grids_dir=scratch).count() == 2


def test_numbered_csv_is_read_back_as_examples(spark, odd_dir, scratch):
    csv_jobs.number_trip_files(spark, odd_dir, scratch)
    # Lines made up for the test: no number, no comma, blank, a header in the middle, a number too large.
    trip = "id1,1,,,1,-73.5,40.5,-73.25,40.25,N,"
    extra = [f"x,{trip}5", "alone", "", f"row_id,{csv_lines.HEADER}", f"{2**63},{trip}5", f"-7,{trip}5", f"-8,{trip}5\r", f"-9,{trip}"]
    (Path(scratch) / "csv" / "more.txt").write_bytes("\n".join(extra).encode())
    got = {r.row_id: r for r in csv_jobs.read_numbered_examples(spark, f"{scratch}/csv", f"{scratch}/rejects").collect()}
    assert tuple(got.pop(-7)) == (-7, 5.0, 0.25, 0.25)
    parsed = csv_jobs.parse_trip_csv(spark, odd_dir).collect()
    assert set(got) == {r.row_id for r in parsed}
    for r in parsed:
        assert got[r.row_id].label == r.trip_duration
        assert got[r.row_id].lat_dist == abs(r.dropoff_latitude - r.pickup_latitude)
        assert got[r.row_id].long_dist == abs(r.dropoff_longitude - r.pickup_longitude)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.count() == csv_jobs.trip_csv_rejects(spark, odd_dir).count() + 6


def test_fold_spread_follows_from_the_fold_models(spark, sf_small):
    folds = {}
    for row in tuning.cv_models(spark, sf_small).collect():
        folds.setdefault(row.config_no, []).append(row.rmse)
    got = {r.config_no: r for r in tuning.fold_metric_spread(spark, sf_small).collect()}
    assert set(got) == set(folds)
    for config_no, values in folds.items():
        row = got[config_no]
        assert row.finite and (row.min_rmse, row.max_rmse) == (min(values), max(values))
        assert row.rmse == pytest.approx(statistics.fmean(values))
        assert row.stddev_rmse == pytest.approx(statistics.stdev(values), rel=1e-6)


@pytest.mark.parametrize("range_bytes", ["64", "128m"])
def test_lines_of_files_are_numbered_across_byte_ranges(spark, scratch, range_bytes):
    # Files made up for the test: carriage returns, blank lines, Unicode, no last line feed, no lines.
    files = {
        "a b+c%.csv": "".join(f"line {i},é\r\n" for i in range(200)),
        "blank.csv": "\n\nx\r\n\n  y  ",
        "long.csv": "z" * 1000 + "\nend\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (Path(scratch) / name).write_bytes(text.encode())
    settings = {"spark.sql.files.maxPartitionBytes": range_bytes, "spark.sql.files.openCostInBytes": "8"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = sorted(tuple(r) for r in csv_lines.read_line_files(spark, scratch).collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = []
    for name, text in files.items():
        lines = text.split("\n")
        want += [(name, i, line) for i, line in enumerate(lines[:-1] if not lines[-1] else lines, 1)]
    assert got == sorted(want)
