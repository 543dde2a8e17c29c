"""CSV, data-quality, saved-model and run-history jobs compared with their SQL."""

import glob
import os

import pytest

from compare import assert_same, sql_rows
from tripfit.plans import csv_jobs, models, quality
from tripfit.sources import tables


def test_large_model_catalogue_is_scored_in_bounded_ranges(spark, odd_dir, monkeypatch):
    from tripfit.operators import scoring

    monkeypatch.setattr(scoring, "BROADCAST_MODEL_ROWS", 2)
    scored = models.predict(spark, odd_dir)
    assert scored.rdd.getNumPartitions() >= 1
    assert_same(scored, odd_dir, models.PREDICT_SQL, rel=1e-6, abs_tol=1e-6)
    assert_same(models.regression_metrics(spark, odd_dir), odd_dir, models.REGRESSION_METRICS_SQL,
                rel=1e-6, abs_tol=1e-6)


def test_strict_parse_names_the_first_invalid_line(spark, odd_dir):
    _, rejects = sql_rows(odd_dir, csv_jobs.TRIP_CSV_REJECTS_SQL + " ORDER BY row_id LIMIT 1")
    assert rejects, "the odd tables hold invalid lines"
    _, file_name, line_no, _, reason = rejects[0]
    with pytest.raises(ValueError, match=f"{file_name}:{line_no} \\({reason}\\)"):
        csv_jobs.parse_trip_csv(spark, odd_dir, strict=True)


def test_parse_quarantines_rejects_beside_the_typed_rows(spark, odd_dir):
    csv_jobs.parse_trip_csv(spark, odd_dir)
    runs = glob.glob(tables.local_path(tables.shared_dir(spark)) + "/parsed-trips-*/rejects")
    assert runs
    stored = spark.read.parquet(max(runs, key=os.path.getmtime))
    assert_same(stored, odd_dir, csv_jobs.TRIP_CSV_REJECTS_SQL)
