import math
import os

import pytest
from pyspark.sql import functions as F

from tripfit.plans import models as M
from tripfit.plans import retraining as R
from tripfit.plans import tuning
from tripfit.sources import tables


def _base(spark, source, scratch, **champion):
    """The tables of ``source`` with one saved model of that name, or none."""
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    for name in (tables.TRIPS, tables.PENDING, tables.GRIDS):
        os.symlink(tables.table_path(source, name), tables.table_path(folder, name))
    models = tables.load(spark, source, tables.MODELS).where(F.col("model_name") != M.DEFAULT_MODEL)
    if champion:
        like = tables.load(spark, source, tables.MODELS).where("features = array('lat_dist', 'long_dist')").limit(1)
        like = like.withColumns({"model_name": F.lit(M.DEFAULT_MODEL), "model_id": F.lit(500).cast("long")})
        models = models.union(like.withColumns({k: F.lit(v) for k, v in champion.items()}).select(models.columns))
    models.write.parquet(tables.table_path(folder, tables.MODELS))
    return folder


def _run(spark, base, scratch):
    scores = R.retrain_and_score(spark, base, versions_dir=f"{scratch}/versions", scores_dir=f"{scratch}/scores").collect()
    saved = R.saved_models(spark, base, f"{scratch}/versions").where(F.col("model_name") == M.DEFAULT_MODEL).collect()
    return scores, sorted(saved, key=lambda r: r["model_id"])


def test_a_better_model_is_saved_once_and_scores_all_requests(spark, sf_small, scratch):
    base = _base(spark, sf_small, scratch, weights=[1e6, 1e6], intercept=5.0)
    scores, saved = _run(spark, base, scratch)
    fit = tuning.refit_model(spark, base).first()
    assert [r["model_id"] for r in saved] == [500, 501]
    assert (list(saved[1]["weights"]), saved[1]["intercept"]) == (list(fit["weights"]), fit["intercept"])
    requests = tables.load(spark, base, tables.PENDING).distinct().collect()
    assert len(scores) == len(requests) and {r["model_id"] for r in scores} == {501}
    want = {}
    for r in requests:
        places = [r[c] for c in ("pickup_latitude", "dropoff_latitude", "pickup_longitude", "dropoff_longitude")]
        if None not in places:
            a, b, c, d = places
            want[r["id"]] = fit["weights"][0] * abs(b - a) + fit["weights"][1] * abs(d - c) + fit["intercept"]
    got = {r["id"]: r["prediction"] for r in scores if r["prediction"] is not None}
    assert got == pytest.approx(want, rel=1e-9)
    # The new model is now the saved one: a second run ties with it and saves nothing.
    again, saved = _run(spark, base, scratch)
    assert [r["model_id"] for r in saved] == [500, 501]
    assert sorted(again, key=str) == sorted(scores, key=str)


def test_the_better_saved_model_stays(spark, sf_small, scratch):
    labels = tuning.X.with_split(tuning.X.trip_examples(tables.load(spark, sf_small, tables.TRIPS)))
    mean = labels.where("NOT is_train").agg(F.avg("label")).first()[0]
    scores, saved = _run(spark, _base(spark, sf_small, scratch, weights=[0.0, 0.0], intercept=mean), scratch)
    assert [r["model_id"] for r in saved] == [500] and {r["model_id"] for r in scores} == {500}
    assert {r["prediction"] for r in scores} <= {mean, None}


@pytest.mark.parametrize("champion", [{}, {"weights": [math.nan, 1.0], "intercept": 1.0}, {"weights": [1.0], "intercept": 1.0}])
def test_a_missing_or_broken_saved_model_is_replaced(spark, sf_small, scratch, champion):
    base = _base(spark, sf_small, scratch, **champion)
    top = tables.load(spark, base, tables.MODELS).agg(F.max("model_id")).first()[0]
    scores, saved = _run(spark, base, scratch)
    assert saved[-1]["model_id"] == top + 1 and {r["model_id"] for r in scores} == {top + 1}
