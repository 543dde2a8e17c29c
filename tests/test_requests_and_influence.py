import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripfit.plans import influence


def _examples(spark, rows):
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], "row_id long, label double, lat_dist double, long_dist double")


def test_influence_equals_fits_without_the_row(spark):
    rng = random.Random(1)
    rows = [(rng.gauss(5, 2), rng.random(), rng.random()) for _ in range(30)] + [(500, 0.5, 0.5), (3, 40, 40.5), (3, 0.2, 0.2)]
    a, y = np.array([[x, z, 1.0] for _, x, z in rows]), np.array([r[0] for r in rows])
    full = a @ np.linalg.lstsq(a, y, rcond=None)[0]
    variance = np.sum((y - full) ** 2) / (len(rows) - 3)
    for r in influence.row_influence(_examples(spark, rows)).collect():
        rest = np.arange(len(rows)) != r["row_id"]
        other = a @ np.linalg.lstsq(a[rest], y[rest], rcond=None)[0]
        assert r["residual"] == pytest.approx(y[r["row_id"]] - full[r["row_id"]], abs=1e-7)
        assert r["influence"] == pytest.approx(np.sum((full - other) ** 2) / (3 * variance), rel=1e-6, abs=1e-9)


def test_influence_without_a_unique_fit(spark):
    alone = [(1, 0, 0), (2, 0, 1), (4, 0, 2), (9, 5, 1)]  # only the last row moves in the first feature
    got = {r["row_id"]: r["influence"] for r in influence.row_influence(_examples(spark, alone)).collect()}
    assert got[3] is None and None not in (got[0], got[1], got[2])
    exact = [(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1)]
    assert [r["influence"] for r in influence.row_influence(_examples(spark, exact)).collect()] == [None] * 4
    with pytest.raises(ValueError, match="unique"):
        influence.row_influence(_examples(spark, exact).withColumn("long_dist", F.col("lat_dist") * 2))
