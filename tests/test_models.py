"""The model leaderboard and request scoring checked against plain Python versions."""

import math

from compare import close
from tripfit.operators import examples as X
from tripfit.plans import models
from tripfit.sources import tables

KNOWN = {"lat_dist", "long_dist", "manhattan_dist", "haversine_km", "passenger_count"}


def _value(name, r):
    lat = abs(r["dropoff_latitude"] - r["pickup_latitude"])
    lon = abs(r["dropoff_longitude"] - r["pickup_longitude"])
    if name == "lat_dist":
        return lat
    if name == "long_dist":
        return lon
    if name == "manhattan_dist":
        return lat + lon
    if name == "passenger_count":
        return None if r["passenger_count"] is None else float(r["passenger_count"])
    p1, p2 = math.radians(r["pickup_latitude"]), math.radians(r["dropoff_latitude"])
    dl = math.radians(r["dropoff_longitude"] - r["pickup_longitude"])
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    a = min(a, 1.0)
    return 2 * 6371 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _predict(model, r, finite_only):
    names, weights, b = model["features"], model["weights"], model["intercept"]
    if len(names) != len(weights) or b is None:
        return None
    if any(n not in KNOWN for n in names):
        return None
    total = b
    for n, w in zip(names, weights):
        try:
            v = _value(n, r)
        except TypeError:
            return None
        if v is None or (finite_only and not math.isfinite(v)):
            return None
        total += w * v
    return total


def _latest(rows):
    best = {}
    for m in rows:
        k = m["model_name"]
        if k not in best or (m["trained_at"], m["model_id"]) > (best[k]["trained_at"], best[k]["model_id"]):
            best[k] = m
    return best


def test_leaderboard_ranks_latest_versions_by_holdout_rmse(spark, odd_dir):
    latest = _latest(tables.load(spark, odd_dir, tables.MODELS).collect())
    preds = {}
    holdout_ids = {r["row_id"] for r in X.with_split(X.trip_examples(tables.load(spark, odd_dir, tables.TRIPS)))
                   .where("NOT is_train").select("row_id").collect()}
    for r in models.predict(spark, odd_dir).collect():
        if r["row_id"] in holdout_ids and r["prediction"] is not None:
            preds.setdefault(r["model_id"], []).append(r["label"] - r["prediction"])
    want = {}
    for name, m in latest.items():
        errs = preds.get(m["model_id"])
        want[name] = (m["model_id"], math.sqrt(sum(e * e for e in errs) / len(errs)) if errs else None)
    finite = [v[1] for v in want.values() if v[1] is not None and math.isfinite(v[1])]
    got = {r["model_name"]: r for r in models.model_leaderboard(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for name, (mid, rmse) in want.items():
        g = got[name]
        assert g["model_id"] == mid
        assert close(g["rmse"], rmse, 1e-9, 1e-9), name
        if rmse is None or not math.isfinite(rmse):
            assert g["rank"] is None
        else:
            assert g["rank"] == 1 + sum(1 for x in finite if x < rmse)


def test_pending_requests_scored_once_each(spark, odd_dir, scratch):
    latest = _latest(tables.load(spark, odd_dir, tables.MODELS).collect())["baseline_gd"]
    pending = tables.load(spark, odd_dir, tables.PENDING).collect()
    distinct = {tuple(r): r for r in pending}
    assert len(distinct) < len(pending)
    want = sorted(((r["id"], r["requested_at"], latest["model_id"], _predict(latest, r, True))
                   for r in distinct.values()), key=lambda t: (str(t[0]), str(t[1]), str(t[3])))
    out = f"{scratch}/scores"
    got = sorted((tuple(r) for r in models.batch_score_pending(spark, odd_dir, scores_dir=out).collect()),
                 key=lambda t: (str(t[0]), str(t[1]), str(t[3])))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert close(g[3], w[3], 1e-9, 1e-9), (g, w)
    again = models.batch_score_pending(spark, odd_dir, scores_dir=out).count()
    assert again == len(want)
