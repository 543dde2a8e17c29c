import os

import pytest

from tripfit.plans import resumable, tuning


def _by_config(df):
    cols = [c for c in df.columns if c != "cv_seconds"]
    return {r["config_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_stopped_and_restarted_search_equals_uninterrupted(spark, sf_small, scratch):
    state = os.path.join(scratch, "search")
    assert resumable.run_resumable_search(spark, sf_small, state, chunk_size=8, max_chunks=2) is None
    assert len(resumable.committed_chunks(spark, f"{state}/chunks")) == 2
    # A chunk folder left without its commit marker, as a stop during a write leaves it.
    os.makedirs(os.path.join(state, "chunks", "from-000000999"))
    done = resumable.run_resumable_search(spark, sf_small, state, chunk_size=8)
    full = resumable.restart_grid_search(spark, sf_small)
    got, want = _by_config(done), _by_config(full)
    assert got.keys() == want.keys()
    assert len(done.collect()) == len(got)
    for k in want:
        assert got[k][:2] == want[k][:2]
        for a, b in zip(got[k][2:], want[k][2:]):
            assert a == b or abs(a - b) <= 1e-9 * max(1.0, abs(b))
    again = resumable.run_resumable_search(spark, sf_small, state, chunk_size=8)
    assert len(again.collect()) == len(got)
    for other in ({"grid": "full_batch"}, {"input_name": "other"}):
        with pytest.raises(ValueError, match=f"another {next(iter(other))}"):
            resumable.run_resumable_search(spark, sf_small, state, **other)


def test_report_matches_cv_report(spark, sf_small):
    report = resumable.restart_grid_search(spark, sf_small)
    cv = tuning.cv_report(spark, sf_small)
    assert report.columns == ["config_no"] + cv.columns
    assert report.count() == cv.count()
    a = sorted(r["rmse"] for r in report.collect())
    b = sorted(r["rmse"] for r in cv.collect())
    assert all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for x, y in zip(a, b))
