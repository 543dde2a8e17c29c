import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from compare import assert_same

from tripfit.streaming import jobs as S


def test_trip_ingest_matches_sql(spark, sf_mid):
    assert_same(S.streaming_trip_ingest(spark, sf_mid), sf_mid, S.STREAMING_TRIP_INGEST_SQL,
                key=["file_name", "line_no"])


def test_dedup_and_upsert_match_sql(spark, sf_mid):
    assert_same(S.streaming_dedup(spark, sf_mid), sf_mid, S.STREAMING_DEDUP_SQL, key=["id"])
    assert_same(S.streaming_trip_upsert(spark, sf_mid), sf_mid, S.STREAMING_TRIP_UPSERT_SQL, key=["id"])


def test_hourly_counts_match_sql(spark, sf_mid):
    assert_same(S.hourly_trip_counts(spark, sf_mid), sf_mid, S.HOURLY_TRIP_COUNTS_SQL,
                key=["window_start"], rel=1e-9)


def test_error_monitor_matches_sql(spark, sf_mid):
    assert_same(S.streaming_error_monitor(spark, sf_mid), sf_mid, S.STREAMING_ERROR_MONITOR_SQL,
                key=["file_name"], rel=1e-12)


def _split_table(src_dir: str, name: str, dest_dir: str, parts: int) -> list[str]:
    """Writes the rows of table ``name`` as ``parts`` files in shuffled row order, none placed yet."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(order)
    staged = []
    step = -(-table.num_rows // parts)
    os.makedirs(os.path.join(dest_dir, "staged"), exist_ok=True)
    for k in range(parts):
        path = os.path.join(dest_dir, "staged", f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        staged.append(path)
    os.makedirs(os.path.join(dest_dir, f"{name}.parquet"))
    return staged


def _arrive(staged: list[str], dest_dir: str, name: str) -> None:
    for path in staged:
        os.rename(path, os.path.join(dest_dir, f"{name}.parquet", os.path.basename(path)))


def _forget_last_commit(state_dir: str) -> None:
    """Simulates a crash after the sink wrote the last batch but before Spark committed it."""
    commits = os.path.join(state_dir, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, f)):
            os.remove(os.path.join(commits, f))


def _restart_case(spark, odd_dir, scratch, name, job, sql, key):
    staged = _split_table(odd_dir, name, scratch, 4)
    state = os.path.join(scratch, "state")
    _arrive(staged[:2], scratch, name)
    job(spark, scratch, state_dir=state, max_files_per_trigger=1)
    _forget_last_commit(state)
    _arrive(staged[2:], scratch, name)
    result = job(spark, scratch, state_dir=state, max_files_per_trigger=1)
    assert_same(result, odd_dir, sql, key=key, rel=1e-9)


def test_upsert_survives_restart_and_replay(spark, odd_dir, scratch):
    _restart_case(spark, odd_dir, scratch, "taxi_trips", S.streaming_trip_upsert,
                  S.STREAMING_TRIP_UPSERT_SQL, ["id"])


def test_dedup_survives_restart_and_replay(spark, odd_dir, scratch):
    _restart_case(spark, odd_dir, scratch, "taxi_trips", S.streaming_dedup, S.STREAMING_DEDUP_SQL, ["id"])


def test_ingest_survives_restart_and_replay(spark, odd_dir, scratch):
    _restart_case(spark, odd_dir, scratch, "trip_lines", S.streaming_trip_ingest,
                  S.STREAMING_TRIP_INGEST_SQL, ["file_name", "line_no"])


def test_error_monitor_survives_restart_and_replay(spark, odd_dir, scratch):
    _restart_case(spark, odd_dir, scratch, "trip_lines", S.streaming_error_monitor,
                  S.STREAMING_ERROR_MONITOR_SQL, ["file_name"])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_scoring_equals_batch_scoring_after_restart(spark, odd_dir, scratch):
    from tripfit.plans import models

    staged = _split_table(odd_dir, "pending_trips", scratch, 3)
    for other in ("fitted_models",):
        os.symlink(os.path.join(odd_dir, f"{other}.parquet"), os.path.join(scratch, f"{other}.parquet"))
    state = os.path.join(scratch, "state")
    _arrive(staged[:1], scratch, "pending_trips")
    S.streaming_scoring(spark, scratch, state_dir=state, max_files_per_trigger=1)
    _forget_last_commit(state)
    _arrive(staged[1:], scratch, "pending_trips")
    got = S.streaming_scoring(spark, scratch, state_dir=state, max_files_per_trigger=1)
    want = models.batch_score_pending(spark, odd_dir)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_hourly_counts_follow_arrival_time(spark, tmp_path):
    # Made-up trips: the second has a pickup dated in the future; the last file comes out of order.
    arrivals = [("2016-01-04 10:05", "2016-01-04 10:30", 100), ("2026-05-01 00:10", "2016-01-05 00:00", 200),
                ("2016-01-04 10:50", "2016-01-06 00:00", 300), ("2016-03-01 08:00", "2016-03-01 09:00", 400),
                ("2016-01-04 10:59", "2016-01-07 00:00", 500)]
    folder, state = tmp_path / "taxi_trips.parquet", str(tmp_path / "state")
    folder.mkdir()
    for i, (pickup, received, duration) in enumerate(arrivals):
        row = {"row_id": i, "id": f"id{i}", "pickup_datetime": datetime.fromisoformat(pickup),
               "received_at": datetime.fromisoformat(received), "trip_duration": duration}
        pq.write_table(pa.Table.from_pylist([row]), folder / f"{i}.parquet")
        S.hourly_trip_counts(spark, str(tmp_path), state)
        if i == 3:
            assert [(r.trips, r.mean_duration) for r in S.final_hours(spark, state).collect()] == [(2, 200.0)]
    expected = {("2016-01-04 10", 3, 300.0), ("2026-05-01 00", 1, 200.0), ("2016-03-01 08", 1, 400.0)}
    _forget_last_commit(state)
    for _ in range(2):
        got = S.hourly_trip_counts(spark, str(tmp_path), state).collect()
        assert len(got) == 3
        assert {(f"{r.window_start:%Y-%m-%d %H}", r.trips, r.mean_duration) for r in got} == expected
