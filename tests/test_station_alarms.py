"""Silences found batch by batch, on readings made up for these tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from tradewind.streaming import station_alarms

START = datetime(2020, 1, 1)


def hours(*received: float) -> list[datetime]:
    return [START + timedelta(hours=h) for h in received]


def test_alarms_whatever_the_batches(spark, tmp_path):
    received = {1: hours(0, 24, 48.0001, 100), 2: hours(3, 3, 4), 3: hours(90, 91), 4: hours(76.001)}
    rows = sorted((t, s) for s, times in received.items() for t in times)
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    seen = []
    for i in range(0, len(rows), 3):
        batch = spark.createDataFrame([(s, t) for t, s in rows[i : i + 3]], "station_id long, received_at timestamp_ntz")
        batch.coalesce(1).write.mode("append").parquet(source)
        station_alarms.run_station_alarms(spark, source, out, checkpoint, max_files_per_trigger=1)
        seen.append({(r.station_id, r.resumed_at) for r in station_alarms.current_alarms(spark, out).collect()})
    assert (2, None) in seen[-2]  # raised while the station stays silent
    got = {tuple(r) for r in station_alarms.current_alarms(spark, out).collect()}
    day = timedelta(hours=24)
    want = {(1, 24, 48.0001), (1, 48.0001, 100), (2, 4, None)}
    assert got == {(s, *hours(a), hours(a)[0] + day, hours(b)[0] if b else None) for s, a, b in want}


def test_a_batch_that_runs_again_changes_nothing(spark):
    table = spark.createDataFrame([(1, t) for t in hours(0, 30, 31)], "station_id long, received_at timestamp_ntz")
    once = station_alarms.periods_of_life(station_alarms.signs_of_life(table))
    again = station_alarms.periods_of_life(once.union(station_alarms.signs_of_life(table)))
    assert sorted(again.collect()) == sorted(once.collect()) and once.count() == 2
