"""Sensor-message jobs against plain-Python statements of their results."""

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import batch
from tests import models


@pytest.fixture(scope="module")
def readings(sf001):
    return models.accepted(sf001)


def keyed(df, *cols):
    return {tuple(getattr(r, c) for c in cols[:2]): r for r in df.collect()}


def test_decode_and_reject_cover_every_message(spark, sf001):
    msgs = models.load(sf001, "sensor_messages", "msg_partition, msg_offset, value")
    expected = {(p, o): models.decode(v)[0] for p, o, v in msgs}
    acc = {(r.msg_partition, r.msg_offset) for r in batch.reading_decode(spark, sf001).collect()}
    rej = {(r.msg_partition, r.msg_offset): r.reason
           for r in batch.rejected_readings(spark, sf001).collect()}
    assert acc == {k for k, v in expected.items() if v is None}
    assert rej == {k: v for k, v in expected.items() if v is not None}


def test_decoded_fields(spark, sf001, readings):
    got = keyed(batch.reading_decode(spark, sf001), "msg_partition", "msg_offset")
    for r in readings:
        g = got[(r["p"], r["o"])]
        assert (g.project_guid, g.id, g.timestamp, g.temperature, g.humidity, g.sensor_id) == (
            r["pg"], r["id"], r["ts"], r["x"], r["y"], r["sid"])
        assert int(g.event_time.timestamp()) == r["t"]


def test_quality_counts_add_up(spark, sf001):
    rows = batch.reading_quality_daily(spark, sf001).collect()
    total = len(models.load(sf001, "sensor_messages", "msg_partition, msg_offset"))
    assert sum(r.messages for r in rows) == total
    for r in rows:
        assert r.messages == r.accepted + r.not_json + r.bad_timestamp + r.bad_temperature + r.bad_humidity


@pytest.mark.parametrize("job,key", [
    ("trailing_features_job", lambda r: r["g"]),
    ("trailing_features_by_project", lambda r: r["pg"]),
    ("trailing_features_by_sensor", lambda r: (r["pg"], r["sid"])),
])
def test_arrival_trailing_jobs(spark, sf001, readings, job, key):
    expected = models.arrival_frames(readings, key)
    got = keyed(getattr(batch, job)(spark, sf001), "msg_partition", "msg_offset")
    assert got.keys() == expected.keys()
    for k, (n, x, y) in expected.items():
        assert (got[k].average_temperature, got[k].average_humidity) == (round(x, 2), round(y, 2)), k


def test_range_trailing_by_project(spark, sf001, readings):
    got = keyed(batch.trailing_mean_range_by_project(spark, sf001), "msg_partition", "msg_offset")
    by_group = {}
    for r in readings:
        by_group.setdefault(r["pg"], []).append(r)
    for rows in by_group.values():
        for r in rows:
            fr = [e for e in rows if r["t"] - 30 <= e["t"] <= r["t"]]
            g = got[(r["p"], r["o"])]
            assert g.readings == len(fr)
            assert g.average_temperature == round(sum(e["x"] for e in fr) / len(fr), 2)


def test_hopping_with_watermark(spark, sf001, readings):
    expected = models.hopping(readings, lambda r: r["pg"], drop_late=True)
    rows = batch.hopping_features_by_project(spark, sf001).collect()
    got = {(r.project_guid, int(r.window_start.timestamp())): r for r in rows}
    assert got.keys() == expected.keys()
    for k, (n, last, x, y) in expected.items():
        g = got[k]
        assert (g.id, g.timestamp) == (last["id"], last["ts"])
        assert abs(g.average_temperature - x) < 1e-9 and abs(g.average_humidity - y) < 1e-9


def test_hopping_backfill_counts_every_reading_four_times(spark, sf001, readings):
    rows = batch.hopping_backfill_by_project(spark, sf001).collect()
    assert sum(r.readings for r in rows) == 4 * len(readings)


def test_late_drops_agree_with_hopping(spark, sf001, readings):
    wms = models.watermarks(readings)
    expected = {}
    for r in readings:
        wm = wms[(r["p"], r["o"])]
        first_end = (r["t"] // 5) * 5 + 5
        d = sum(1 for k in range(4) if wm is not None and first_end + 5 * k <= wm)
        if d:
            expected[(r["p"], r["o"])] = d
    got = {(r.msg_partition, r.msg_offset): r.dropped_windows
           for r in batch.late_window_drops(spark, sf001).collect()}
    assert got == expected
    daily = batch.late_readings_daily(spark, sf001).collect()
    assert sum(r.readings for r in daily) == len(readings)
    assert sum(r.partly_dropped + r.fully_dropped for r in daily) == len(expected)


def test_instant_and_tumbling(spark, sf001, readings):
    inst = batch.instant_mean_by_project(spark, sf001).collect()
    assert sum(r.readings for r in inst) == len(readings)
    assert all((r.window_end - r.window_start).total_seconds() == 30 for r in inst)
    tum = batch.tumbling_minute_means(spark, sf001).collect()
    assert sum(r.readings for r in tum) == len(readings)
    assert all(r.min_temperature <= r.average_temperature <= r.max_temperature for r in tum)


def test_approximate_statistics_within_bounds(spark, sf001, readings):
    import datetime
    groups = {}
    for r in readings:
        day = datetime.datetime.fromtimestamp(r["t"], datetime.UTC).date()
        groups.setdefault((r["pg"], day), []).append(r)
    for row in batch.approx_temperature_quantiles(spark, sf001).collect():
        temps = sorted(e["x"] for e in groups[(row.project_guid, row.day)])
        n = len(temps)
        assert row.readings == n
        for q, v in ((0.5, row.p50_temperature), (0.95, row.p95_temperature)):
            assert v in temps
            assert sum(1 for t in temps if t < v) <= (q + 0.01) * n
            assert sum(1 for t in temps if t <= v) >= (q - 0.01) * n
    for row in batch.approx_active_sensors(spark, sf001).collect():
        sensors = {e["sid"] for e in groups[(row.project_guid, row.day)] if e["sid"] is not None}
        assert abs(row.active_sensors - len(sensors)) <= -(-len(sensors) * 5 // 100)


def test_feature_record_messages(spark, sf001, readings):
    import json
    expected = models.arrival_frames(readings, lambda r: r["g"])
    body = {(r["p"], r["o"]): json.loads(r["value"]) for r in readings}
    for row in batch.feature_record_messages(spark, sf001).collect():
        k = (row.msg_partition, row.msg_offset)
        exp = dict(body[k])
        exp.pop("doubles")
        n, x, y = expected[k]
        exp["features"] = {"average_temperature": round(x, 2), "average_humidity": round(y, 2)}
        assert json.loads(row.record) == exp


def test_mark_processed(spark, sf001):
    import json
    msgs = models.load(sf001, "sensor_messages", "msg_partition, msg_offset, value")
    expected = {}
    for p, o, v in msgs:
        try:
            doc = json.loads(v) if v is not None else None
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("doubles"), dict):
            doc["doubles"]["processed"] = True
            expected[(p, o)] = doc
    got = {(r.msg_partition, r.msg_offset): json.loads(r.result)
           for r in batch.mark_processed_job(spark, sf001).collect()}
    assert got == expected


@pytest.mark.parametrize("job", [n for n in dir(batch) if not n.startswith("_") and callable(
    getattr(batch, n)) and getattr(batch, n).__module__ == batch.__name__])
def test_every_job_runs_on_odd_rows(spark, odd, job):
    df = getattr(batch, job)(spark, odd)
    df.count()


def test_device_clock_skew_and_gaps(spark, sf001, readings):
    import datetime
    per_device, per_day = {}, {}
    for r in readings:
        if r["sid"] is None:
            continue
        delay = r["mt"].timestamp() - r["t"]
        per_device.setdefault((r["pg"], r["sid"]), []).append(delay)
        day = datetime.datetime.fromtimestamp(r["t"], datetime.UTC).date()
        per_day.setdefault((r["pg"], r["sid"], day), []).append(r["t"])
    skew = {(r.project_guid, r.sensor_id): r for r in batch.device_clock_skew(spark, sf001).collect()}
    assert skew.keys() == per_device.keys()
    for k, delays in per_device.items():
        s = skew[k]
        assert s.readings == len(delays)
        assert abs(s.max_delay_seconds - max(delays)) < 1e-6
        assert s.ahead_readings == sum(1 for d in delays if d < -1)
    gaps = {(r.project_guid, r.sensor_id, r.day): r for r in batch.sensor_gaps_daily(spark, sf001).collect()}
    assert gaps.keys() == per_day.keys()
    for k, ts in per_day.items():
        secs = sorted(set(ts))
        g = gaps[k]
        assert (g.readings, g.distinct_seconds) == (len(ts), len(secs))
        assert g.max_gap_seconds == (max(b - a for a, b in zip(secs, secs[1:])) if len(secs) > 1 else None)


def test_arrival_trailing_on_odd_rows(spark, odd):
    rows = models.accepted(odd)
    for job, key in (("trailing_features_job", lambda r: r["g"]),
                     ("trailing_features_by_project", lambda r: r["pg"])):
        expected = models.arrival_frames(rows, key)
        got = keyed(getattr(batch, job)(spark, odd), "msg_partition", "msg_offset")
        assert got.keys() == expected.keys()
        for k, (n, x, y) in expected.items():
            assert (got[k].average_temperature, got[k].average_humidity) == (round(x, 2), round(y, 2))


def test_fail_policy_stops_at_a_rejected_message(spark):
    from sensorflow.operators.decode import accepted_readings
    # made-up messages: one good reading and one truncated body
    rows = [("sensor.raw", 0, 1, None, '{"timestamp": "2024-01-01T00:00:00Z", '
             '"doubles": {"temperature": 1, "humidity": 2}}'),
            ("sensor.raw", 0, 2, None, '{"timestamp": "2024-01-01T00:00:0')]
    df = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, "
                                     "msg_key string, value string").withColumn(
        "msg_time", F.current_timestamp())
    assert accepted_readings(df).count() == 1
    with pytest.raises(Exception, match="offset 2: not_json"):
        accepted_readings(df, on_error="fail").collect()
    assert accepted_readings(df.filter("msg_offset = 1"), on_error="fail").count() == 1
