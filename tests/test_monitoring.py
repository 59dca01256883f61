"""Monitoring jobs against plain Python over the same tables."""

import datetime
import json
from collections import defaultdict

import duckdb
import pytest

from sensorflow.plans import batch, monitoring
from tests import models


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def keyed(rows):
    return {(r.msg_partition, r.msg_offset): r for r in rows}


def micros(moment):
    """Microseconds since 1970 of a time that Spark returned."""
    return round(moment.timestamp() * 1e6)


def test_dedupe_report(spark, folder, monkeypatch):
    monkeypatch.setattr(monitoring, "OFFSET_BLOCK", 50)
    rows, messages = defaultdict(int), defaultdict(dict)
    table = duckdb.sql(f"select msg_partition, msg_offset, epoch_us(msg_time), value from '{folder}/sensor_messages.parquet'")
    for part, offset, time, value in table.fetchall():
        rows[part] += 1
        messages[part][offset] = (time, value)
    expected = {}
    for part, found in messages.items():
        last, gaps = {}, []
        for _, (time, value) in sorted(found.items()):
            if value:
                if value in last:
                    gaps.append((time - last[value]) / 1e6)
                last[value] = time
        expected[part] = (rows[part], rows[part] - len(found), len(found), len(gaps), max(gaps, default=None))
    got = {r[0]: tuple(r[1:]) for r in monitoring.reading_dedupe_report(spark, folder).collect()}
    assert got == expected


def test_undecodable_and_decoded_messages_are_all_messages(spark, folder):
    rejected = monitoring.undecodable_messages(spark, folder).collect()
    for topic_table, decode in (("proto_messages", batch.proto_readings_decode), ("feature_messages", batch.feature_readback)):
        everything = {row[:3] for row in models.load(folder, topic_table, "msg_partition, msg_offset, topic")}
        topic = {row[2] for row in everything}
        bad = [(r.msg_partition, r.msg_offset) for r in rejected if r.topic in topic]
        good = [(r.msg_partition, r.msg_offset) for r in decode(spark, folder).collect()]
        assert sorted(bad + good) == sorted(row[:2] for row in everything)
    assert all((r.body in (None, b"")) == (r.reason == "no_body") for r in rejected if r.topic == "sensor.features")


def test_alert_episodes(spark, folder):
    limits = {row[0]: row[1:] for row in models.load(
        folder, "project_profiles", "project_guid, min_temperature, max_temperature, min_humidity, max_humidity")}
    devices = defaultdict(list)
    for r in batch.sensor_trailing_features(spark, folder).collect():
        if r.sensor_id is not None and r.project_guid in limits:
            devices[r.project_guid, r.sensor_id].append(r)
    expected = {}
    for (project, _), rows in devices.items():
        low_t, high_t, low_h, high_h = limits[project]
        first = None
        for r in sorted(rows, key=lambda r: (r.event_time, r.msg_time, r.msg_partition, r.msg_offset)):
            t, h = r.average_temperature, r.average_humidity
            if not any((low_t is not None and t < low_t, high_t is not None and t > high_t,
                        low_h is not None and h < low_h, high_h is not None and h > high_h)):
                first = None
                continue
            first = first or (r.msg_partition, r.msg_offset)
            expected.setdefault(first, []).append((r.event_time, t, h))
    got = keyed(monitoring.limit_alert_episodes(spark, folder).collect())
    assert got.keys() == expected.keys()
    for key, rows in expected.items():
        times, ts, hs = zip(*rows)
        assert tuple(got[key])[6:] == (times[0], times[-1], len(rows), min(ts), max(ts), min(hs), max(hs))


def test_device_model_inputs(spark, folder):
    features = defaultdict(list)
    place = {row[:2]: row[2] for row in models.load(folder, "device_records", "msg_partition, msg_offset, epoch_us(msg_time)")}
    for r in batch.feature_readback(spark, folder).collect():
        if r.project_guid is not None:
            features[r.project_guid].append((micros(r.msg_time), r.msg_partition, r.msg_offset, r.average_temperature, r.average_humidity))
    for found in features.values():
        found.sort(key=lambda row: row[:3])
    got = monitoring.device_model_inputs(spark, folder).collect()
    assert len(got) == len(keyed(got)) == batch.sql_enrichment_job(spark, folder).count()
    for key, r in keyed(got).items():
        past = [row for row in features[r.project_guid] if row[0] <= place[key]]
        at, _, _, t, h = past[-1] if past else (None,) * 5
        age = (place[key] - at) / 1e6 if at else None
        assert (r.average_temperature, r.average_humidity, r.feature_age_seconds) == (t, h, age)


def test_feature_drift(spark, folder):
    reading = ("project_guid", "sensor_id", "id", "timestamp")
    new = {}
    order = lambda r: (r.msg_time, r.msg_partition, r.msg_offset)
    for r in sorted(batch.sensor_trailing_features(spark, folder).collect(), key=order):
        new[tuple(r[c] for c in reading)] = (r.average_temperature, r.average_humidity)
    stored = {}
    history = models.load(folder, "feature_history", "epoch_us(msg_time), msg_partition, msg_offset, value")
    for *_, value in sorted(history, key=lambda row: row[:3]):
        try:
            doc = json.loads(value or "null")
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("features"), dict) and models.parse_ts(doc.get("timestamp")) is not None:
            text = tuple(models.text(doc.get(c)) for c in reading)
            averages = [doc["features"].get(c) for c in ("average_temperature", "average_humidity")]
            stored[text] = [x if type(x) in (int, float) else None for x in averages]
    expected = defaultdict(lambda: [0, 0, 0, [], []])
    for key, old in stored.items():
        day = datetime.datetime.fromtimestamp(models.parse_ts(key[3]), datetime.UTC).date()
        group = expected[key[0], day]
        group[0] += 1
        if key in new:
            apart = [None if a is None else abs(a - b) for a, b in zip(old, new[key])]
            group[1] += 1
            group[2] += any(x is None or x > 0.005 for x in apart)
            for drift, x in zip(group[3:], apart):
                drift += [x] * (x is not None)
    got = {(r.project_guid, r.day): r for r in monitoring.feature_drift_daily(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, (*counts, ts, hs) in expected.items():
        assert list(got[key][2:5]) == counts
        drifts = [f(x) if x else None for x in (ts, hs) for f in (lambda x: sum(x) / len(x), max)]
        assert list(got[key][5:]) == pytest.approx(drifts)
