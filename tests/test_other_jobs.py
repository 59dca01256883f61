"""Device, feature-topic, offset and protobuf jobs against plain Python."""

import json
import math

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

from sensorflow.plans import batch, models as model_jobs
from tests import models


def parse_obj(v):
    try:
        doc = json.loads(v) if v is not None else None
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def test_table_copy(spark, sf001):
    expected = {}
    for p, o, v in models.load(sf001, "device_records", "msg_partition, msg_offset, value"):
        doc = parse_obj(v)
        if doc is not None:
            expected[(p, o)] = tuple(doc.get(c) for c in (
                "projectGuid", "sensorId", "timestamp", "doubles", "strings", "integers", "labels"))
    got = {(r.msg_partition, r.msg_offset): (r.projectGuid, r.sensorId, r.timestamp, r.doubles,
                                             r.strings, r.integers, r.labels)
           for r in batch.table_copy_job(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, exp in expected.items():
        for a, b in zip(got[k], exp):
            if b is None or isinstance(b, str):
                assert a == b
            else:
                assert json.loads(a) == b


def enrichment_reason(v):
    doc = parse_obj(v)
    if doc is None:
        return "not_json", None
    d = doc.get("doubles")
    if d is None:
        return "doubles_missing", None
    if not isinstance(d, str):
        return "doubles_not_text", None
    inner = parse_obj(d)
    if inner is None:
        return "doubles_bad_text", None
    if not all(models.is_number(x) for x in inner.values()):
        return "doubles_not_numeric", None
    return None, (doc, sum(inner.values()))


def test_enrichment_and_rejects_partition_messages(spark, sf001):
    msgs = models.load(sf001, "device_records", "msg_partition, msg_offset, value")
    expected = {(p, o): enrichment_reason(v) for p, o, v in msgs}
    acc = {(r.msg_partition, r.msg_offset): r for r in batch.sql_enrichment_job(spark, sf001).collect()}
    rej = {(r.msg_partition, r.msg_offset): r.reason
           for r in batch.enrichment_rejects_job(spark, sf001).collect()}
    assert rej == {k: v[0] for k, v in expected.items() if v[0]}
    assert acc.keys() == {k for k, v in expected.items() if not v[0]}
    for k, r in acc.items():
        doc, total = expected[k][1]
        assert math.isclose(r.total, total, rel_tol=1e-12, abs_tol=1e-9)
        assert (r.projectGuid, r.sensorId) == (models.text(doc.get("projectGuid")),
                                              models.text(doc.get("sensorId")))


def latest_commit(folder, group, topic):
    rows = models.load(folder, "consumer_offsets",
                       "group_id, topic, topic_partition, committed_offset, commit_time")
    best = {}
    for g, t, p, off, ct in rows:
        if g == group and t == topic and (p not in best or ct > best[p][0]):
            best[p] = (ct, off)
    return {p: off for p, (ct, off) in best.items()}


def test_resume_positions_and_scan(spark, sf001):
    got = {(r.group_id, r.topic_partition): r for r in batch.resume_positions(spark, sf001).collect()}
    for group, (topic, table, without) in batch.GROUPS.items():
        commits = latest_commit(sf001, group, topic)
        parts = {}
        for p, o in models.load(sf001, table, "msg_partition, msg_offset"):
            lo, hi = parts.get(p, (o, o))
            parts[p] = (min(lo, o), max(hi, o))
        for p, (lo, hi) in parts.items():
            start = commits.get(p, lo if without == "earliest" else hi + 1)
            r = got[(group, p)]
            assert (r.has_commit, r.start_offset, r.end_offset, r.lag) == (
                p in commits, start, hi + 1, hi + 1 - start)
    commits = latest_commit(sf001, "feature-extraction", "sensor.raw")
    msgs = models.load(sf001, "sensor_messages", "msg_partition, msg_offset")
    expected = {(p, o) for p, o in msgs if o >= commits.get(p, -1)}
    scan = {(r.msg_partition, r.msg_offset) for r in batch.resume_scan(spark, sf001).collect()}
    assert scan == expected


def test_relay_copies_from_committed_position(spark, sf001):
    commits = latest_commit(sf001, "inference-relay", "device.raw")
    expected = set()
    for p, o, v in models.load(sf001, "device_records", "msg_partition, msg_offset, value"):
        if p in commits and o >= commits[p] and parse_obj(v) is not None:
            expected.add((p, o))
    got = [(r.msg_partition, r.msg_offset) for r in batch.checkpointed_relay(spark, sf001).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_feature_readback_and_latest(spark, sf001):
    expected = {}
    for p, o, mt, v in models.load(sf001, "feature_messages", "msg_partition, msg_offset, msg_time, value"):
        doc = parse_obj(v)
        if doc is None or not isinstance(doc.get("features"), dict):
            continue
        f = doc["features"]
        num = [float(f[n]) if models.is_number(f.get(n)) else None
               for n in ("average_temperature", "average_humidity")]
        expected[(p, o)] = (mt, models.text(doc.get("project_guid")), models.text(doc.get("id")),
                            models.text(doc.get("timestamp")), *num)
    rows = batch.feature_readback(spark, sf001).collect()
    got = {(r.msg_partition, r.msg_offset): (r.project_guid, r.id, r.timestamp,
                                             r.average_temperature, r.average_humidity) for r in rows}
    assert got == {k: v[1:] for k, v in expected.items()}
    last = {}
    for k, v in sorted(expected.items(), key=lambda kv: (kv[1][0], kv[0])):
        if v[1] is not None:
            n = last.get(v[1], (0,))[0]
            last[v[1]] = (n + 1, v[2], v[3])
    latest = {r.project_guid: (r.records, r.id, r.timestamp)
              for r in batch.latest_features_by_project(spark, sf001).collect()}
    assert latest == last


def reading_class():
    fd = descriptor_pb2.FileDescriptorProto(name="reading_test.proto", package="t", syntax="proto3")
    msg = fd.message_type.add(name="Reading")
    entry = msg.nested_type.add(name="DoublesEntry")
    entry.options.map_entry = True
    entry.field.add(name="key", number=1, type=9, label=1)
    entry.field.add(name="value", number=2, type=1, label=1)
    for i, n in enumerate(["project_guid", "data_id", "timestamp"], 1):
        msg.field.add(name=n, number=i, type=9, label=1)
    msg.field.add(name="doubles", number=4, type=11, label=3, type_name=".t.Reading.DoublesEntry")
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fd)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("t.Reading"))


def test_proto_decode_matches_protobuf_library(spark, sf001):
    cls = reading_class()
    expected = {}
    for p, o, payload in models.load(sf001, "proto_messages", "msg_partition, msg_offset, payload"):
        if payload is None:
            continue
        m = cls()
        try:
            m.ParseFromString(bytes(payload))
        except Exception:
            continue
        expected[(p, o)] = (m.project_guid, m.data_id, m.timestamp, dict(m.doubles))
    got = {(r.msg_partition, r.msg_offset): (r.project_guid, r.data_id, r.timestamp, r.doubles)
           for r in batch.proto_readings_decode(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for k, (a, b, c, d) in expected.items():
        ga, gb, gc, gd = got[k]
        assert (ga, gb, gc) == (a, b, c) and gd.keys() == d.keys()
        assert all((gd[x] == d[x]) or (gd[x] != gd[x] and d[x] != d[x]) for x in d)


def test_proto_encode_round_trips(spark, sf001, ):
    cls = reading_class()
    readings = {(r["p"], r["o"]): r for r in models.accepted(sf001)}
    rows = batch.proto_readings_encode(spark, sf001).collect()
    assert len(rows) == len(readings)
    for row in rows:
        r = readings[(row.msg_partition, row.msg_offset)]
        m = cls()
        m.ParseFromString(bytes(row.payload))
        nums = {k: float(v) for k, v in json.loads(r["value"])["doubles"].items() if models.is_number(v)}
        assert (m.project_guid, m.data_id, m.timestamp) == (r["pg"] or "", r["id"] or "", r["ts"])
        assert dict(m.doubles) == nums
        assert m.SerializeToString(deterministic=True) == bytes(row.payload)


def test_fault_classifier_holds_out_accuracy(spark, sf001):
    from sensorflow.operators.classifier import device_features, roc_auc
    scores = model_jobs.device_fault_classifier(spark, sf001)
    featured = device_features(model_jobs.accepted_device_records(spark, sf001))
    held = featured.filter("msg_offset % 5 = 0").join(scores, ["msg_partition", "msg_offset"])
    assert roc_auc(held) >= 0.85
    assert scores.filter("fault_score < 0 or fault_score > 1").count() == 0
    assert scores.count() == model_jobs.accepted_device_records(spark, sf001).count()


def test_project_feature_extractor(spark, sf001):
    msgs = models.load(sf001, "device_records", "msg_partition, msg_offset, value")
    expected = {}
    for p, o, v in msgs:
        reason, payload = enrichment_reason(v)
        if reason:
            continue
        doc = payload[0]
        d = json.loads(doc["doubles"])
        state = parse_obj(doc.get("strings")) if isinstance(doc.get("strings"), str) else None
        expected[(p, o)] = (d.get("power_w"), d.get("vibration"),
                            (state or {}).get("state", None))
    got = batch.project_feature_extractor(spark, sf001).collect()
    assert {(r.msg_partition, r.msg_offset) for r in got} == set(expected)
    for r in got:
        f = json.loads(r.features)
        power, vib, state = expected[(r.msg_partition, r.msg_offset)]
        assert f.get("power_w") == power and f.get("vibration") == vib
        if isinstance(state, str):
            assert f["state"] == state.strip().lower()
        if power is not None and f.get("voltage"):
            assert math.isclose(f["current_a"], power / f["voltage"])


def test_static_enrichment_profiles(spark, sf001):
    rows = batch.static_data_enrichment(spark, sf001).collect()
    per_project = {}
    for r in rows:
        per_project.setdefault(r.projectGuid, []).append(r)
    assert len(rows) == batch.table_copy_job(spark, sf001).count()
    for pg, rs in per_project.items():
        assert all(r.key == pg and r.project_records == len(rs) for r in rs)
        sensors = {r.sensorId for r in rs if r.sensorId is not None}
        assert rs[0].project_devices == len(sensors)


def test_pandas_extractor_hook(spark):
    import pandas as pd
    from sensorflow.operators.devices import register_pandas_extractor

    def total(project_guid: pd.Series, sensor_id: pd.Series, timestamp: pd.Series,
              doubles: pd.Series) -> pd.Series:
        return doubles.map(lambda d: json.dumps({"total": sum(json.loads(d).values())}))

    name = register_pandas_extractor(spark, total, "sum_extractor")
    spark.createDataFrame([("p", "s1", "2024-01-01T00:00:00Z", '{"a":1,"b":2}')],
                          "projectGuid string, sensorId string, timestamp string, doubles string"
                          ).createOrReplaceTempView("hook_input")
    row = spark.sql(f"SELECT projectGuid, sensorId, timestamp, "
                    f"{name}(projectGuid, sensorId, timestamp, doubles) AS doubles "
                    f"FROM hook_input").first()
    assert tuple(row)[:3] == ("p", "s1", "2024-01-01T00:00:00Z")
    assert json.loads(row.doubles) == {"total": 3}
