"""Plain-Python statements of what the jobs compute, for brute-force tests.

They follow the job definitions row by row on small inputs and share no
code with the library.
"""

from __future__ import annotations

import datetime
import json
import re

import duckdb

TS = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z$")


def is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def text(x):
    if x is None:
        return None
    return x if isinstance(x, str) else json.dumps(x)


def parse_ts(value):
    if not isinstance(value, str) or not TS.match(value):
        return None
    try:
        dt = datetime.datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    return int(dt.replace(tzinfo=datetime.UTC).timestamp())


def load(folder: str, table: str, cols: str = "*"):
    return duckdb.sql(f"select distinct {cols} from '{folder}/{table}.parquet'").fetchall()


def decode(value):
    """(reason, doc, t) of one sensor message body."""
    try:
        doc = json.loads(value) if value is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "not_json", None, None
    t = parse_ts(doc.get("timestamp"))
    if t is None:
        return "bad_timestamp", doc, None
    d = doc.get("doubles")
    if not isinstance(d, dict) or not is_number(d.get("temperature")):
        return "bad_temperature", doc, t
    if not is_number(d.get("humidity")):
        return "bad_humidity", doc, t
    return None, doc, t


def accepted(folder: str):
    """Accepted readings as dicts with arrival keys, each message once."""
    out = []
    rows = load(folder, "sensor_messages", "msg_partition, msg_offset, msg_time, value")
    for p, o, mt, v in rows:
        reason, doc, t = decode(v)
        if reason:
            continue
        out.append({"p": p, "o": o, "mt": mt, "t": t, "value": v,
                    "pg": text(doc.get("project_guid")), "id": text(doc.get("id")),
                    "ts": doc["timestamp"], "sid": text(doc.get("sensor_id")),
                    "x": float(doc["doubles"]["temperature"]),
                    "y": float(doc["doubles"]["humidity"]),
                    "g": v[0]})
    out.sort(key=lambda r: (r["mt"], r["p"], r["o"]))
    return out


def arrival_frames(rows, key, width=30):
    """Deployed-job frames: buffer per key, evict older than t - width."""
    bufs, out = {}, {}
    for r in rows:
        buf = bufs.setdefault(key(r), [])
        buf.append(r)
        buf[:] = [e for e in buf if e["t"] >= r["t"] - width]
        out[(r["p"], r["o"])] = (len(buf), sum(e["x"] for e in buf) / len(buf),
                                 sum(e["y"] for e in buf) / len(buf))
    return out


def watermarks(rows):
    """Greatest event time among readings arriving strictly before each."""
    wm, out = None, {}
    for r in rows:
        out[(r["p"], r["o"])] = wm
        wm = r["t"] if wm is None else max(wm, r["t"])
    return out


def hopping(rows, key, drop_late, size=20, slide=5):
    wms = watermarks(rows)
    groups = {}
    for r in rows:
        wm = wms[(r["p"], r["o"])]
        first = (r["t"] // slide) * slide - (size - slide)
        for s in range(first, first + size, slide):
            if drop_late and wm is not None and s + size <= wm:
                continue
            groups.setdefault((key(r), s), []).append(r)
    return {k: (len(v), v[-1], sum(e["x"] for e in v) / len(v), sum(e["y"] for e in v) / len(v))
            for k, v in groups.items()}
