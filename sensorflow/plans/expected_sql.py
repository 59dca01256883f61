"""DuckDB SQL stating what some jobs return, kept beside the jobs.

Each constant computes one job's rows from the stored tables, registered as
DuckDB views under their table names.  The tests run them and compare with
the Spark jobs; they are specifications and take no part in any job.
"""

from __future__ import annotations


def round2_sql(x: str) -> str:
    """Python's round(x, 2): exact binary value, ties to even (Dekker split
    of 100 * x gives the exact rounding error of the product)."""
    y = f"(({x}) * 100.0)"
    c = f"(({x}) * 134217729.0)"
    hi = f"({c} - ({c} - ({x})))"
    err = f"(({hi} * 100.0 - {y}) + (({x}) - {hi}) * 100.0)"
    tie = f"({y} - floor({y}) = 0.5)"
    return (f"(CASE WHEN {x} IS NULL OR isnan({x}) OR abs({x}) >= 4503599627370.496 THEN {x} "
            f"WHEN {tie} AND {err} > 0 THEN (floor({y}) + 1) / 100.0 "
            f"WHEN {tie} AND {err} < 0 THEN floor({y}) / 100.0 "
            f"ELSE round_even({y}, 0) / 100.0 END)")


_NUMBER = "('BIGINT','UBIGINT','HUGEINT','DOUBLE')"
_TS = r"'^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z$'"

# Every sensor message once with its rejection reason and reading fields.
SENSOR_DECODE_CTE = f"""
msgs AS (
  SELECT DISTINCT msg_partition, msg_offset, msg_time, value FROM sensor_messages
),
valid AS (
  SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value ELSE 'null' END AS jv
  FROM msgs
),
parsed AS (
  SELECT *, json_type(jv) = 'OBJECT' AS is_obj FROM valid
),
safe AS (
  SELECT * REPLACE (CASE WHEN is_obj THEN jv ELSE '{{}}' END AS jv) FROM parsed
),
typed AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(jv, '$.timestamp') END AS ts_type,
    CASE WHEN is_obj THEN json_extract_string(jv, '$.timestamp') END AS ts_text,
    CASE WHEN is_obj THEN json_type(jv, '$.doubles.temperature') END AS t_type,
    CASE WHEN is_obj THEN json_type(jv, '$.doubles.humidity') END AS h_type
  FROM safe
),
stamped AS (
  SELECT *, CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, {_TS}) THEN
    try(make_timestamptz(
      TRY_CAST(regexp_extract(ts_text, {_TS}, 1) AS INT), TRY_CAST(regexp_extract(ts_text, {_TS}, 2) AS INT),
      TRY_CAST(regexp_extract(ts_text, {_TS}, 3) AS INT), TRY_CAST(regexp_extract(ts_text, {_TS}, 4) AS INT),
      TRY_CAST(regexp_extract(ts_text, {_TS}, 5) AS INT), TRY_CAST(regexp_extract(ts_text, {_TS}, 6) AS DOUBLE),
      'UTC'))
    END AS event_time,
    TRY_CAST(regexp_extract(ts_text, {_TS}, 4) AS INT) AS hh,
    TRY_CAST(regexp_extract(ts_text, {_TS}, 5) AS INT) AS mi,
    TRY_CAST(regexp_extract(ts_text, {_TS}, 6) AS INT) AS ss
  FROM typed
),
decoded AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'not_json'
         WHEN event_time IS NULL OR hh > 23 OR mi > 59 OR ss > 59 THEN 'bad_timestamp'
         WHEN t_type IS NULL OR t_type NOT IN {_NUMBER} THEN 'bad_temperature'
         WHEN h_type IS NULL OR h_type NOT IN {_NUMBER} THEN 'bad_humidity'
    END AS reason
  FROM stamped
),
readings AS (
  SELECT msg_partition, msg_offset, msg_time,
    json_extract_string(jv, '$.project_guid') AS project_guid,
    json_extract_string(jv, '$.id') AS id,
    ts_text AS timestamp, event_time,
    CAST(json_extract(jv, '$.doubles.temperature') AS DOUBLE) AS temperature,
    CAST(json_extract(jv, '$.doubles.humidity') AS DOUBLE) AS humidity,
    json_extract_string(jv, '$.sensor_id') AS sensor_id,
    left(value, 1) AS group_key
  FROM decoded WHERE reason IS NULL
)"""

READING_DECODE_SQL = f"""WITH {SENSOR_DECODE_CTE}
SELECT msg_partition, msg_offset, project_guid, id, timestamp, event_time,
       temperature, humidity, sensor_id FROM readings"""

REJECTED_READINGS_SQL = f"""WITH {SENSOR_DECODE_CTE}
SELECT msg_partition, msg_offset, reason, value FROM decoded WHERE reason IS NOT NULL"""

READING_QUALITY_DAILY_SQL = f"""WITH {SENSOR_DECODE_CTE}
SELECT CASE WHEN is_obj AND json_type(jv, '$.project_guid') = 'VARCHAR'
            THEN json_extract_string(jv, '$.project_guid') END AS project_guid,
       CAST(timezone('UTC', msg_time) AS DATE) AS day,
       count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason = 'not_json') AS not_json,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (WHERE reason = 'bad_temperature') AS bad_temperature,
       count(*) FILTER (WHERE reason = 'bad_humidity') AS bad_humidity
FROM decoded GROUP BY ALL"""


def _range_sql(width: int, keyed: bool) -> str:
    same = "r.project_guid IS NOT DISTINCT FROM f.project_guid AND" if keyed else ""
    key = "r.project_guid," if keyed else ""
    return f"""WITH {SENSOR_DECODE_CTE},
framed AS (
  SELECT r.msg_partition, r.msg_offset, {key} r.event_time, count(*) AS readings,
         sum(f.temperature) / count(*) AS t, sum(f.humidity) / count(*) AS h
  FROM readings r JOIN readings f
    ON {same} f.event_time BETWEEN r.event_time - INTERVAL {width} SECOND AND r.event_time
  GROUP BY ALL
)
SELECT msg_partition, msg_offset, {key.replace('r.', '')} event_time, readings,
       {round2_sql('t')} AS average_temperature, {round2_sql('h')} AS average_humidity
FROM framed"""


TRAILING_MEAN_RANGE_BY_PROJECT_SQL = _range_sql(30, True)
TRAILING_MEAN_RANGE_GLOBAL_SQL = _range_sql(30, False)
TRAILING_MEAN_DAILY_BY_PROJECT_SQL = _range_sql(86400, True)

TUMBLING_MINUTE_MEANS_SQL = f"""WITH {SENSOR_DECODE_CTE}
SELECT project_guid, to_timestamp(floor(epoch(event_time) / 60) * 60) AS minute_start,
       count(*) AS readings, sum(temperature) / count(*) AS average_temperature,
       sum(humidity) / count(*) AS average_humidity,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM readings GROUP BY ALL"""

INSTANT_MEAN_BY_PROJECT_SQL = f"""WITH {SENSOR_DECODE_CTE}
SELECT project_guid, event_time AS window_end, event_time - INTERVAL 30 SECOND AS window_start,
       count(*) AS readings,
       arg_max_null(id, (msg_time, msg_partition, msg_offset)) AS id,
       arg_max_null(timestamp, (msg_time, msg_partition, msg_offset)) AS timestamp,
       sum(temperature) / count(*) AS average_temperature,
       sum(humidity) / count(*) AS average_humidity
FROM readings GROUP BY project_guid, event_time"""

HOPPING_BACKFILL_BY_PROJECT_SQL = f"""WITH {SENSOR_DECODE_CTE},
members AS (
  SELECT r.*, CAST(floor(epoch(event_time) / 5) * 5 - 15 + k AS BIGINT) AS ws
  FROM readings r, (VALUES (0), (5), (10), (15)) AS o(k)
)
SELECT project_guid, to_timestamp(ws) AS window_start, to_timestamp(ws + 20) AS window_end,
       count(*) AS readings,
       arg_max_null(id, (msg_time, msg_partition, msg_offset)) AS id,
       arg_max_null(timestamp, (msg_time, msg_partition, msg_offset)) AS timestamp,
       sum(temperature) / count(*) AS average_temperature,
       sum(humidity) / count(*) AS average_humidity
FROM members GROUP BY project_guid, ws"""

FEATURE_READBACK_CTE = f"""
fmsgs AS (
  SELECT DISTINCT msg_partition, msg_offset, msg_time, value FROM feature_messages
),
fvalid AS (
  SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value ELSE 'null' END AS jv
  FROM fmsgs
),
fsafe AS (
  SELECT * REPLACE (CASE WHEN json_type(jv) = 'OBJECT' THEN jv ELSE '{{}}' END AS jv),
         json_type(jv) = 'OBJECT' AS is_obj FROM fvalid
),
fobj AS (
  SELECT * FROM fsafe WHERE is_obj AND json_type(jv, '$.features') = 'OBJECT'
),
readback AS (
  SELECT msg_partition, msg_offset, msg_time,
    json_extract_string(jv, '$.project_guid') AS project_guid,
    json_extract_string(jv, '$.id') AS id,
    json_extract_string(jv, '$.timestamp') AS timestamp,
    CASE WHEN json_type(jv, '$.features.average_temperature') IN {_NUMBER}
         THEN CAST(json_extract(jv, '$.features.average_temperature') AS DOUBLE) END
      AS average_temperature,
    CASE WHEN json_type(jv, '$.features.average_humidity') IN {_NUMBER}
         THEN CAST(json_extract(jv, '$.features.average_humidity') AS DOUBLE) END
      AS average_humidity
  FROM fobj
)"""

FEATURE_READBACK_SQL = f"WITH {FEATURE_READBACK_CTE}\nSELECT * FROM readback"

LATEST_FEATURES_BY_PROJECT_SQL = f"""WITH {FEATURE_READBACK_CTE}
SELECT project_guid, count(*) AS records,
  arg_max_null(msg_time, (msg_time, msg_partition, msg_offset)) AS msg_time,
  arg_max_null(id, (msg_time, msg_partition, msg_offset)) AS id,
  arg_max_null(timestamp, (msg_time, msg_partition, msg_offset)) AS timestamp,
  arg_max_null(average_temperature, (msg_time, msg_partition, msg_offset)) AS average_temperature,
  arg_max_null(average_humidity, (msg_time, msg_partition, msg_offset)) AS average_humidity
FROM readback WHERE project_guid IS NOT NULL GROUP BY project_guid"""

_LATEST_COMMITS = """
commits AS (
  SELECT group_id, topic, topic_partition,
         arg_max(committed_offset, commit_time) AS committed_offset
  FROM consumer_offsets GROUP BY ALL
)"""


def _positions(group: str, topic: str, table: str, without: str) -> str:
    fallback = "min(m.msg_offset)" if without == "earliest" else "max(m.msg_offset) + 1"
    return f"""SELECT '{group}' AS group_id, m.msg_partition AS topic_partition,
       any_value(c.committed_offset) IS NOT NULL AS has_commit,
       coalesce(any_value(c.committed_offset), {fallback}) AS start_offset,
       max(m.msg_offset) + 1 AS end_offset,
       max(m.msg_offset) + 1 - coalesce(any_value(c.committed_offset), {fallback}) AS lag
FROM {table} m LEFT JOIN commits c
  ON c.group_id = '{group}' AND c.topic = '{topic}' AND c.topic_partition = m.msg_partition
GROUP BY m.msg_partition"""


RESUME_POSITIONS_SQL = f"""WITH {_LATEST_COMMITS}
{_positions('feature-extraction', 'sensor.raw', 'sensor_messages', 'earliest')}
UNION ALL {_positions('inference-relay', 'device.raw', 'device_records', 'latest')}
UNION ALL {_positions('feature-monitor', 'sensor.features', 'feature_messages', 'latest')}
UNION ALL {_positions('pb-decoder', 'sensor.raw.pb', 'proto_messages', 'earliest')}"""

RESUME_SCAN_SQL = f"""WITH {_LATEST_COMMITS},
starts AS ({_positions('feature-extraction', 'sensor.raw', 'sensor_messages', 'earliest')})
SELECT DISTINCT m.msg_partition, m.msg_offset, m.msg_time, m.msg_key, m.value
FROM sensor_messages m JOIN starts s ON s.topic_partition = m.msg_partition
WHERE m.msg_offset >= s.start_offset"""

_ARRIVAL = "msg_time, msg_partition, msg_offset"


def _arrival_frame_sql(group: list[str], cols: list[str]) -> str:
    """Arrival-order frames: reading j stays in the frames of later readings
    of its group until the first later reading more than 30 s newer than it."""
    part = ", ".join(group)
    same = " AND ".join(f"b.{g} IS NOT DISTINCT FROM a.{g}" for g in group)
    same_ij = " AND ".join(f"j.{g} IS NOT DISTINCT FROM i.{g}" for g in group)
    picked = ", ".join(f"i.{c}" for c in cols)
    return f"""WITH {SENSOR_DECODE_CTE},
o AS (
  SELECT *, CAST(epoch(event_time) AS BIGINT) AS t,
         row_number() OVER (PARTITION BY {part} ORDER BY {_ARRIVAL}) AS pos
  FROM readings
),
evict AS (
  SELECT a.{group[0]}, {", ".join(f"a.{g}" for g in group[1:]) + ", " if group[1:] else ""}a.pos,
         coalesce(min(b.pos), 9223372036854775807) AS e
  FROM o a LEFT JOIN o b ON {same} AND b.pos > a.pos AND b.t > a.t + 30
  GROUP BY ALL
),
member AS (
  SELECT o.*, evict.e FROM o JOIN evict
    ON {" AND ".join(f"evict.{g} IS NOT DISTINCT FROM o.{g}" for g in group)} AND evict.pos = o.pos
),
framed AS (
  SELECT {picked}, sum(j.temperature) / count(*) AS tt, sum(j.humidity) / count(*) AS hh
  FROM o i JOIN member j ON {same_ij} AND j.pos <= i.pos AND i.pos < j.e
  GROUP BY {picked}, i.pos
)
SELECT {", ".join(cols)}, {round2_sql('tt')} AS average_temperature,
       {round2_sql('hh')} AS average_humidity FROM framed"""


_FEATURE_COLS = ["msg_partition", "msg_offset", "project_guid", "id", "timestamp"]
TRAILING_FEATURES_JOB_SQL = _arrival_frame_sql(["group_key"], _FEATURE_COLS)
TRAILING_FEATURES_BY_PROJECT_SQL = _arrival_frame_sql(["project_guid"], _FEATURE_COLS)
TRAILING_FEATURES_BY_SENSOR_SQL = _arrival_frame_sql(
    ["project_guid", "sensor_id"],
    ["msg_partition", "msg_offset", "project_guid", "sensor_id", "id", "timestamp"])

TRAILING_MEAN_ARRIVAL_TIES_BY_PROJECT_SQL = f"""WITH {SENSOR_DECODE_CTE},
o AS (
  SELECT *, row_number() OVER (PARTITION BY project_guid ORDER BY {_ARRIVAL}) AS pos FROM readings
),
framed AS (
  SELECT i.msg_partition, i.msg_offset, i.project_guid, count(*) AS readings,
         sum(j.temperature) / count(*) AS tt, sum(j.humidity) / count(*) AS hh
  FROM o i JOIN o j ON j.project_guid IS NOT DISTINCT FROM i.project_guid
   AND ((j.event_time >= i.event_time - INTERVAL 30 SECOND AND j.event_time < i.event_time)
        OR (j.event_time = i.event_time AND j.pos <= i.pos))
  GROUP BY i.msg_partition, i.msg_offset, i.project_guid
)
SELECT msg_partition, msg_offset, project_guid, readings,
       {round2_sql('tt')} AS average_temperature, {round2_sql('hh')} AS average_humidity
FROM framed"""

# Zero-delay watermark: the greatest event time among readings that arrived
# strictly before each reading, across the whole stream.
WATERMARKED_CTE = f"""
wm AS (
  SELECT *, CAST(epoch(event_time) AS BIGINT) AS t,
         max(CAST(epoch(event_time) AS BIGINT)) OVER (
           ORDER BY {_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
  FROM readings
),
drops AS (
  SELECT *, CAST((CASE WHEN w >= floor(t / 5) * 5 + 5 THEN 1 ELSE 0 END)
       + (CASE WHEN w >= floor(t / 5) * 5 + 10 THEN 1 ELSE 0 END)
       + (CASE WHEN w >= floor(t / 5) * 5 + 15 THEN 1 ELSE 0 END)
       + (CASE WHEN w >= floor(t / 5) * 5 + 20 THEN 1 ELSE 0 END) AS INT) AS dropped
  FROM wm
)"""


def _hopping_late_sql(group: str, last: list[str]) -> str:
    picks = ",\n       ".join(
        f"arg_max_null({c}, ({_ARRIVAL})) AS {c}" for c in last)
    return f"""WITH {SENSOR_DECODE_CTE},{WATERMARKED_CTE},
members AS (
  SELECT d.*, CAST(floor(t / 5) * 5 - 15 + k AS BIGINT) AS ws
  FROM drops d, (VALUES (0), (5), (10), (15)) AS o(k)
)
SELECT {group}, to_timestamp(ws) AS window_start, to_timestamp(ws + 20) AS window_end,
       {picks},
       sum(temperature) / count(*) AS average_temperature,
       sum(humidity) / count(*) AS average_humidity
FROM members WHERE w IS NULL OR ws + 20 > w
GROUP BY {group}, ws"""


HOPPING_FEATURES_BY_PROJECT_SQL = _hopping_late_sql("project_guid", ["id", "timestamp"])
HOPPING_FEATURES_JOB_SQL = _hopping_late_sql("group_key", ["project_guid", "id", "timestamp"])

LATE_WINDOW_DROPS_SQL = f"""WITH {SENSOR_DECODE_CTE},{WATERMARKED_CTE}
SELECT msg_partition, msg_offset, project_guid, event_time, to_timestamp(w) AS watermark,
       dropped AS dropped_windows
FROM drops WHERE dropped > 0"""

LATE_READINGS_DAILY_SQL = f"""WITH {SENSOR_DECODE_CTE},{WATERMARKED_CTE}
SELECT project_guid, CAST(timezone('UTC', msg_time) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE dropped BETWEEN 1 AND 3) AS partly_dropped,
       count(*) FILTER (WHERE dropped = 4) AS fully_dropped,
       CAST(max(w - t) FILTER (WHERE dropped > 0) AS BIGINT) AS max_lateness_seconds
FROM drops GROUP BY ALL"""

SENSOR_GAPS_DAILY_SQL = f"""WITH {SENSOR_DECODE_CTE},
secs AS (
  SELECT project_guid, sensor_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
         CAST(epoch(event_time) AS BIGINT) AS t, count(*) AS n
  FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL
),
gaps AS (
  SELECT *, t - lag(t) OVER (PARTITION BY project_guid, sensor_id, day ORDER BY t) AS gap
  FROM secs
)
SELECT project_guid, sensor_id, day, sum(n) AS readings, count(*) AS distinct_seconds,
       CAST(max(gap) AS BIGINT) AS max_gap_seconds
FROM gaps GROUP BY ALL"""

# Job name to expected SQL.
EXPECTED_SQL = {
    "reading_decode": READING_DECODE_SQL,
    "rejected_readings": REJECTED_READINGS_SQL,
    "reading_quality_daily": READING_QUALITY_DAILY_SQL,
    "trailing_mean_range_by_project": TRAILING_MEAN_RANGE_BY_PROJECT_SQL,
    "trailing_mean_range_global": TRAILING_MEAN_RANGE_GLOBAL_SQL,
    "trailing_mean_daily_by_project": TRAILING_MEAN_DAILY_BY_PROJECT_SQL,
    "tumbling_minute_means": TUMBLING_MINUTE_MEANS_SQL,
    "instant_mean_by_project": INSTANT_MEAN_BY_PROJECT_SQL,
    "hopping_backfill_by_project": HOPPING_BACKFILL_BY_PROJECT_SQL,
    "feature_readback": FEATURE_READBACK_SQL,
    "latest_features_by_project": LATEST_FEATURES_BY_PROJECT_SQL,
    "resume_positions": RESUME_POSITIONS_SQL,
    "resume_scan": RESUME_SCAN_SQL,
    "trailing_features_job": TRAILING_FEATURES_JOB_SQL,
    "trailing_features_by_project": TRAILING_FEATURES_BY_PROJECT_SQL,
    "trailing_features_by_sensor": TRAILING_FEATURES_BY_SENSOR_SQL,
    "trailing_mean_arrival_ties_by_project": TRAILING_MEAN_ARRIVAL_TIES_BY_PROJECT_SQL,
    "hopping_features_by_project": HOPPING_FEATURES_BY_PROJECT_SQL,
    "hopping_features_job": HOPPING_FEATURES_JOB_SQL,
    "late_window_drops": LATE_WINDOW_DROPS_SQL,
    "late_readings_daily": LATE_READINGS_DAILY_SQL,
    "sensor_gaps_daily": SENSOR_GAPS_DAILY_SQL,
}


def expected_sql() -> dict[str, str]:
    """Job name to SQL text, for every job with an expected-result query."""
    return dict(EXPECTED_SQL)
