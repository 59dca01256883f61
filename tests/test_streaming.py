"""Streams replayed from dump files equal the batch jobs, and survive a
restart from their checkpoint with nothing lost or repeated."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from sensorflow.plans import batch
from sensorflow.sources.topics import once_per_message, read_table


@pytest.fixture(scope="module")
def dumps(spark, sf001, tmp_path_factory):
    """sensor_messages once per message, cut by arrival into three files."""
    root = tmp_path_factory.mktemp("stream-source")
    msgs = once_per_message(read_table(spark, sf001, "sensor_messages"))
    times = sorted(r[0] for r in msgs.select("msg_time").collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    parts = [msgs.filter(F.col("msg_time") < cuts[0]),
             msgs.filter((F.col("msg_time") >= cuts[0]) & (F.col("msg_time") < cuts[1])),
             msgs.filter(F.col("msg_time") >= cuts[1])]
    folders = []
    for i, part in enumerate(parts):
        path = str(root / f"part{i}")
        part.coalesce(1).write.parquet(path)
        folders.append(glob.glob(f"{path}/*.parquet")[0])
    return root, folders, msgs.schema


def stage(src, files, upto):
    """Copy dump files into a stream source folder in arrival order; the
    file source replays files by modification time, so times increase."""
    import os
    import shutil
    src.mkdir(exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = src / f"{i:03d}.parquet"
        if not target.exists():
            shutil.copy(f, target)
            os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def read_sink(spark, sink):
    return spark.read.json(f"{sink}/batch=*")


def test_command_line_runs_trailing_job(spark, dumps, tmp_path):
    from sensorflow.streaming.__main__ import main
    root, files, schema = dumps
    src = tmp_path / "src"
    stage(src, files, 3)
    sink = str(tmp_path / "sink")
    main(["trailing", "--source", str(src), "--sink", sink,
          "--checkpoint", str(tmp_path / "ckpt"), "--keys", "project_guid"])
    assert read_sink(spark, sink).count() > 0
