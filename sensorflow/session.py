"""Session defaults and shared-storage helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC wall clock, adaptive
# execution (runtime coalescing and skew splitting) and Arrow transfer for
# the few pandas operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "sensorflow",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    make_importable(spark)
    configure_json(spark)
    return spark


def configure_json(spark: SparkSession) -> None:
    """Parse JSON bodies the way JSON readers conventionally do: a key that
    appears twice in an object keeps its last value instead of failing the
    whole body."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def make_importable(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed.

    On a cluster the package is shipped with ``--py-files`` or installed on
    the nodes; for local runs from a source checkout, the checkout's folder
    is added to the workers' ``PYTHONPATH``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [root])


def bound_workers(spark: SparkSession) -> None:
    """Keep the memory of Python workers small while they go through long texts.

    Batches are bounded in bytes, not only in rows, and freed memory goes back
    to the system instead of staying with workers that later stages reuse.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))
    spark.sparkContext.environment.update({
        "ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_ARENA_MAX": "2",
        "MALLOC_MMAP_THRESHOLD_": str(4 << 20), "MALLOC_TRIM_THRESHOLD_": str(32 << 20)})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint directory).  Where neither is set, a session that runs inside
    one process gets a temporary folder; a cluster has no folder that all its
    machines share but the one it names, so this raises.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` usable, reusing the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")
