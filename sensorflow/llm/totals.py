"""Running totals over rows that no single task could sort."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.session import ensure_checkpoint_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BLOOM_FILTERS = "spark.sql.optimizer.runtime.bloomFilter.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the disk of each step's shuffle as soon as the step has ended.

    For a series of steps that are each ``settled``: nothing reads their
    shuffle files again, yet Spark keeps them until the driver happens to
    collect its garbage.  This holds for tables that are defined inside the
    block, not for those that are only settled there.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def without_bloom_filters(spark: SparkSession) -> Iterator[None]:
    """Join tables without filtering one side by a Bloom filter of the other.

    Each task would send filters of a megabyte or more to a single task that
    merges them, so that task's memory grows with the number of partitions.
    Spark takes joins of ``settled`` tables for far larger than they are, and
    adds such filters where they save nothing.
    """
    before = spark.conf.get(BLOOM_FILTERS)
    spark.conf.set(BLOOM_FILTERS, "false")
    try:
        yield
    finally:
        spark.conf.set(BLOOM_FILTERS, before)


def settled(rows: DataFrame) -> DataFrame:
    """Rows written once to the shared checkpoint folder.

    For narrow results of expensive steps that several later steps read:
    none of them computes the rows again, also after an executor is lost.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def with_total_before(rows: DataFrame, value: str, group: list[str], block: str,
                      order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the group.

    Rows are ordered by ``block`` and then by ``order``.  Blocks are summed
    first and totalled over the short table of blocks, so a task sorts one
    block only, however large its group is.  ``group`` and ``block`` hold no
    nulls.
    """
    keys = [*group, block]
    blocks = rows.groupBy(*keys).agg(F.sum(value).alias("_in_block"))
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(*keys, F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_before_block"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(before, keys)
            .withColumn(name, F.col("_before_block") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_before_block"))
