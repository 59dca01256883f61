"""Fleet health of sensors: clock skew and reporting gaps.

Both feed the choice of watermark delay and the detection of silent or
misconfigured devices; both are grouped aggregates (with partial
aggregation) or windows over one sensor-day, so no task holds more than one
device's day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.eventtime import epoch_day


def clock_skew(readings: DataFrame, ahead_seconds: int = 1, accuracy: int = 10000) -> DataFrame:
    """Per (project, sensor): readings, median and greatest delay of broker
    time after event time (seconds; negative means the device clock is
    ahead), and the readings stamped more than ``ahead_seconds`` ahead of
    their broker time."""
    delay = (F.unix_micros(F.col("msg_time")) - F.unix_micros(F.col("event_time"))) / F.lit(1e6)
    return (readings.filter(F.col("sensor_id").isNotNull())
            .withColumn("__delay", delay)
            .groupBy("project_guid", "sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx("__delay", 0.5, accuracy).alias("median_delay_seconds"),
                 F.max("__delay").alias("max_delay_seconds"),
                 F.min("__delay").alias("min_delay_seconds"),
                 F.count_if(F.col("__delay") < -ahead_seconds).alias("ahead_readings")))


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Per (project, sensor, event day): readings, distinct event seconds and
    the longest gap between consecutive event seconds of that day."""
    t = F.unix_seconds(F.col("event_time"))
    day = epoch_day(F.col("event_time"))
    keyed = (readings.filter(F.col("sensor_id").isNotNull())
             .select("project_guid", "sensor_id", day.alias("day"), t.alias("__t")))
    per_second = keyed.groupBy("project_guid", "sensor_id", "day", "__t").agg(
        F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("project_guid", "sensor_id", "day").orderBy("__t")
    gaps = per_second.withColumn("__gap", F.col("__t") - F.lag("__t").over(w))
    return gaps.groupBy("project_guid", "sensor_id", "day").agg(
        F.sum("__n").alias("readings"), F.count(F.lit(1)).alias("distinct_seconds"),
        F.max("__gap").cast("bigint").alias("max_gap_seconds"))
