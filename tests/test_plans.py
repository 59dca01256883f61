"""Physical plans: native jobs stay in the JVM, the global range frame never
funnels rows through a single partition, and scans read only what is used."""

import pytest

from sensorflow.plans import batch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


@pytest.mark.parametrize("job", [
    "reading_decode", "rejected_readings", "trailing_mean_range_by_project",
    "trailing_mean_range_global", "trailing_mean_daily_by_project",
    "hopping_backfill_by_project", "hopping_features_by_project", "mark_processed_job",
    "sql_enrichment_job", "tumbling_minute_means", "late_window_drops",
])
def test_native_jobs_have_no_python(spark, sf001, job):
    plan = plan_of(getattr(batch, job)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), job


def test_global_range_frame_is_not_single_partition(spark, sf001):
    plan = plan_of(batch.trailing_mean_range_global(spark, sf001))
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(batch.reading_decode(spark, sf001))
    assert "msg_key" not in plan.split("ReadSchema")[1].split("\n")[0]
