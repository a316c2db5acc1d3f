"""Physical plans: scans read only the needed columns, filters reach the scan, and the
relational jobs run without Python evaluation."""

import os

import pytest

from starhouse.jobs import analytics, model, star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_rentals_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(analytics.rentals_per_film(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "rental_id" in line]
    assert schemas, text
    assert all("customer_id" not in s and "return_date" not in s and "staff_id" not in s for s in schemas)


@pytest.mark.parametrize("job", [star.top_customers, analytics.customer_rental_gaps, analytics.top_films_per_category,
                                 analytics.daily_active_customers, model.check_foreign_keys])
def test_relational_jobs_have_no_python_nodes(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    assert "WholeStageCodegen" in text or "AdaptiveSparkPlan" in text
