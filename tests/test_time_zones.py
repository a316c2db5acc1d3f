"""Jobs with time cutoffs give the same rows whatever the session time zone, because the
data and the cutoffs are wall-clock timestamps without time zone."""

import os

import pytest

from starhouse.jobs import analytics, maintenance
from tests.conftest import duckdb_over
from tests.helpers import as_bag


@pytest.mark.parametrize("job,sql", [
    (analytics.inactive_customers, analytics.INACTIVE_CUSTOMERS_SQL),
    (analytics.overdue_rentals, analytics.OVERDUE_RENTALS_SQL),
    (maintenance.incremental_fact_upsert, maintenance.INCREMENTAL_FACT_UPSERT_SQL),
])
def test_cutoffs_ignore_session_time_zone(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [tuple(r) for r in job(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert as_bag(got) == as_bag(duckdb_over(root).execute(sql).fetchall())
