"""Findings of a comparison of tables, and loads that keep the old star if a check fails."""

import os

from pyspark.sql import functions as F

from starhouse.jobs.star import STAR_SOURCES
from starhouse.plans.audit import audit_fact, compare_tables
from starhouse.plans.checked_load import accepted_star, load_checked
from starhouse.plans.direct_load import load_direct
from starhouse.sources.tables import read_tables


def test_findings_name_what_differs(spark):
    schema = "id long, a int, b string"
    stored = spark.createDataFrame([(1, 1, "x"), (2, None, "x"), (3, 3, None), (4, 4, "x"), (5, None, None)], schema)
    expected = spark.createDataFrame([(1, 1, "x"), (2, 2, "y"), (3, 3, "x"), (5, None, None), (6, 6, "x")], schema)
    found = {r.id: (r.finding, r.changed_columns) for r in compare_tables(stored, expected, "id", ["a", "b"]).collect()}
    assert found == {2: ("changed", ["a", "b"]), 3: ("changed", ["b"]), 4: ("surplus", []), 6: ("missing", [])}


def test_a_fact_that_is_up_to_date_has_no_findings(spark, data_dir, scratch):
    t = read_tables(spark, os.path.join(data_dir, "sf0.001"), STAR_SOURCES)
    few = {**t, "customers": t["customers"].where("customer_id % 5 != 0")}
    load_direct(spark, few, scratch)
    # The keys of the second load aren't those of a first one, as the customers came in two parts.
    assert audit_fact(load_direct(spark, t, scratch), t).count() == 0


def test_a_rejected_load_leaves_the_old_star(spark, data_dir, scratch):
    t = read_tables(spark, os.path.join(data_dir, "sf0.001"), STAR_SOURCES)
    assert accepted_star(spark, scratch) is None
    cut = lambda part: {**t, "rentals": t["rentals"].where(part)}
    unusable = {**t, "inventory": t["inventory"].limit(0)}
    reports = [load_checked(spark, tables, scratch).collect() for tables in (unusable, cut("rental_id % 9 > 0"), cut("rental_id % 9 > 3"), t)]
    assert [{r.check_name: r.passed for r in report} for report in reports] == [
        {"lost_rentals": True, "unresolved_rentals": False}, {"lost_rentals": True, "unresolved_rentals": True},
        {"lost_rentals": False, "unresolved_rentals": True}, {"lost_rentals": True, "unresolved_rentals": True}]
    assert [report[0].current_load for report in reports] == [None, 2, 2, 4]
    assert accepted_star(spark, scratch)["fact_rentals"].where(F.col("rental_id") % 9 == 0).count() > 0
