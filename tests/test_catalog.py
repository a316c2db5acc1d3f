import shutil

from pyspark.sql import functions as F

from starhouse.sources.catalog import sync_catalog
from starhouse.sources.daily_parquet import with_day, write_days


def _changes(report):
    return {(r["table_name"], r["column_name"]): (r["data_type"], r["change"]) for r in report.collect()}


def test_discover_register_add_conflict_and_vanish(spark, scratch):
    base = spark.range(6).select(F.col("id"), F.concat(F.lit("x"), F.col("id").cast("string")).alias("x"),
                                 F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id % 3 as int))")
                                 .alias("ts"))
    write_days(with_day(base, "ts"), f"{scratch}/alpha")
    write_days(with_day(base.select("id", "ts"), "ts"), f"{scratch}/beta")
    first = _changes(sync_catalog(spark, scratch, "found_db"))
    assert {c for _, c in first.values()} == {"added"}
    assert first[("alpha", "date_partition")] == ("date", "added")
    assert spark.table("found_db.alpha").count() == 6

    later = spark.range(6, 8).select("id", F.lit("later").alias("x"), F.lit(7).alias("y"),
                                     F.expr("timestamp_ntz'2024-02-01 00:00:00'").alias("ts"))
    write_days(with_day(later, "ts"), f"{scratch}/alpha")
    clash = spark.range(2).select(F.col("id").cast("string").alias("id"),
                                  F.expr("timestamp_ntz'2024-03-01 00:00:00'").alias("ts"))
    write_days(with_day(clash, "ts"), f"{scratch}/beta")
    second = _changes(sync_catalog(spark, scratch, "found_db"))
    assert second[("alpha", "y")] == ("int", "added")
    assert second[("alpha", "x")][1] == "unchanged"
    assert second[("beta", "id")] == ("bigint", "conflict")
    assert "y" in [c.name for c in spark.catalog.listColumns("found_db.alpha")]
    assert spark.table("found_db.alpha").count() == 8

    shutil.rmtree(f"{scratch}/beta")  # the test removes a folder it made itself
    third = _changes(sync_catalog(spark, scratch, "found_db"))
    assert third[("beta", "id")][1] == "vanished"
    assert "beta" in [t.name for t in spark.catalog.listTables("found_db")]
