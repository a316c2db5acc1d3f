"""The streaming upsert and day counts survive a stop, a restart and a replayed batch."""

import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.plans.rental_model import current_rentals
from starhouse.streaming.landed import ValidationSink, read_landed_stream, read_validated
from starhouse.streaming.rentals import (
    CurrentRentalsSink, read_current_rentals, read_latest_counts, read_rentals_stream, run_until_caught_up,
)


def _arrive(file, folder, number):
    """Copy a file into the stream's folder as the ``number``-th: streams read files by their time."""
    shutil.copy(file, f"{folder}/p{number}.parquet")
    os.utime(f"{folder}/p{number}.parquet", (1_700_000_000 + number,) * 2)


def _split(spark, df, order, parts, folder):
    ranked = df.withColumn("_f", F.ntile(parts).over(Window.orderBy(*order)))
    files = []
    for i in range(1, parts + 1):
        out = f"{folder}/part{i}"
        ranked.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(out)
        files.append(next(f"{out}/{f}" for f in os.listdir(out) if f.endswith(".parquet")))
    return files


def test_upsert_and_counts_after_restart_and_replay(spark, data_dir, scratch):
    rentals = spark.read.parquet(f"{data_dir}/odd/rentals.parquet")
    files = _split(spark, rentals, ["last_update", "rental_id"], 6, f"{scratch}/parts")
    os.makedirs(f"{scratch}/src")
    for i, f in enumerate(files[:3]):
        _arrive(f, f"{scratch}/src", i)
    inventory = spark.read.parquet(f"{data_dir}/odd/inventory.parquet")
    sink = CurrentRentalsSink(f"{scratch}/cur", inventory=inventory, counts_path=f"{scratch}/counts", batches_per_base=3)
    run_until_caught_up(read_rentals_stream(spark, f"{scratch}/src", 1), sink, f"{scratch}/progress")
    for i, f in enumerate(files[3:], start=3):
        _arrive(f, f"{scratch}/src", i)

    def stopped(batch, batch_id):
        """Breaks off while batch 4 is being written: its folder is there, but not complete."""
        sink(batch, batch_id)
        if batch_id == 4:
            os.remove(f"{scratch}/cur/batch=4/_SUCCESS")
            os.remove(next(f"{folder}/{n}" for folder, _, names in os.walk(f"{scratch}/cur/batch=4") for n in names if n.endswith(".parquet")))
            raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException):
        run_until_caught_up(read_rentals_stream(spark, f"{scratch}/src", 1), stopped, f"{scratch}/progress")
    before = current_rentals(spark.read.parquet(*[f"{scratch}/src/p{i}.parquet" for i in range(4)]))
    assert read_current_rentals(spark, f"{scratch}/cur").select(*before.columns).exceptAll(before).count() == 0
    assert read_current_rentals(spark, f"{scratch}/cur").count() == before.count()
    run_until_caught_up(read_rentals_stream(spark, f"{scratch}/src", 1), sink, f"{scratch}/progress")
    last_batch = max(int(n.split("=")[1]) for n in os.listdir(f"{scratch}/counts") if n.startswith("batch="))
    sink(spark.read.parquet(f"{scratch}/src/p5.parquet"), last_batch)  # a batch applied a second time

    expected = current_rentals(rentals)
    got = read_current_rentals(spark, f"{scratch}/cur").select(*expected.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    day_counts = (expected.where(F.col("rental_date").isNotNull())
                  .groupBy(F.to_date("rental_date").alias("rental_day"))
                  .agg(F.count(F.lit(1)).alias("rentals"),
                       F.sum(F.col("return_date").isNull().cast("long")).alias("open_rentals")))
    counts = read_latest_counts(spark, f"{scratch}/counts")
    assert counts.exceptAll(day_counts).count() == 0 and day_counts.exceptAll(counts).count() == 0


def test_landed_validation_keeps_every_row_once_after_replay(spark, data_dir, scratch):
    landed = spark.read.parquet(f"{data_dir}/odd/landed_rentals.parquet")
    files = _split(spark, landed.withColumn("_n", F.monotonically_increasing_id()), ["_n"], 3, f"{scratch}/parts")
    os.makedirs(f"{scratch}/src")
    for i, f in enumerate(files):
        spark.read.parquet(f).drop("_n").coalesce(1).write.parquet(f"{scratch}/one{i}")
        _arrive(next(f"{scratch}/one{i}/{x}" for x in os.listdir(f"{scratch}/one{i}") if x.endswith(".parquet")), f"{scratch}/src", i)
    sink = ValidationSink(f"{scratch}/clean", f"{scratch}/quarantine")
    run_until_caught_up(read_landed_stream(spark, f"{scratch}/src", 1), sink, f"{scratch}/progress")
    sink(spark.read.parquet(f"{scratch}/src/p2.parquet"), 2)  # a batch applied a second time
    out = read_validated(spark, f"{scratch}/clean", f"{scratch}/quarantine")
    assert out.count() == landed.count()
    reasons = {r[0] for r in out.select("reject_reason").distinct().collect()}
    assert None in reasons and "bad rental_id" in reasons
