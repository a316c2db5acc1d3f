"""Forecasts and late-return scores against weeks and rentals that the models haven't seen."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.plans.forecast import daily_counts, forecast_daily
from starhouse.plans.late_returns import rental_features, score_open_rentals
from starhouse.plans.rental_model import current_rentals
from starhouse.sources.tables import read_tables


def test_forecast_is_nearer_than_the_mean(spark, data_dir):
    counts = daily_counts(current_rentals(read_tables(spark, os.path.join(data_dir, "sf0.01"), ("rentals",))["rentals"])).checkpoint()
    error = plain = 0
    for start in (dt.date(2024, 3, 1), dt.date(2024, 6, 1), dt.date(2024, 9, 1)):
        history = counts.where(F.col("day") < F.lit(start))
        mean = history.agg(F.avg("rentals")).first()[0]
        pairs = forecast_daily(history, 28).join(counts, "day").select("forecast_rentals", "rentals").collect()
        assert len(pairs) == 28
        error += sum(abs(r.forecast_rentals - r.rentals) for r in pairs)
        plain += sum(abs(mean - r.rentals) for r in pairs)
    assert error < plain


def test_late_probabilities_match_what_came_late(spark, data_dir):
    t = read_tables(spark, os.path.join(data_dir, "sf0.01"), ("rentals", "inventory", "films"))
    rentals = current_rentals(t["rentals"]).where("return_date IS NOT NULL").checkpoint()
    truth = rental_features(rentals, t["inventory"], t["films"]).where("rental_id % 5 = 0").select("rental_id", "late")
    hidden = rentals.withColumn("return_date", F.when(F.col("rental_id") % 5 != 0, F.col("return_date")))
    scores, _ = score_open_rentals(rental_features(hidden, t["inventory"], t["films"]).checkpoint())
    judged = scores.join(truth, "rental_id").withColumn("likely", F.ntile(2).over(Window.orderBy("late_probability")))
    halves = {r.likely: r for r in judged.groupBy("likely").agg(F.avg("late_probability").alias("expected"), F.avg("late").alias("found"), F.count("late").alias("n")).collect()}
    assert halves[2].found > halves[1].found
    assert all(abs(r.expected - r.found) < 0.05 and r.n > 1000 for r in halves.values())
