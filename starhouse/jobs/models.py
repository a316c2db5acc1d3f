"""Forecasting and scoring jobs over rental history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.plans.forecast import daily_counts, forecast_daily
from starhouse.plans.late_returns import rental_features, score_open_rentals
from starhouse.plans.rental_model import current_rentals
from starhouse.runtime import cut_lineage, spread
from starhouse.sources.tables import read_tables


def forecast_daily_rentals(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Rentals per day forecast for the ``horizon_days`` days after the history ends."""
    rentals = current_rentals(read_tables(spark, root, ("rentals",))["rentals"])
    return forecast_daily(cut_lineage(daily_counts(rentals)), horizon_days)


def predict_late_returns(spark: SparkSession, root: str) -> DataFrame:
    """Open rentals scored with the probability of coming back after the allowed period."""
    t = read_tables(spark, root, ("rentals", "inventory", "films"))
    # Features come grouped by customer, some of whom rent very often; the model's tasks get equal shares.
    features = cut_lineage(spread(rental_features(current_rentals(t["rentals"]), t["inventory"], t["films"]), "rental_id"))
    scores, _ = score_open_rentals(features)
    return scores
