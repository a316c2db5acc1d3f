"""Scoring open rentals with the probability of a late return.

A logistic regression (Spark MLlib, trained on the executors) learns from closed rentals
whether the return came after the film's allowed rental period. Features: the film's
allowed days, rate, replacement cost and length, its rating, the store, the weekday and
month of the start, and the customer's share of late returns over their other closed
rentals (leave-one-out for training rows, so a row never sees its own label).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.calendar import add_days

NUMERIC = ["rental_duration", "rental_rate", "replacement_cost", "length", "customer_late_share",
           "customer_closed"]
CATEGORICAL = ["rating", "store", "weekday", "month"]


def rental_features(rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """Current rentals with a known film and start, their features, and for closed ones
    the label ``late``."""
    joined = (rentals.where(F.col("rental_date").isNotNull())
              .join(inventory.select("inventory_id", "film_id", F.col("store_id").alias("_store")), "inventory_id")
              .join(films.select("film_id", "rental_duration", "rental_rate", "replacement_cost", "length",
                                 "rating"), "film_id"))
    due = add_days(F.col("rental_date"), F.col("rental_duration"))
    closed = F.col("return_date").isNotNull()
    late = F.when(closed, (F.col("return_date") > due).cast("double"))
    rows = joined.withColumns({"due_date": due, "late": late})
    history = rows.where(closed).groupBy("customer_id").agg(
        F.sum("late").alias("_late_sum"), F.count(F.lit(1)).alias("_closed"))
    own = F.coalesce(F.col("late"), F.lit(0.0))
    own_n = F.when(closed, F.lit(1)).otherwise(F.lit(0))
    others_n = F.coalesce(F.col("_closed"), F.lit(0)) - own_n
    share = F.when(others_n > 0, (F.coalesce(F.col("_late_sum"), F.lit(0.0)) - own) / others_n)
    return rows.join(history, "customer_id", "left").select(
        "rental_id", "customer_id", "film_id", "rental_date", "due_date", "late",
        F.col("rental_duration").cast("double").alias("rental_duration"),
        F.coalesce("rental_rate", F.lit(0.0)).alias("rental_rate"),
        F.coalesce("replacement_cost", F.lit(0.0)).alias("replacement_cost"),
        F.coalesce(F.col("length").cast("double"), F.lit(0.0)).alias("length"),
        F.coalesce(share, F.lit(0.5)).alias("customer_late_share"),
        F.coalesce(others_n, F.lit(0)).cast("double").alias("customer_closed"),
        F.coalesce("rating", F.lit("unknown")).alias("rating"),
        F.col("_store").cast("string").alias("store"),
        F.date_format("rental_date", "E").alias("weekday"),
        F.month("rental_date").cast("string").alias("month"))


def late_return_model() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def score_open_rentals(features: DataFrame):
    """Fit on closed rentals and score open ones: ``(rental_id, customer_id, film_id,
    rental_date, due_date, late_probability)``. Returns the scores and the fitted model."""
    model = late_return_model().fit(features.where(F.col("late").isNotNull()))
    scored = model.transform(features.where(F.col("late").isNull()))
    return scored.select("rental_id", "customer_id", "film_id", "rental_date", "due_date",
                         vector_to_array("probability")[1].alias("late_probability")), model
