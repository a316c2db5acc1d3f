"""Streaming validation of the landed rental feed.

Each micro-batch types the text by the strict id and time rules and splits it into a
clean table and a quarantine table with a reason. Both tables are partitioned by batch id
and a batch overwrites only its own partition, so a replayed batch neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.functions.cleansing import digits_to_long, parse_time_text
from starhouse.runtime import has_partitions
from starhouse.streaming.rentals import stream_source_path

LANDED_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]
LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LANDED_COLUMNS])
TYPED_COLUMNS = ["rental_id", "inventory_id", "customer_id", "staff_id", "rental_date", "return_date",
                 "last_update", "reject_reason"]


def read_landed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed files at ``path`` as a stream; all new files make one batch unless limited."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def typed_with_reason(landed: DataFrame) -> DataFrame:
    """Typed columns and the first reason that rejects the row (NULL when accepted)."""
    typed = landed.select(
        *[digits_to_long(c).alias(c) for c in ("rental_id", "inventory_id", "customer_id", "staff_id")],
        *[parse_time_text(c).alias(c) for c in ("rental_date", "return_date", "last_update")],
        F.col("return_date").alias("_return_text"))
    reason = (F.when(F.col("rental_id") == 0, "bad rental_id")
              .when(F.col("inventory_id") == 0, "bad inventory_id")
              .when(F.col("customer_id") == 0, "bad customer_id")
              .when(F.col("rental_date").isNull(), "bad rental_date")
              .when(F.col("_return_text").isNotNull() & F.col("return_date").isNull(), "bad return_date"))
    return typed.withColumn("reject_reason", reason).select(*TYPED_COLUMNS)


class ValidationSink:
    """``foreachBatch`` writer of the clean and quarantine tables."""

    def __init__(self, clean_path: str, quarantine_path: str):
        self.clean_path = clean_path
        self.quarantine_path = quarantine_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        typed = typed_with_reason(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        for path, rows in ((self.clean_path, typed.where(F.col("reject_reason").isNull())),
                           (self.quarantine_path, typed.where(F.col("reject_reason").isNotNull()))):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))


def read_validated(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Clean and quarantined rows together, without the batch column."""
    schema = ", ".join(f"{c} {'string' if c == 'reject_reason' else ('timestamp_ntz' if c in ('rental_date', 'return_date', 'last_update') else 'bigint')}"
                       for c in TYPED_COLUMNS)
    frames = []
    for path in (clean_path, quarantine_path):
        if has_partitions(spark, path):
            frames.append(spark.read.parquet(path).select(*TYPED_COLUMNS))
        else:
            frames.append(spark.createDataFrame([], schema))
    return frames[0].unionByName(frames[1])
