"""Incremental rental jobs on Structured Streaming.

The current-rentals table is a log of micro-batches. Each batch writes the latest versions it
brought to a folder of its own, ``batch=<n>``, and touches nothing that an earlier batch wrote;
readers take the latest version per rental over all folders. A folder counts once its write is
complete, so a batch that broke off is invisible until the stream repeats it, and no rental of an
earlier batch can be lost. From time to time a batch also writes ``base=<n>``, the table as it is
after that batch. Readers start at the newest base; folders before it may be removed.

Within a folder, rows lie in subfolders by ranges of their id. Per-day counts are one small table
per batch: those after the batch before, corrected by what the batch changed; for that, only the
ranges that the batch brought ids of are read from the earlier folders. A repeated batch starts from the same earlier folders and gets the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.operators.versions import latest_by_key
from starhouse.runtime import list_subfolders, path_exists

RENTAL_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()), T.StructField("rental_date", T.TimestampNTZType()),
    T.StructField("inventory_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("return_date", T.TimestampNTZType()), T.StructField("staff_id", T.LongType()),
    T.StructField("last_update", T.TimestampNTZType()),
])
CURRENT_SCHEMA = T.StructType([*RENTAL_SCHEMA.fields, T.StructField("film_id", T.LongType())])
COUNTS_SCHEMA = "rental_day date, rentals long, open_rentals long"

#: Ids in a subfolder. Ids grow with time, so a batch has most of its rows in the newest few.
ID_RANGE = 1_000_000
STORED_SCHEMA = T.StructType([*CURRENT_SCHEMA.fields, T.StructField("id_range", T.LongType())])

#: A new base is written after this many batches.
BATCHES_PER_BASE = 50


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A file stream source needs a folder or a glob; a single file, on any file system that the
    session reads, is read as a glob that matches only itself."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(file):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_rentals_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The rental files at ``path`` as a stream; all new files make one batch unless limited."""
    reader = spark.readStream.schema(RENTAL_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def _numbers(spark: SparkSession, path: str, kind: str, before: int | None) -> list[int]:
    """Numbers of the folders ``<kind>=<n>``, the highest first, if given only those below ``before``."""
    found = [int(name.split("=", 1)[1]) for name in list_subfolders(spark, path) if name.startswith(f"{kind}=")]
    return sorted((n for n in found if before is None or n < before), reverse=True)


def _newest(spark: SparkSession, path: str, kind: str, before: int | None = None) -> int | None:
    """The highest number of a complete folder."""
    return next((n for n in _numbers(spark, path, kind, before) if path_exists(spark, f"{path}/{kind}={n}/_SUCCESS")), None)


def _store(rows: DataFrame, path: str) -> None:
    """Write rows by ranges of their id. The newest ranges hold most rows and are split over several tasks."""
    ranged = rows.select(*CURRENT_SCHEMA.names, F.expr(f"rental_id div {ID_RANGE}").alias("id_range"))
    ranged.hint("rebalance", "id_range").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("id_range").parquet(path)


def _stored(spark: SparkSession, table_path: str, paths: list[str]) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).option("basePath", table_path).parquet(*paths).select(*STORED_SCHEMA.names)


def _versions(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame:
    """The newest base and the batches after it, if given only those below ``before``, with
    ``id_range``. A rental may have a row in each."""
    base = _newest(spark, table_path, "base", before)
    later = [n for n in _numbers(spark, table_path, "batch", before) if base is None or n > base]
    batches = [f"{table_path}/batch={n}" for n in later if path_exists(spark, f"{table_path}/batch={n}/_SUCCESS")]
    rows = spark.createDataFrame([], STORED_SCHEMA)
    for paths in (batches, [f"{table_path}/base={base}"] if base is not None else []):
        if paths:
            rows = rows.unionByName(_stored(spark, table_path, paths))
    return rows


def _day_changes(rentals: DataFrame, sign: int) -> DataFrame:
    """What current rentals add to the counts of their days (``sign`` 1), or take from them (-1)."""
    return rentals.where("rental_date IS NOT NULL").select(
        F.to_date("rental_date").alias("rental_day"), F.lit(sign).cast("long").alias("rentals"),
        (sign * F.col("return_date").isNull().cast("long")).alias("open_rentals"))


class CurrentRentalsSink:
    """``foreachBatch`` writer of the current-rentals table (and optionally day counts)."""

    def __init__(self, table_path: str, inventory: DataFrame | None = None, counts_path: str | None = None,
                 batches_per_base: int = BATCHES_PER_BASE):
        self.table_path = table_path
        self.inventory = inventory
        self.counts_path = counts_path
        self.batches_per_base = batches_per_base

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = latest_by_key(batch.select(*RENTAL_SCHEMA.names), "rental_id")
        if self.inventory is None:
            rows = rows.withColumn("film_id", F.lit(None).cast("long"))
        else:
            rows = rows.join(self.inventory.select("inventory_id", "film_id"), "inventory_id", "left")
        path = f"{self.table_path}/batch={batch_id}"
        _store(rows, path)
        new, earlier = _stored(spark, self.table_path, [path]), _versions(spark, self.table_path, batch_id)
        if self.counts_path is not None:
            self._write_counts(new, earlier, batch_id)
        if (batch_id + 1) % self.batches_per_base == 0:
            _store(latest_by_key(earlier.unionByName(new), "rental_id"), f"{self.table_path}/base={batch_id}")

    def _write_counts(self, new: DataFrame, earlier: DataFrame, batch_id: int) -> None:
        spark, columns = new.sparkSession, ["rental_id", "rental_date", "return_date", "last_update"]
        touched = [r.id_range for r in new.select("id_range").distinct().collect()]
        new, earlier = new.select(*columns), earlier.where(F.col("id_range").isin(touched) | F.col("id_range").isNull()).select(*columns)
        old = latest_by_key(earlier.join(new.select("rental_id"), "rental_id", "left_semi"), "rental_id")
        after = latest_by_key(old.unionByName(new), "rental_id")
        changed = read_latest_counts(spark, self.counts_path, batch_id).unionByName(_day_changes(old, -1)).unionByName(_day_changes(after, 1))
        counts = changed.groupBy("rental_day").agg(F.sum("rentals").alias("rentals"), F.sum("open_rentals").alias("open_rentals"))
        counts.where("rentals != 0").coalesce(1).write.mode("overwrite").parquet(f"{self.counts_path}/batch={batch_id}")


def read_current_rentals(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of each rental seen by the stream, with the film of its copy."""
    return latest_by_key(_versions(spark, table_path).select(*CURRENT_SCHEMA.names), "rental_id")


def read_latest_counts(spark: SparkSession, counts_path: str, before: int | None = None) -> DataFrame:
    """The per-day counts of the newest complete batch, if given of those below ``before``."""
    newest = _newest(spark, counts_path, "batch", before)
    if newest is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.parquet(f"{counts_path}/batch={newest}")


def run_until_caught_up(stream: DataFrame, writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from the
    streaming checkpoint."""
    query = (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
