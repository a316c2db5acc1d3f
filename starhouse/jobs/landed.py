"""Jobs on the rental feed landed as text: the strict id and time rules and a quality
summary."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.functions.cleansing import digits_to_long, is_valid_id_text, parse_date_text
from starhouse.sources.tables import read_tables

ID_COLUMNS = ("rental_id", "inventory_id", "customer_id", "staff_id")
TIME_COLUMNS = ("rental_date", "return_date", "last_update")


def _cells(landed: DataFrame, columns) -> DataFrame:
    """Distinct cell texts of several columns, in one scan (NULL kept as one value)."""
    return landed.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("text")).distinct()


def coerce_landed_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct id cell text with the integer the strict digit rule gives it."""
    landed = read_tables(spark, root, ("landed_rentals",))["landed_rentals"]
    return _cells(landed, ID_COLUMNS).select("text", digits_to_long("text").alias("value"))


_ID_SQL = "coalesce(CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END, 0)"
_TIME_OK_SQL = ("(regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
                "AND substr(t, 1, 4) <> '0000' AND (length(t) = 10 OR (CAST(substr(t, 12, 2) AS INTEGER) < 24 "
                "AND CAST(substr(t, 15, 2) AS INTEGER) < 60 AND CAST(substr(t, 18, 2) AS INTEGER) < 60)))")
_TIME_SQL = f"CASE WHEN {_TIME_OK_SQL} THEN TRY_CAST(substr(t, 1, 10) AS DATE) END"

COERCE_LANDED_IDS_SQL = f"""
WITH c AS (SELECT DISTINCT unnest([rental_id, inventory_id, customer_id, staff_id]) AS t FROM landed_rentals)
SELECT t AS text, {_ID_SQL} AS value FROM c"""


def coerce_landed_times(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct time cell text with the calendar date it names, or NULL."""
    landed = read_tables(spark, root, ("landed_rentals",))["landed_rentals"]
    return _cells(landed, TIME_COLUMNS).select("text", parse_date_text("text").alias("value"))


COERCE_LANDED_TIMES_SQL = f"""
WITH c AS (SELECT DISTINCT unnest([rental_date, return_date, last_update]) AS t FROM landed_rentals)
SELECT t AS text, {_TIME_SQL} AS value FROM c"""


def landed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed column: total, NULL, invalid and valid cells, in one pass over the feed."""
    landed = read_tables(spark, root, ("landed_rentals",))["landed_rentals"]
    checks = [(c, is_valid_id_text(c)) for c in ID_COLUMNS] + \
             [(c, parse_date_text(c).isNotNull()) for c in TIME_COLUMNS]
    aggs = []
    for name, valid in checks:
        aggs += [F.sum(F.col(name).isNull().cast("long")).alias(f"{name}__null"),
                 F.sum(valid.cast("long")).alias(f"{name}__valid")]
    wide = landed.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    counts = []
    for name, _ in checks:
        null, valid = (F.coalesce(F.col(f"{name}__{kind}"), F.lit(0)) for kind in ("null", "valid"))
        counts.append(F.struct(F.lit(name).alias("column_name"), F.col("_total").alias("total_cells"), null.alias("null_cells"),
                               (F.col("_total") - null - valid).alias("invalid_cells"), valid.alias("valid_cells")))
    return wide.select(F.inline(F.array(*counts)))


def _summary_sql(col: str, valid: str) -> str:
    return (f"SELECT '{col}' AS column_name, count(*) AS total_cells, count(*) - count({col}) AS null_cells, "
            f"count({col}) - count(CASE WHEN {valid} THEN 1 END) AS invalid_cells, "
            f"count(CASE WHEN {valid} THEN 1 END) AS valid_cells FROM (SELECT {col}, {col} AS t FROM landed_rentals)")


LANDED_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(
    [_summary_sql(c, f"({_ID_SQL}) <> 0 OR regexp_full_match(t, '0+')") for c in ID_COLUMNS]
    + [_summary_sql(c, f"({_TIME_SQL}) IS NOT NULL") for c in TIME_COLUMNS])
