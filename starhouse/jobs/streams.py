"""Streaming jobs over the rentals table and the landed feed. Each runs its stream until it
has caught up with the source and returns the resulting table; running it again with the
same output folder resumes from the saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.jobs.sql_common import CURRENT_ROWS_CTES
from starhouse.runtime import new_run_folder
from starhouse.sources.tables import read_table, table_path
from starhouse.streaming.landed import ValidationSink, read_landed_stream, read_validated
from starhouse.streaming.rentals import (
    CurrentRentalsSink, read_current_rentals, read_latest_counts, read_rentals_stream, run_until_caught_up,
)


def stream_rentals_to_fact(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Upsert the rentals stream into a current-rentals table with film ids."""
    base = out_root or new_run_folder(spark, "stream-fact")
    sink = CurrentRentalsSink(f"{base}/current_rentals", inventory=read_table(spark, root, "inventory"))
    run_until_caught_up(read_rentals_stream(spark, table_path(root, "rentals")), sink, f"{base}/_progress")
    return read_current_rentals(spark, f"{base}/current_rentals").select(
        "rental_id", "customer_id", "inventory_id", "film_id", "rental_date", "return_date", "last_update")


STREAM_RENTALS_TO_FACT_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT r.rental_id, r.customer_id, r.inventory_id, i.film_id, r.rental_date, r.return_date, r.last_update
FROM cur_rentals r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id"""


def stream_daily_rental_counts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per-day counts of current rentals and of those still open, kept by the stream."""
    base = out_root or new_run_folder(spark, "stream-counts")
    sink = CurrentRentalsSink(f"{base}/current_rentals", counts_path=f"{base}/daily_counts")
    run_until_caught_up(read_rentals_stream(spark, table_path(root, "rentals")), sink, f"{base}/_progress")
    return read_latest_counts(spark, f"{base}/daily_counts").select("rental_day", "rentals", "open_rentals")


STREAM_DAILY_RENTAL_COUNTS_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT CAST(rental_date AS DATE) AS rental_day, count(*) AS rentals,
       count(*) FILTER (WHERE return_date IS NULL) AS open_rentals
FROM cur_rentals WHERE rental_date IS NOT NULL GROUP BY 1"""


def stream_validate_landed_rentals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Type the landed feed as a stream into a clean table and a quarantine table."""
    base = out_root or new_run_folder(spark, "stream-landed")
    sink = ValidationSink(f"{base}/clean", f"{base}/quarantine")
    run_until_caught_up(read_landed_stream(spark, table_path(root, "landed_rentals")), sink, f"{base}/_progress")
    return read_validated(spark, f"{base}/clean", f"{base}/quarantine")


_TS_OK = ("(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
          "AND substr({c}, 1, 4) <> '0000' AND (length({c}) = 10 OR (CAST(substr({c}, 12, 2) AS INTEGER) < 24 "
          "AND CAST(substr({c}, 15, 2) AS INTEGER) < 60 AND CAST(substr({c}, 18, 2) AS INTEGER) < 60)))")


def _ts(c: str) -> str:
    return f"CASE WHEN {_TS_OK.format(c=c)} THEN TRY_CAST({c} AS TIMESTAMP) END"


def _id(c: str) -> str:
    return f"coalesce(CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END, 0)"


STREAM_VALIDATE_LANDED_RENTALS_SQL = f"""
WITH t AS (SELECT {_id('rental_id')} AS rental_id, {_id('inventory_id')} AS inventory_id,
                  {_id('customer_id')} AS customer_id, {_id('staff_id')} AS staff_id,
                  {_ts('rental_date')} AS rental_date, {_ts('return_date')} AS return_date,
                  {_ts('last_update')} AS last_update, return_date AS return_text FROM landed_rentals)
SELECT rental_id, inventory_id, customer_id, staff_id, rental_date, return_date, last_update,
       CASE WHEN rental_id = 0 THEN 'bad rental_id' WHEN inventory_id = 0 THEN 'bad inventory_id'
            WHEN customer_id = 0 THEN 'bad customer_id' WHEN rental_date IS NULL THEN 'bad rental_date'
            WHEN return_text IS NOT NULL AND return_date IS NULL THEN 'bad return_date' END AS reject_reason
FROM t"""

