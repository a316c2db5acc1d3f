"""The star as catalog tables: SQL on them sees the current version only."""

import os
import uuid

from pyspark.sql import functions as F

from starhouse.jobs import staged
from starhouse.jobs.staged import STAGED_INPUTS, declare_star, land_and_load, load_staged
from starhouse.jobs.star import STAR_SOURCES
from starhouse.plans import reports
from starhouse.plans.rental_model import current_rentals
from starhouse.sources.tables import as_text, read_tables
from tests.helpers import as_bag

REPORTS = {
    "rentals_per_customer": "SELECT customer_key, count(*) FROM fact_rentals GROUP BY customer_key",
    "rentals_per_weekday": "SELECT day_of_week, count(*) FROM fact_rentals JOIN dim_date USING (date_key) GROUP BY day_of_week",
    "rentals_per_category": "SELECT category, count(*) FROM fact_rentals JOIN dim_film USING (film_key) GROUP BY category",
}


def rows(df):
    return as_bag(map(tuple, df.collect()))


def test_reports_run_on_the_tables_and_follow_a_reload(spark, data_dir, scratch):
    tables, database = read_tables(spark, os.path.join(data_dir, "sf0.001"), STAGED_INPUTS), f"star_{uuid.uuid4().hex[:8]}"
    home = spark.catalog.currentDatabase()
    for part in ("rental_id IS NOT NULL", "rental_date < '2022-09'"):
        stored = load_staged(spark, {**tables, "landed_rentals": tables["landed_rentals"].where(part)}, scratch)
        first = rows(declare_star(spark, f"{scratch}/star", database))
        assert first == rows(declare_star(spark, f"{scratch}/star", database))
        spark.catalog.setCurrentDatabase(database)
        try:
            found = {name: rows(spark.sql(sql)) for name, sql in REPORTS.items()}
        finally:
            spark.catalog.setCurrentDatabase(home)
        fact = stored["fact_rentals"]
        assert fact.count() > 0 and found == {
            "rentals_per_customer": rows(reports.rentals_per_customer(fact)), "rentals_per_weekday": rows(reports.rentals_per_weekday(fact, stored["dim_date"])),
            "rentals_per_category": rows(reports.rentals_per_category(fact, stored["dim_film"]))}


def test_landed_copies_lose_nothing_and_missing_numbers_are_null(spark, data_dir, scratch):
    tables = read_tables(spark, os.path.join(data_dir, "sf0.001"), STAR_SOURCES)
    # Made up for the test: text that CSV could change, and a number column with a missing value as NaN.
    title = F.when(F.col("film_id") % 2 == 0, F.lit(' "a",\\\\\n\\N ')).otherwise(F.col("title"))
    year = F.when(F.col("film_id") % 2 == 0, F.lit(float("nan"))).otherwise(F.col("release_year").cast("double"))
    films = tables["films"].withColumns({"title": title, "release_year": year})
    assert as_text(films).where("film_id % 2 = 0 AND release_year IS NOT NULL").count() == 0
    for _ in range(2):
        stored = land_and_load(spark, {**tables, "films": films}, f"{scratch}/landing", scratch)
        assert rows(stored["dim_film"].select("film_id", "title")) == rows(films.select("film_id", "title"))
    assert stored["fact_rentals"].where(F.col("film_title") == ' "a",\\\\\n\\N ').count() > 0
    empty = land_and_load(spark, {**tables, "rentals": tables["rentals"].limit(0)}, f"{scratch}/landing", scratch)
    assert empty["fact_rentals"].count() == 0 and empty["dim_film"].count() == films.count()


def test_landed_rentals_take_little_space_and_are_compared_once(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(staged, "store_staged", lambda spark, cleaned, out_root: cleaned)
    rentals = read_tables(spark, os.path.join(data_dir, "sf0.001"), ["rentals"])
    current = land_and_load(spark, rentals, f"{scratch}/landing", scratch)["landed_rentals"]
    assert rows(current) == rows(current_rentals(rentals["rentals"]))
    assert "Aggregate" not in current._jdf.queryExecution().optimizedPlan().toString()
    text = sum(len(",".join(f'"{v}"' for v in r)) for r in as_text(rentals["rentals"]).collect())
    assert 0 < sum(f.stat().st_size for f in os.scandir(f"{scratch}/landing/rentals")) < text / 3
