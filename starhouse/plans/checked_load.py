"""Loads that readers see only after the new star has passed its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.plans.direct_load import STAR_TABLES, direct_star
from starhouse.sources.versioned import accept_star, accepted_star_path, version_number, write_star_version

CHECKED_SCHEMA = "load int, check_name string, total long, failed long, passed boolean, current_load int"


def accepted_star(spark: SparkSession, star_root: str) -> dict[str, DataFrame] | None:
    """The tables of the current star: the newest that passed its checks."""
    path = accepted_star_path(spark, star_root)
    return path and {name: spark.read.parquet(f"{path}/{name}") for name in STAR_TABLES}


def _missing(expected: DataFrame, fact: DataFrame) -> tuple[int, int]:
    """Number of ``rental_id`` in ``expected``, and of those that ``fact`` lacks."""
    found = fact.select("rental_id", F.lit(True).alias("_found"))
    total, present = expected.select("rental_id").join(found, "rental_id", "left").agg(F.count("rental_id"), F.count("_found")).first()
    return total, total - present


def load_checked(spark: SparkSession, t: dict[str, DataFrame], star_root: str, max_lost: float = 0.01, max_unresolved: float = 0.2) -> DataFrame:
    """Build a new star apart from the current one and make it current if it passes two checks.

    ``lost_rentals``: at most the share ``max_lost`` of the current fact's rentals may be absent from the
    new one. ``unresolved_rentals``: at most the share ``max_unresolved`` of the source's rentals may be absent
    from it. Otherwise the star that was current stays so, as when a load breaks off. Returns a row for each
    check with ``load`` (the number of this version), ``total``, ``failed``, ``passed`` and ``current_load``.
    """
    before = accepted_star(spark, star_root)
    path = write_star_version(direct_star(t), star_root)
    fact = spark.read.parquet(f"{path}/fact_rentals")
    lost = _missing(before["fact_rentals"], fact) if before else (0, 0)
    unresolved = _missing(t["rentals"].select("rental_id").distinct(), fact)
    checks = [("lost_rentals", *lost, lost[1] <= max_lost * lost[0]), ("unresolved_rentals", *unresolved, unresolved[1] <= max_unresolved * unresolved[0])]
    if all(passed for *_, passed in checks):
        accept_star(spark, path)
    current = accepted_star_path(spark, star_root)
    return spark.createDataFrame([(version_number(path), *check, current and version_number(current)) for check in checks], CHECKED_SCHEMA)
