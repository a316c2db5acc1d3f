"""Versioned table folders: write a complete new version, then readers switch to it.

A table lives at ``<root>/<table>/v<NNNNNN>/``. A version is complete once Spark's output
committer has written its ``_SUCCESS`` marker, which happens after every data file is in
place; readers take the highest complete version. A failed write therefore never hides the
previous version, and older versions stay readable.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from starhouse.runtime import list_subfolders, path_exists

_VERSION = re.compile(r"^v(\d{6})$")

#: Marks a star version that has passed its checks.
ACCEPTED = "_ACCEPTED"


def _versions(spark: SparkSession, table_root: str) -> list[int]:
    found = []
    for name in list_subfolders(spark, table_root):
        m = _VERSION.match(name)
        if m:
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(table_root: str, version: int) -> str:
    return f"{table_root.rstrip('/')}/v{version:06d}"


def current_version(spark: SparkSession, table_root: str) -> int | None:
    """The highest complete version number, or None."""
    for v in reversed(_versions(spark, table_root)):
        if path_exists(spark, f"{version_path(table_root, v)}/_SUCCESS"):
            return v
    return None


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    v = current_version(spark, table_root)
    if v is None:
        return None
    return spark.read.parquet(version_path(table_root, v))


def write_new_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table and return its folder."""
    spark = df.sparkSession
    versions = _versions(spark, table_root)
    path = version_path(table_root, (versions[-1] + 1) if versions else 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_star_version(tables: dict[str, DataFrame], star_root: str) -> str:
    """Write several tables as one version ``<star_root>/v<N>/<table>``; the version counts
    as complete only when every table in it is complete."""
    spark = next(iter(tables.values())).sparkSession
    versions = _versions(spark, star_root)
    path = version_path(star_root, (versions[-1] + 1) if versions else 1)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    return path


def version_number(path: str) -> int:
    """The number of a version by its folder."""
    return int(path.rstrip("/")[-6:])


def accept_star(spark: SparkSession, path: str) -> None:
    """Mark a star version as checked. The marker is one new file, so readers switch at once."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{ACCEPTED}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def accepted_star_path(spark: SparkSession, star_root: str) -> str | None:
    """The folder of the highest star version that is marked as checked."""
    paths = (version_path(star_root, v) for v in reversed(_versions(spark, star_root)))
    return next((path for path in paths if path_exists(spark, f"{path}/{ACCEPTED}")), None)


def current_star_path(spark: SparkSession, star_root: str, names: list[str]) -> str | None:
    """The folder of the highest star version in which all ``names`` are complete."""
    paths = (version_path(star_root, v) for v in reversed(_versions(spark, star_root)))
    return next((path for path in paths if all(path_exists(spark, f"{path}/{n}/_SUCCESS") for n in names)), None)


def current_star(spark: SparkSession, star_root: str, names: list[str]) -> dict[str, DataFrame] | None:
    """The tables of the highest star version in which all ``names`` are complete."""
    path = current_star_path(spark, star_root, names)
    return path and {n: spark.read.parquet(f"{path}/{n}") for n in names}
