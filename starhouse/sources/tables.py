"""Reading the source tables of the rental business.

A source root holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of files). Reads are lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The eleven source tables of the rental model: four fixed lookup tables, the growing
#: operational tables, and the second rental feed landed as text.
SOURCE_TABLES = (
    "countries", "cities", "languages", "categories", "addresses", "customers",
    "films", "film_categories", "inventory", "rentals", "landed_rentals",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table as a DataFrame."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """A mapping of table name to DataFrame, for the pipelines that take many tables."""
    return {name: read_table(spark, root, name) for name in names}


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string, as a landed CSV copy would be read without inference.

    Timestamps become ``yyyy-MM-dd HH:mm:ss`` text, lists become JSON text, and a number column's
    NaN, which stands for a missing number, becomes NULL.
    """
    cols = []
    for field in df.schema.fields:
        type_name = field.dataType.typeName()
        if type_name in ("array", "map", "struct"):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        elif type_name.startswith("timestamp"):
            cols.append(F.date_format(F.col(field.name), "yyyy-MM-dd HH:mm:ss").alias(field.name))
        elif type_name in ("float", "double"):
            cols.append(F.when(~F.isnan(field.name), F.col(field.name)).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(*cols)
