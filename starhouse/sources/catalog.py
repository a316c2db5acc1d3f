"""Catalog operations: databases, external day-partitioned tables, schema discovery and
synchronisation, and running SQL into a location.

Schema discovery reads Parquet footers on the executors: the dataset files are listed with
the ``binaryFile`` source (paths only, no contents) and each task reads the footers of its
files with pyarrow, so a root with many thousands of files is not scanned from the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.runtime import list_subfolders

PARTITION_COLUMN = "date_partition"
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, name: str, description: str, location: str) -> None:
    """Create the database if absent, with a description and a location."""
    comment = description.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} COMMENT '{comment}' LOCATION '{location}'")


def declare_partitioned_table(spark: SparkSession, database: str, table: str, columns: list[tuple[str, str]],
                              location: str, partition_col: str = PARTITION_COLUMN) -> None:
    """Declare an external Parquet table over ``location`` partitioned by ``partition_col``;
    nothing happens when the table exists. Declared columns absent from files read as NULL."""
    data_cols = [f"{quote(c)} {t}" for c, t in columns if c != partition_col]
    ddl = (f"CREATE TABLE IF NOT EXISTS {quote(database)}.{quote(table)} "
           f"({', '.join(data_cols)}, {quote(partition_col)} date) USING parquet "
           f"PARTITIONED BY ({quote(partition_col)}) LOCATION '{location}'")
    spark.sql(ddl)


def declare_table_at(spark: SparkSession, database: str, table: str, columns: str, location: str) -> DataFrame:
    """Declare an external Parquet table over ``location``, or move the declared one there if it lies
    elsewhere; return it. The data isn't touched. ``columns`` is a list as in DDL."""
    name = f"{quote(database)}.{quote(table)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    held = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    if re.sub(_SCHEME, "/", held) != re.sub(_SCHEME, "/", location):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    return spark.table(name)


def register_partitions(spark: SparkSession, database: str, table: str) -> None:
    """Register every day folder present under the table's location."""
    spark.sql(f"ALTER TABLE {quote(database)}.{quote(table)} RECOVER PARTITIONS")


def add_columns(spark: SparkSession, database: str, table: str, columns: list[tuple[str, str]]) -> None:
    if columns:
        cols = ", ".join(f"{quote(c)} {t}" for c, t in columns)
        spark.sql(f"ALTER TABLE {quote(database)}.{quote(table)} ADD COLUMNS ({cols})")


def table_summary(spark: SparkSession, database: str, table: str,
                  partition_col: str = PARTITION_COLUMN) -> DataFrame:
    """``(table_name, row_count, day_count)`` as a catalog query sees the table."""
    t = spark.table(f"{quote(database)}.{quote(table)}")
    return t.agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct(partition_col).alias("day_count")).select(
        F.lit(table).alias("table_name"), "row_count", "day_count")


def _arrow_to_spark(arrow_type) -> str:
    import pyarrow as pa
    t = arrow_type
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_date32(t) or pa.types.is_date64(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_list(t) or pa.types.is_large_list(t):
        return f"array<{_arrow_to_spark(t.value_type)}>"
    if pa.types.is_map(t):
        return f"map<{_arrow_to_spark(t.key_type)},{_arrow_to_spark(t.item_type)}>"
    if pa.types.is_struct(t):
        fields = ",".join(f"{f.name}:{_arrow_to_spark(f.type)}" for f in t)
        return f"struct<{fields}>"
    return str(t)


def _footer_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq
    for batch in batches:
        out = []
        for path in batch["path"]:
            uri = path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file:///") else path
            fs, inner = pafs.FileSystem.from_uri(uri)
            with fs.open_input_file(inner) as handle:
                schema = pq.read_schema(handle)
            for pos, field in enumerate(schema):
                out.append((path, pos, field.name, _arrow_to_spark(field.type)))
        yield pd.DataFrame(out, columns=["path", "position", "column_name", "data_type"])


def discover_columns(spark: SparkSession, root: str, skip: list[str] | None = None,
                     partition_col: str = PARTITION_COLUMN) -> DataFrame:
    """Columns of every dataset folder under ``root`` (a folder per table), read from the
    footers of all its Parquet files: ``(table_name, column_name, data_type, position,
    type_count)``. ``type_count`` above 1 means files disagree on the type; ``data_type``
    is then the type of the most files. The day partition column is added as ``date``."""
    names = [n for n in list_subfolders(spark, root) if n not in set(skip or []) and not n.startswith(("_", "."))]
    if not names:
        return spark.createDataFrame([], "table_name string, column_name string, data_type string, "
                                         "position int, type_count long")
    paths = [f"{root.rstrip('/')}/{n}" for n in names]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(paths).select("path"))
    per_file = files.mapInPandas(_footer_columns, "path string, position int, column_name string, data_type string")
    root_norm = re.sub(_SCHEME, "/", root.rstrip("/"))
    relative = F.substring(F.regexp_replace(F.col("path"), _SCHEME, "/"), len(root_norm) + 2, 1 << 20)
    table = F.substring_index(relative, "/", 1)
    tagged = per_file.withColumn("table_name", table)
    by_type = tagged.groupBy("table_name", "column_name", "data_type").agg(
        F.count(F.lit(1)).alias("_files"), F.min("position").alias("_pos"))
    summary = by_type.groupBy("table_name", "column_name").agg(
        F.max(F.struct("_files", "data_type")).alias("_top"),
        F.count(F.lit(1)).alias("type_count"), F.min("_pos").alias("position"))
    cols = summary.select("table_name", "column_name", F.col("_top.data_type").alias("data_type"),
                          "position", "type_count")
    parts = spark.createDataFrame([(n, partition_col, "date", 1_000_000, 1) for n in names],
                                  "table_name string, column_name string, data_type string, position int, "
                                  "type_count long")
    return cols.unionByName(parts)


def registered_columns(spark: SparkSession, database: str) -> DataFrame:
    """Columns of the tables registered in ``database``: ``(table_name, column_name,
    data_type)`` (catalog metadata, one small row per column)."""
    rows = []
    if spark.catalog.databaseExists(database):
        for table in spark.catalog.listTables(database):
            for col in spark.catalog.listColumns(f"{database}.{table.name}"):
                rows.append((table.name, col.name, col.dataType))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def sync_catalog(spark: SparkSession, root: str, database: str, skip: list[str] | None = None,
                 description: str = "published warehouse datasets") -> DataFrame:
    """Register undiscovered tables, add new columns to registered ones, keep vanished
    tables and columns, and report every column with its change: ``added``,
    ``unchanged``, ``conflict`` (files disagree, or the type differs from the registered
    one, which stays) or ``vanished``."""
    create_database(spark, database, description, f"{root.rstrip('/')}/_catalog_{database}")
    found = discover_columns(spark, root, skip)
    known = registered_columns(spark, database)
    merged = found.alias("f").join(known.alias("k"), ["table_name", "column_name"], "full_outer")
    change = (F.when(F.col("f.data_type").isNull(), "vanished")
              .when(F.col("k.data_type").isNull() & (F.col("type_count") > 1), "conflict")
              .when(F.col("k.data_type").isNull(), "added")
              .when((F.col("type_count") > 1) | (F.col("k.data_type") != F.col("f.data_type")), "conflict")
              .otherwise("unchanged"))
    report = merged.select(
        "table_name", "column_name",
        F.coalesce(F.col("k.data_type"), F.col("f.data_type")).alias("data_type"),
        (F.col("column_name") == PARTITION_COLUMN).alias("is_partition"),
        change.alias("change"), F.col("position")).cache()
    additions = report.where(F.col("change") == "added").orderBy("table_name", "position").collect()
    registered = {t.name for t in spark.catalog.listTables(database)}
    by_table: dict[str, list[tuple[str, str]]] = {}
    for row in additions:
        by_table.setdefault(row["table_name"], []).append((row["column_name"], row["data_type"]))
    for table, columns in by_table.items():
        if table in registered:
            add_columns(spark, database, table, [c for c in columns if c[0] != PARTITION_COLUMN])
        else:
            declare_partitioned_table(spark, database, table, columns, f"{root.rstrip('/')}/{table}")
    # Days are added without a change of columns as well.
    for row in report.where("is_partition AND change != 'vanished'").select("table_name").distinct().collect():
        register_partitions(spark, database, row["table_name"])
    out = report.select("table_name", "column_name", "data_type", "is_partition", "change")
    return spark.createDataFrame(out.collect(), out.schema)


def sql_to_location(spark: SparkSession, database: str, sql: str, location: str) -> DataFrame:
    """Run ``sql`` with ``database`` as the current database, store the result at
    ``location`` (replacing what was there) as Parquet and return it as read back. A
    statement without a result (DDL) gives no rows."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        result = spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    if not result.columns:
        return result
    result.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)
