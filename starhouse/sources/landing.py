"""CSV landing copies of source tables.

The dialect quotes every field, escapes quotes by doubling them, keeps leading and trailing
spaces, and writes NULL as the marker ``\\N`` and the empty string as ``""``. Text that begins
with a backslash gets another one, which ``read_csv_text`` takes away, so a copy read
back as text gives every value unchanged (NULL stays apart from ``''`` and from the text
``\\N``; quotes, backslashes, newlines and Unicode survive). Each table is its own dataset of many part
files, so a large table is written and read in parallel. The files are compressed with gzip, since quoted
text takes several times the space of the table; Spark reads a file with newlines in its fields in one
task anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

WRITE_OPTIONS = {
    "header": "true", "quoteAll": "true", "escape": '"', "nullValue": NULL_MARKER, "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "compression": "gzip",
}
READ_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "nullValue": NULL_MARKER, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Lists, maps and structs as JSON text, since CSV holds only flat values, and text that begins
    with a backslash with one more, so that none looks like the NULL marker."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            text = F.col(field.name)
            cols.append(F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write (replacing any previous copy at ``path``) a header CSV dataset."""
    csv_ready(df).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a landed copy with every column as text (no type inference)."""
    reader = spark.read.options(**READ_OPTIONS)
    if columns:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    landed = reader.csv(path)
    return landed.select(*[F.when(landed[c].startswith("\\"), F.substring(landed[c], 2, 2**31 - 1)).otherwise(landed[c]).alias(c)
                           for c in landed.columns])


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame | None], landing_root: str) -> DataFrame:
    """Copy each table whole to ``<landing_root>/<table>`` and return a manifest
    ``(table_name, row_count, status)``.

    A table with no rows is not written (status ``empty``); a table that cannot be read or
    written gets ``failed`` with a NULL count and the others still run. A copy replaces
    only its own table's previous copy. The loop runs over tables, never over rows.
    """
    manifest = []
    for name, df in tables.items():
        try:
            if df is None:
                raise ValueError(f"table {name} is not available")
            rows = df.count()
            if rows == 0:
                manifest.append((name, 0, "empty"))
                continue
            write_csv(df, f"{landing_root.rstrip('/')}/{name}")
            manifest.append((name, rows, "copied"))
        except Exception:  # a failed table is reported in the manifest; the rest still run
            manifest.append((name, None, "failed"))
    return spark.createDataFrame(manifest, "table_name string, row_count long, status string")
