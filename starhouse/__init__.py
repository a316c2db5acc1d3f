"""Star-schema warehouse jobs for a film-rental business, built on Spark DataFrames.

Subpackages: ``sources`` (table, CSV, Parquet, JDBC and catalog I/O), ``functions``
(column expressions), ``operators`` (generic table operators), ``plans`` (the rental
model, loads and reports), ``streaming`` (incremental jobs) and ``jobs`` (runnable jobs).
"""
