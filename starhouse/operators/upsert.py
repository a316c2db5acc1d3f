"""Type 1 upserts of a keyed table: insert new natural keys, overwrite known ones.

Parquet tables have no MERGE, so the merged table is computed as a DataFrame (the target
joined to the batch on the natural key, and the batch's new keys) and written as a new
version; the caller switches readers to it once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import assign_surrogate_keys, max_key


def scd1_upsert(target: DataFrame, batch: DataFrame, natural_key: str, key_col: str,
                update_columns: list[str] | None = None, num_partitions: int | None = None,
                first_key: int | None = None) -> DataFrame:
    """Merge ``batch`` into ``target``.

    * A batch row whose natural key is in the target keeps the target's surrogate key and
      overwrites the attributes in ``update_columns`` (all batch attributes by default);
      a NULL in the batch overwrites a value.
    * A new natural key gets the next surrogate keys after the target's largest, or those
      from ``first_key`` on, in increasing natural key order.
    * Target rows absent from the batch are unchanged.

    ``batch`` must hold one row per natural key (reduce it with ``latest_by_key`` first).
    Applying the same batch twice gives the same table as applying it once.
    """
    attrs = [c for c in target.columns if c not in (key_col, natural_key)]
    batch_attrs = [c for c in attrs if c in batch.columns]
    updated = set(batch_attrs if update_columns is None else update_columns)
    src = batch.select(F.col(natural_key), F.lit(True).alias("_in_batch"),
                       *[F.col(c).alias(f"_b_{c}") for c in batch_attrs])
    merged = {c: F.when(F.col("_in_batch"), F.col(f"_b_{c}")).otherwise(F.col(c)) for c in batch_attrs if c in updated}
    existing = target.join(src, natural_key, "left").select(key_col, natural_key, *[merged.get(c, F.col(c)).alias(c) for c in attrs])
    new = batch.join(target.select(natural_key), natural_key, "left_anti").select(
        natural_key, *[F.col(c) if c in batch_attrs else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in attrs])
    start = max_key(target, key_col) if first_key is None else first_key - 1
    new_keyed = assign_surrogate_keys(new, [natural_key], key_col, start_after=start,
                                      num_partitions=num_partitions)
    return existing.unionByName(new_keyed.select(*target.columns))
