"""Keyed changes that work on any table: patches by key and deletes by key.

A patch row names a key and carries a value, or NULL, for each column; NULL
means "keep". Several patches to one key fold by a sequence column: for each
column the last non-NULL value wins. Folding is a grouped aggregate with
partial aggregation (``max_by`` per column), so a key patched very often costs
one row per task before the shuffle, and the table is then joined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_patches(patches: DataFrame, key: list[str], columns: list[str], seq: str) -> DataFrame:
    """One row per key: the last non-NULL value of each column by ``seq``."""
    last = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(seq))).alias(c) for c in columns]
    return patches.groupBy(*key).agg(*last)


def patch_by_key(table: DataFrame, patches: DataFrame, key: list[str], seq: str) -> DataFrame:
    """The table with folded patches applied; keys never change, unknown keys do nothing.

    Every row holding a patched key is patched alike, copies included.
    """
    columns = [c for c in table.columns if c not in key and c in patches.columns]
    folded = fold_patches(patches, key, columns, seq).select(*key, *[F.col(c).alias(f"_p_{c}") for c in columns])
    return table.join(folded, key, "left").select(
        *[
            F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
            for c in table.columns
        ]
    )


def delete_by_key(table: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """The table without rows whose key is listed; unknown keys do nothing."""
    return table.join(keys.select(*key).distinct(), key, "left_anti")
