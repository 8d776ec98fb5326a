"""Merging lookup rows that share a name, and moving the references to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.model import FOREIGN_KEYS, TABLES
from railspark.operators.keys import broadcast_if_small

LOOKUPS = ("train_types", "positions", "crews")
REFERENCES = tuple(fk for fk in FOREIGN_KEYS if fk.parent in LOOKUPS)
TABLES_INVOLVED = (*LOOKUPS, *dict.fromkeys(fk.child for fk in REFERENCES))


def repeated_names(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, removed_id, kept_id)``: rows whose exact name a row with a lower id has too."""
    parts = []
    for table in LOOKUPS:
        key, name = TABLES[table].key[0], TABLES[table].unique[0]
        rows = tables[table].select(F.col(key).alias("removed_id"), F.col(name).alias("name")).where("name IS NOT NULL")
        lowest = rows.groupBy("name").agg(F.min("removed_id").alias("kept_id"), F.max("removed_id").alias("highest"))
        lowest = broadcast_if_small(lowest.where("kept_id < highest").select("name", "kept_id"))
        removed = rows.join(lowest, "name").where("removed_id > kept_id")
        parts.append(removed.select(F.lit(table).alias("table_name"), "removed_id", "kept_id").distinct())
    return reduce(DataFrame.unionByName, parts)


def moved_references(tables: dict[str, DataFrame], merges: DataFrame) -> DataFrame:
    """``merges`` with ``references_moved``, the values that name each removed row.

    References are counted per value first, so that a common one is a single row in the join.
    """
    counts = [
        tables[fk.child].groupBy(F.col(fk.column).alias("removed_id")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(fk.parent).alias("table_name"), "removed_id", "n")
        for fk in REFERENCES
    ]
    counts = reduce(DataFrame.unionByName, counts).groupBy("table_name", "removed_id").agg(F.sum("n").alias("n"))
    moved = merges.join(counts, ["table_name", "removed_id"], "left")
    return moved.select("table_name", "removed_id", "kept_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("references_moved"))


def merge_names(tables: dict[str, DataFrame], merges: DataFrame) -> dict[str, DataFrame]:
    """The lookup tables without removed rows, and all tables that refer to them with references moved."""
    out = dict(tables)
    for parent in LOOKUPS:
        merged = merges.where(F.col("table_name") == parent).select("removed_id", "kept_id")
        merged = broadcast_if_small(merged)
        out[parent] = tables[parent].join(merged, F.col(TABLES[parent].key[0]) == F.col("removed_id"), "left_anti")
        for fk in REFERENCES:
            if fk.parent == parent:
                child, column = out[fk.child], F.col(fk.column)
                # Missing references join on a hash of the row's key instead of all meeting in one task.
                value = F.coalesce(column, F.xxhash64(*TABLES[fk.child].key))
                kept = F.when(column.isNotNull(), F.coalesce("kept_id", column))
                out[fk.child] = child.join(merged, value == F.col("removed_id"), "left").withColumn(fk.column, kept).select(child.columns)
    return out


# What the merge reports, over views named after the tables.
MERGED_NAMES_SQL = """
WITH n AS (
  SELECT 'train_types' AS t, train_type_id AS id, type_name AS name FROM train_types
  UNION ALL SELECT 'positions', position_id, position_name FROM positions
  UNION ALL SELECT 'crews', crew_id, crew_name FROM crews
), k AS (SELECT t, name, MIN(id) AS kept_id FROM n WHERE name IS NOT NULL GROUP BY t, name),
r AS (
  SELECT 'train_types' AS t, train_type_id AS id FROM trains
  UNION ALL SELECT 'positions', position_id FROM staff
  UNION ALL SELECT 'crews', crew_id FROM staff
  UNION ALL SELECT 'crews', crew_id FROM routes
)
SELECT g.t AS table_name, g.id AS removed_id, g.kept_id, CAST(COUNT(r.id) AS BIGINT) AS references_moved
FROM (SELECT DISTINCT n.t, n.id, k.kept_id FROM n JOIN k ON n.t = k.t AND n.name = k.name WHERE n.id > k.kept_id) g
LEFT JOIN r ON r.t = g.t AND r.id = g.id
GROUP BY g.t, g.id, g.kept_id
"""
