"""Loading rows into empty tables under all schema rules, parents before children."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.model import TABLES
from railspark.plans.integrity import parent_keys, with_broken_rules
from railspark.plans.stations_changes import first_per_value
from railspark.session import materialize

#: Every parent comes before the tables that refer to it.
LOAD_ORDER = ("train_types", "positions", "stations", "crews", "trains", "staff", "routes", "route_data")


def load_valid_rows(name: str, stored: DataFrame, loaded: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """``(rows to load, rejected rows with their broken_rules)`` of one table.

    References must name rows of the tables ``loaded`` before. Of the valid rows
    with one key, the one with the smallest values is loaded; of those that share
    a unique value, the one with the lowest key. The rest are skipped.
    """
    spec = TABLES[name]
    judged = materialize(with_broken_rules(name, stored, parent_keys(loaded)), "judged_rows")
    valid = judged.where(F.size("broken_rules") == 0)
    values = F.struct(*[c for c in spec.columns if c not in spec.key])
    rows = valid.groupBy(*spec.key).agg(F.min(values).alias("_v")).select(*spec.key, "_v.*")
    for column in spec.unique:
        named = first_per_value(rows.where(F.col(column).isNotNull()), column, spec.key[0])
        rows = named.unionByName(rows.where(F.col(column).isNull()))
    return rows, judged.where(F.size("broken_rules") > 0)
