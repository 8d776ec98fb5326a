"""Rows added, edited and deleted through one form that serves every table.

An entry carries a value, or NULL for a blank field, for each column of its
table. It is applied whole or not at all, and every entry meets what the earlier
ones left. Outcomes: ``no_op`` (nothing was typed, or there is no such row),
``rejected`` (the resulting row would break a rule, an edit would repeat a unique
value, or a deleted row is still in use), ``skipped`` (an added row's key or
unique value exists) and ``applied``.

Tables that number their rows take new rows with :func:`add_rows`. Rows with
typed keys, and edits and deletes in any table, go through :func:`change_rows`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.model import TABLES, TableSpec, children_of
from railspark.operators.keys import broadcast_if_small, max_key, running_offsets
from railspark.plans.integrity import parent_keys, row_key, with_broken_rules
from railspark.plans.stations_changes import first_per_value
from railspark.session import materialize

#: Per table, two times of which the second must be later.
TIME_ORDER = {"routes": ("departure_time", "arrival_time"), "route_data": ("arrival_time", "departure_time")}
#: Checks that are not named after the column they read.
CHECKED_COLUMN = {"check:station_inn": "inn", "check:staff_inn": "inn"}
#: How the last state of a changed row differs from its first.
CHANGES = ("added", "edited", "deleted")
#: What an entry does with a unique value; ``wants`` is a refused ``takes``.
CLAIMS = ("takes", "leaves", "wants")


def _all_blank(columns: list[str]) -> Column:
    return F.coalesce(*[F.col(c).cast("string") for c in columns]).isNull()


def _with_defaults(spec: TableSpec, entries: DataFrame, where: Column) -> DataFrame:
    filled = {c: F.when(where & F.col(c).isNull(), F.lit(v).cast(spec.schema[c].dataType)).otherwise(F.col(c)) for c, v in spec.defaults.items()}
    return entries.withColumns(filled) if filled else entries


def add_rows(name: str, entries: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Add rows to a table with generated keys: ``(outcomes, new rows)``.

    ``entries`` holds ``entry_id``, which gives their order, and the table's
    columns apart from its key. Keys go on from the table's largest. Outcomes are
    ``(entry_id, outcome, row_key)``, the key as text for applied rows.
    """
    spec = TABLES[name]
    key, values = spec.key[0], [c for c in spec.columns if c != spec.key[0]]
    # The entry's number stands in for the key, which only applied rows get.
    rows = entries.select("entry_id", F.col("entry_id").alias(key), *values, _all_blank(values).alias("blank"))
    judged = with_broken_rules(name, _with_defaults(spec, rows, F.lit(True)), parent_keys(tables))
    judged = materialize(judged, "judged_entries")
    good = judged.where(~F.col("blank") & (F.size("broken_rules") == 0)).drop("blank", "broken_rules", key)
    for column in spec.unique:
        named, taken = good.where(F.col(column).isNotNull()), tables[name].select(column).distinct()
        new = first_per_value(named.join(taken, column, "left_anti"), column, "entry_id")
        good = new.unionByName(good.where(F.col(column).isNull()))
    added = materialize(running_offsets(good, "entry_id", max_key(tables[name], key), out_col=key), "added_rows")
    outcome = (
        F.when(F.col("blank"), "no_op").when(F.size("broken_rules") > 0, "rejected")
        .when(F.col("_key").isNull(), "skipped").otherwise("applied")
    )
    keys = added.select("entry_id", row_key(name).alias("_key"))
    outcomes = judged.join(keys, "entry_id", "left").select("entry_id", outcome.alias("outcome"), F.col("_key").alias("row_key"))
    return outcomes, added.select(spec.columns)


def _fold(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Applies sorted entries key by key; returns their outcomes and how each changed row ends.

    Also returns each unique value that a row takes, leaves or is refused. Only
    the row at hand is kept, so a key may have any number of entries.
    """
    spec = TABLES[name]
    values = [c for c in spec.columns if c not in spec.key]
    column_of = lambda rule: CHECKED_COLUMN.get(rule, rule.split(":")[1])

    def breaks_rules(row: dict, faults: set[str]) -> bool:
        first, second = (row[c] for c in TIME_ORDER[name]) if name in TIME_ORDER else (None, None)
        unordered = first is not None and second is not None and second <= first
        return bool(faults) or unordered or any(row[c] is None for c in spec.required)

    def claims(entry_id: int | None, old: dict | None, new: dict | None, refused: bool = False) -> Iterator[dict]:
        for c in spec.unique:
            before, after = (row[c] if row else None for row in (old, new))
            if before != after and before is not None and not refused:
                yield {"entry_id": entry_id, "outcome": "leaves", c: before}
            if before != after and after is not None:
                yield {"entry_id": entry_id, "outcome": "wants" if refused else "takes", c: after}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = row = change = schema = None
        faults: set[str] = set()

        def ended() -> list[dict]:
            return [] if change is None else [{"outcome": change, **dict(zip(spec.key, key)), **(row or {})}]

        for batch in batches:
            schema = pa.schema([("entry_id", pa.int64()), ("outcome", pa.string()), *[batch.schema.field(c) for c in spec.columns]])
            out = []
            for r in batch.to_pylist():
                if (own := tuple(r[c] for c in spec.key)) != key:
                    out += ended()
                    key, row, change, faults = own, None, None, set()
                typed, action = {c: r[c] for c in values if r[c] is not None}, r["action"]
                if action == "stored":
                    row, faults = {c: r[c] for c in spec.columns}, set(r["broken_rules"])
                    out += claims(None, None, row)
                    continue
                new, bad, refused = None, set(), r["refused"]
                if action == "add":
                    new, bad = {c: r[c] for c in spec.columns}, set(r["broken_rules"])
                    outcome = "rejected" if breaks_rules(new, bad) else "skipped" if row is not None or refused else "applied"
                    refused = refused and row is None
                elif row is None or (action == "edit" and not typed):
                    outcome = "no_op"
                elif action == "edit":
                    new = row | typed
                    bad = {x for x in faults if column_of(x) not in typed} | {x for x in r["broken_rules"] if column_of(x) in typed}
                    outcome = "rejected" if refused or breaks_rules(new, bad) else "applied"
                else:
                    outcome = "rejected" if refused else "applied"
                if outcome == "applied" or (refused and new is not None and not breaks_rules(new, bad)):
                    out += claims(r["entry_id"], row, new, refused)
                if outcome == "applied":
                    change = "deleted" if new is None else "added" if action == "add" or change == "added" else "edited"
                    row, faults = new, bad
                out.append({"entry_id": r["entry_id"], "outcome": outcome})
            yield pa.RecordBatch.from_pylist(out, schema)
        if rest := ended():
            yield pa.RecordBatch.from_pylist(rest, schema)

    return run


def _in_use(name: str, keys: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Those of ``keys`` that rows of other tables refer to and that must stay for them."""
    key, columns = TABLES[name].key[0], {}
    for fk in children_of(name):
        if fk.child in tables and not fk.cascade:
            columns.setdefault(fk.child, []).append(fk.column)
    keys = broadcast_if_small(keys)
    used = [tables[child].select(F.explode(F.array(*of)).alias(key)).join(keys, key, "left_semi") for child, of in columns.items()]
    return reduce(DataFrame.unionByName, used, keys.limit(0)).distinct()


def _claims(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """One row per unique value that ``rows`` take, leave or want."""
    held = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in spec.unique]
    return rows.select("entry_id", "outcome", F.inline(F.array(*held))).where("value IS NOT NULL")


def _repeating(claims: DataFrame) -> DataFrame:
    """Entries that take or want a value while another row holds it."""
    earlier = Window.partitionBy("column", "value").orderBy(F.col("entry_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    holders = F.sum(F.when(F.col("outcome") == "takes", 1).when(F.col("outcome") == "leaves", -1).otherwise(0)).over(earlier)
    judged = claims.select("entry_id", "outcome", holders.alias("holders"))
    return judged.where("entry_id IS NOT NULL AND outcome <> 'leaves' AND holders > 0").select("entry_id").distinct()


def _fold_in_order(name: str, events: DataFrame, others: DataFrame | None) -> DataFrame:
    """Fold ``events`` so that no entry repeats a unique value.

    Whether a value is free depends on which earlier entries were applied. The
    first pass refuses none for this reason, each later one those that the pass
    before found repeating a value. An entry depends on earlier ones only, so each
    pass settles at least one more, and once a pass finds the entries that it
    refused, all are settled. ``others`` are the claims of rows without an entry.
    """
    spec = TABLES[name]
    key = list(spec.key)
    schema = T.StructType([T.StructField("entry_id", T.LongType()), T.StructField("outcome", T.StringType()), *spec.schema.fields])
    refused = events.select("entry_id").limit(0)
    while True:
        marked = events.join(refused.withColumn("repeats", F.lit(True)), "entry_id", "left")
        marked = marked.withColumn("refused", F.col("refused") | F.col("repeats").isNotNull()).drop("repeats")
        ordered = marked.repartition(*key).sortWithinPartitions(*key, F.col("entry_id").asc_nulls_first())
        folded = materialize(ordered.mapInArrow(_fold(name), schema), "folded_entries")
        if others is None:
            return folded
        found = _repeating(_claims(spec, folded.where(F.col("outcome").isin(*CLAIMS))).unionByName(others))
        found = materialize(found, "refused_entries")
        if refused.unionByName(found).groupBy("entry_id").count().where("count = 1").isEmpty():
            return folded
        refused = found


def change_rows(name: str, entries: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add, edit and delete rows by key: ``(outcomes, changed tables)``.

    ``entries`` holds ``entry_id``, which gives their order, ``action`` (``add``,
    ``edit`` or ``delete``) and all of the table's columns. Edits never change a
    key. Every copy of a stored row is edited or deleted alike.

    A row that others refer to can't be deleted, except that the stops of a
    deleted route go with it; they are then among the changed tables. Tables that
    are not given refer to nothing.
    """
    spec = TABLES[name]
    key, stored = list(spec.key), tables[name]
    blank = _all_blank(spec.columns).alias("blank")
    entries = _with_defaults(spec, entries.select("entry_id", "action", *spec.columns, blank), F.col("action") == "add")
    entries = materialize(entries, "entries")
    no_key = _any_null(key)
    # Without a key there is no row to edit, and an added row breaks a rule.
    keyless = F.when((F.col("action") == "add") & ~F.col("blank"), "rejected").otherwise("no_op")
    keyless = entries.where(no_key).select("entry_id", keyless.alias("outcome"), F.lit(None).cast("string").alias("row_key"))
    keyed = entries.where(~no_key).drop("blank").withColumn("refused", F.lit(False))
    touched = keyed.select(key).distinct()
    if any(not fk.cascade for fk in children_of(name)):
        used = _in_use(name, keyed.where("action = 'delete'").select(key).distinct(), tables).withColumn("used", F.lit(True))
        keyed = keyed.join(used, key, "left").withColumn("refused", (F.col("action") == "delete") & F.col("used").isNotNull()).drop("used")

    rows = stored.join(touched, key, "left_semi")
    rows = rows.groupBy(key).agg(F.min(F.struct(*[c for c in spec.columns if c not in key])).alias("_v")).select(*key, "_v.*")
    rows = rows.select(F.lit(None).cast("bigint").alias("entry_id"), F.lit("stored").alias("action"), *spec.columns, F.lit(False).alias("refused"))
    events = with_broken_rules(name, rows.unionByName(keyed), parent_keys(tables), not_null=False, checks=name not in TIME_ORDER)
    others = None
    if spec.unique:
        events = materialize(events, "events")
        held = stored.join(touched, key, "left_anti").select(F.lit(None).cast("bigint").alias("entry_id"), F.lit("takes").alias("outcome"), *spec.unique)
        typed = _claims(spec, keyed.withColumn("outcome", F.lit("wants"))).select("column", "value").distinct()
        others = materialize(_claims(spec, held).join(typed, ["column", "value"], "left_semi"), "held_values")
    folded = _fold_in_order(name, events, others)

    outcomes = folded.where(F.col("entry_id").isNotNull() & ~F.col("outcome").isin(*CLAIMS)).select("entry_id", "outcome")
    outcomes = outcomes.join(entries.select("entry_id", "action", *key), "entry_id")
    changed = folded.where(F.col("outcome").isin(*CHANGES))
    edited = stored.select(key).join(changed.where("outcome = 'edited'"), key).select(spec.columns)
    after = stored.join(changed, key, "left_anti").unionByName(edited)
    after = {name: after.unionByName(changed.where("outcome = 'added'").select(spec.columns))}
    gone = outcomes.where("outcome = 'applied' AND action = 'delete'")
    for fk in children_of(name):
        if fk.cascade and fk.child in tables:
            after[fk.child] = tables[fk.child].join(gone.select(F.col(key[0]).alias(fk.column)).distinct(), fk.column, "left_anti").select(TABLES[fk.child].columns)
    outcomes = outcomes.select("entry_id", "outcome", F.when(F.col("outcome") == "applied", row_key(name)).alias("row_key"))
    return outcomes.unionByName(keyless), after


def _any_null(columns: list[str]) -> Column:
    return F.exists(F.array(*[F.col(c).isNull() for c in columns]), lambda missing: missing)
