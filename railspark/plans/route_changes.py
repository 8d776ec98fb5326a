"""The route form's edits: typed text to values, inserts, patches and deletes.

Edits are text as typed. :func:`coerce_edits` reads every field strictly and
names the fields it cannot read. The set-wise jobs (:func:`insert_routes`,
:func:`patch_routes`, :func:`delete_routes`) judge each kind of edit alone
against the stored tables.

:func:`apply_edits` applies all edits in entry order, each to the state the
earlier ones left. Inserts depend only on the lookup tables, so they are
judged and numbered set-wise first. Updates and deletes depend on earlier
edits of the same route only, so the edits are shuffled by route id, sorted by
entry order within each partition, and folded per route in a streaming
``mapInArrow`` pass that carries one small state per route and never holds a
whole route's edits in memory. The lookups the fold needs (does this station,
train or crew exist?) are joined in beforehand, so the fold itself only
compares values.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.functions.expressions import parse_id, parse_time
from railspark.model import ROUTE_EDIT_FIELDS, ROUTES
from railspark.operators.keys import broadcast_if_small, max_key, running_offsets
from railspark.operators.patch import patch_by_key
from railspark.session import new_output_dir, reuse

ID_FIELDS = ("route_id", "owner_station_id", "train_id", "departure_station_id", "arrival_station_id", "crew_id")
TIME_FIELDS = ("departure_time", "arrival_time")
VALUE_FIELDS = tuple(c for c in ROUTES.columns if c != "route_id")
# Fields whose values must name an existing row, with the table they name.
LOOKUPS = (
    ("owner_station_id", "stations"),
    ("departure_station_id", "stations"),
    ("arrival_station_id", "stations"),
    ("train_id", "trains"),
    ("crew_id", "crews"),
)


def coerce_edits(edits: DataFrame, keep_raw_id: bool = False) -> DataFrame:
    """Parse each field; ``bad_fields`` lists non-blank fields that did not read.

    With ``keep_raw_id`` the typed route id is kept as ``raw_route_id``.
    """
    parsed = {c: (parse_time(F.col(c)) if c in TIME_FIELDS else parse_id(F.col(c))) for c in ROUTE_EDIT_FIELDS}
    bad = F.filter(
        F.array(*[F.when((F.col(c) != F.lit("")) & parsed[c].isNull(), F.lit(c)) for c in ROUTE_EDIT_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return edits.select(
        "edit_id",
        "action",
        *[parsed[c].alias(c) for c in ROUTE_EDIT_FIELDS],
        bad.alias("bad_fields"),
        *([F.col("route_id").alias("raw_route_id")] if keep_raw_id else []),
    )


def lookup_keys(lookups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct keys of the stations, trains and crews lookups, ready to join.

    Each key set is broadcast when a row-count check proves it small, and
    joined by a shuffle on the key otherwise.
    """
    out = {}
    for table, key in (("stations", "station_id"), ("trains", "train_id"), ("crews", "crew_id")):
        keys = lookups[table].select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
        out[table] = broadcast_if_small(keys)
    return out


def with_lookups(df: DataFrame, keysets: dict[str, DataFrame], prefix: str = "ok_") -> DataFrame:
    """Add ``ok_<field>``: the field's value names an existing row (NULL if the value is NULL).

    ``keysets`` comes from :func:`lookup_keys`.
    """
    out = df
    for field, table in LOOKUPS:
        keys = keysets[table]
        out = (
            out.join(keys, out[field] == keys["_k"], "left")
            .withColumn(
                f"{prefix}{field}",
                F.when(F.col(field).isNotNull(), F.coalesce(F.col("_hit"), F.lit(False))),
            )
            .drop("_k", "_hit")
        )
    return out


def _valid_row(prefix: str = "ok_") -> Column:
    """Every reference resolves (crew may be NULL) and arrival is after departure."""
    refs = [F.coalesce(F.col(f"{prefix}{f}"), F.lit(False)) for f, _ in LOOKUPS if f != "crew_id"]
    crew = F.col("crew_id").isNull() | F.coalesce(F.col(f"{prefix}crew_id"), F.lit(False))
    times = F.coalesce(F.col("arrival_time") > F.col("departure_time"), F.lit(False))
    return reduce(lambda a, b: a & b, refs) & crew & times


def _insert_ok(raw: DataFrame) -> Column:
    """An insert that can be applied: blank id, every field but crew given, valid row."""
    given = [F.col(c).isNotNull() for c in VALUE_FIELDS if c != "crew_id"]
    return (
        (F.col("action") == "insert")
        & (F.col("raw_route_id") == "")
        & (F.size("bad_fields") == 0)
        & reduce(lambda a, b: a & b, given)
        & _valid_row()
    )


def insert_routes(edits: DataFrame, routes: DataFrame, lookups: dict[str, DataFrame], mark: int | None = None):
    """Accepted inserts, numbered ``mark + 1, mark + 2, ...`` in ``edit_id`` order."""
    mark = max_key(routes, "route_id") if mark is None else mark
    c = with_lookups(coerce_edits(edits, keep_raw_id=True).where(F.col("action") == "insert"), lookup_keys(lookups))
    ok = c.where(_insert_ok(c)).drop("route_id")
    out = running_offsets(ok, "edit_id", mark, out_col="route_id")
    return out.select("edit_id", *ROUTES.columns)


def patch_routes(edits: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes with every readable update applied: last non-blank value per column wins."""
    c = coerce_edits(edits).where(
        (F.col("action") == "update") & (F.size("bad_fields") == 0) & F.col("route_id").isNotNull()
    )
    return patch_by_key(routes, c.select("route_id", "edit_id", *VALUE_FIELDS), ["route_id"], "edit_id")


def delete_routes(edits: DataFrame, routes: DataFrame, route_data: DataFrame):
    """Routes named by readable deletes, with their rows and stops removed.

    Returns ``(per-route report, remaining routes, remaining stops)``.
    """
    ids = (
        coerce_edits(edits)
        .where((F.col("action") == "delete") & F.col("route_id").isNotNull())
        .select("route_id")
        .distinct()
    )
    route_rows = routes.join(ids, "route_id", "left_semi").groupBy("route_id").agg(
        F.count(F.lit(1)).alias("route_rows")
    )
    present = route_rows.select("route_id")
    stop_rows = route_data.join(present, "route_id", "left_semi").groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stop_rows")
    )
    report = route_rows.join(stop_rows, "route_id", "left").select(
        "route_id",
        F.col("route_rows").cast("bigint"),
        F.coalesce("stop_rows", F.lit(0)).cast("bigint").alias("stop_rows"),
    )
    return (
        report,
        routes.join(present, "route_id", "left_anti"),
        route_data.join(present, "route_id", "left_anti"),
    )


# Sequential application ------------------------------------------------------

_FOLD_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),  # 'edit' outcome or 'route' final state
        T.StructField("edit_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("exists", T.BooleanType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("copies", T.LongType()),
        T.StructField("inserted", T.BooleanType()),
        *[T.StructField(f, ROUTES.schema[f].dataType) for f in VALUE_FIELDS],
    ]
)

_OK = [f"ok_{f}" for f, _ in LOOKUPS]


def _folded_schema(events: pa.Schema) -> pa.Schema:
    """Arrow form of the fold's result; route values keep the types they came with."""
    own = {"kind": pa.string(), "edit_id": pa.int64(), "outcome": pa.string(), "route_id": pa.int64(), "exists": pa.bool_(),
           "deleted": pa.bool_(), "copies": pa.int64(), "inserted": pa.bool_()}
    return pa.schema([(n, own[n] if n in own else events.field(n).type) for n in _FOLD_SCHEMA.fieldNames()])


def _fold_routes(batches):
    """Fold the sorted events of each route; emits outcomes and final states.

    Values stay in Arrow's types, which hold every id and every time exactly.

    Input rows are sorted by (key, seq): the stored state of a route (seq -1)
    comes first, then its edits in entry order. State survives across Arrow
    batches, so a route's events may span several of them.
    """
    cur_key = None
    state = None

    def flush():
        if cur_key is not None and state is not None and state["touched"]:
            return {
                "kind": "route",
                "edit_id": None,
                "outcome": None,
                "route_id": cur_key,
                "exists": state["exists"],
                "deleted": state["deleted"],
                "copies": state["copies"],
                "inserted": state["inserted"],
                **{f: state["row"].get(f) for f in VALUE_FIELDS},
            }
        return None

    def valid(row, oks):
        refs = all(bool(oks[f"ok_{f}"]) for f, _ in LOOKUPS if f != "crew_id")
        crew = row["crew_id"] is None or bool(oks["ok_crew_id"])
        dep, arr = row["departure_time"], row["arrival_time"]
        return refs and crew and dep is not None and arr is not None and arr > dep

    for batch in batches:
        out = []
        schema = _folded_schema(batch.schema)
        for r in batch.to_pylist():
            key = r["key"]
            if key != cur_key:
                f = flush()
                if f:
                    out.append(f)
                cur_key = key
                state = {"exists": False, "deleted": False, "copies": 0, "row": {}, "oks": {}, "touched": False,
                         "inserted": False}
            ev = r["event"]
            if ev == "stored":
                state.update(
                    exists=True,
                    copies=int(r["copies"]),
                    row={f: r[f] for f in VALUE_FIELDS},
                    oks={k: r[k] for k in _OK},
                )
                continue
            state["touched"] = True
            outcome = "no_op"
            if ev == "insert":
                state.update(
                    exists=True, copies=1, inserted=True, row={f: r[f] for f in VALUE_FIELDS},
                    oks={k: r[k] for k in _OK},
                )
                outcome = "applied"
            elif ev == "update" and state["exists"]:
                row = dict(state["row"])
                oks = dict(state["oks"])
                for f in VALUE_FIELDS:
                    if r[f] is not None:
                        row[f] = r[f]
                        ok_name = f"ok_{f}"
                        if ok_name in oks:
                            oks[ok_name] = r[ok_name]
                if valid(row, oks):
                    state.update(row=row, oks=oks)
                    outcome = "applied"
                else:
                    outcome = "rejected"
            elif ev == "delete" and state["exists"]:
                state.update(exists=False, deleted=True, copies=0)
                outcome = "applied"
            out.append(
                {"kind": "edit", "edit_id": r["seq"], "outcome": outcome, "route_id": key,
                 "exists": None, "deleted": None, "copies": None, "inserted": None,
                 **{f: None for f in VALUE_FIELDS}}
            )
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
    f = flush()
    if f:
        yield pa.RecordBatch.from_pylist([f], schema=schema)


def apply_edits(
    edits: DataFrame,
    routes: DataFrame,
    route_data: DataFrame,
    lookups: dict[str, DataFrame],
    mark: int | None = None,
):
    """Apply edits in ``edit_id`` order, each all or nothing.

    Returns ``(outcomes, routes after, route_data after, new mark)`` where
    outcomes holds ``(edit_id, outcome, route_id)`` for every edit.
    """
    mark = max_key(routes, "route_id") if mark is None else mark
    keysets = lookup_keys(lookups)
    c = reuse(with_lookups(coerce_edits(edits, keep_raw_id=True), keysets))

    # Inserts: judged alone, numbered set-wise in entry order.
    ins_ok = c.where(_insert_ok(c)).drop("route_id")
    inserted = reuse(running_offsets(ins_ok, "edit_id", mark, out_col="route_id"))
    ins_events = inserted.select(
        F.col("route_id").alias("key"), F.col("edit_id").alias("seq"), F.lit("insert").alias("event"),
        F.lit(None).cast("long").alias("copies"), *VALUE_FIELDS, *_OK,
    )

    readable = F.size("bad_fields") == 0
    ud = c.where(F.col("action").isin("update", "delete") & readable & F.col("route_id").isNotNull())
    ud_events = ud.select(
        F.col("route_id").alias("key"), F.col("edit_id").alias("seq"), F.col("action").alias("event"),
        F.lit(None).cast("long").alias("copies"), *VALUE_FIELDS, *_OK,
    )
    touched = broadcast_if_small(ins_events.select("key").unionByName(ud_events.select("key")).distinct())

    stored = (
        routes.join(touched, routes["route_id"] == touched["key"], "left_semi")
        .groupBy("route_id", *VALUE_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    stored = with_lookups(stored, keysets).select(
        F.col("route_id").alias("key"), F.lit(-1).cast("long").alias("seq"), F.lit("stored").alias("event"),
        "copies", *VALUE_FIELDS, *_OK,
    )
    events = stored.unionByName(ins_events).unionByName(ud_events)
    folded = (
        events.repartition("key")
        .sortWithinPartitions("key", "seq")
        .mapInArrow(_fold_routes, _FOLD_SCHEMA)
    )
    spark = edits.sparkSession
    fold_path = new_output_dir(spark, "route_edit_fold")
    folded.write.parquet(fold_path)
    folded = spark.read.parquet(fold_path)

    results = folded.where(F.col("kind") == "edit").select("edit_id", "outcome")
    is_ins = F.col("action") == "insert"
    is_ud = F.col("action").isin("update", "delete")
    judged = (
        c.withColumn("_ins_ok", _insert_ok(c))
        .join(results, "edit_id", "left")
        .join(inserted.select("edit_id", F.col("route_id").alias("new_id")), "edit_id", "left")
    )
    outcome = (
        F.when(is_ins, F.when(F.col("_ins_ok"), F.lit("applied")).otherwise(F.lit("rejected")))
        .when(is_ud & ~readable, F.lit("rejected"))
        .when(is_ud & F.col("route_id").isNull(), F.lit("no_op"))
        .when(is_ud, F.col("outcome"))
        .otherwise(F.lit("rejected"))
    )
    outcomes = judged.select(
        "edit_id",
        outcome.alias("outcome"),
        F.coalesce(F.col("new_id"), F.col("route_id")).alias("route_id"),
    )

    # Final tables: untouched routes as stored; every stored copy of a touched
    # route that still exists takes the route's final values (a join, so any
    # number of copies stays spread over tasks); inserted routes come from the fold.
    final = folded.where(F.col("kind") == "route")
    states = broadcast_if_small(
        final.select(F.col("route_id").alias("_k"), (F.col("exists") & ~F.col("inserted")).alias("_alive"), *[F.col(f).alias(f"_v_{f}") for f in VALUE_FIELDS])
    )
    kept = routes.join(states, F.col("route_id") == F.col("_k"), "left").where(F.coalesce("_alive", F.lit(True)))
    kept = kept.select("route_id", *[F.when(F.col("_k").isNull(), F.col(f)).otherwise(F.col(f"_v_{f}")).alias(f) for f in VALUE_FIELDS])
    created = final.where(F.col("exists") & F.col("inserted")).select(*ROUTES.columns)
    new_routes = kept.unionByName(created)
    deleted = broadcast_if_small(final.where("deleted").select("route_id"))
    new_stops = route_data.join(deleted, "route_id", "left_anti")
    new_mark = inserted.agg(F.max("route_id")).first()[0]
    return outcomes, new_routes, new_stops, max(mark, int(new_mark) if new_mark is not None else mark)


# Oracle SQL over views named after the tables.
COERCED_ROUTE_EDITS_SQL = r"""
WITH p AS (
  SELECT edit_id, action,
    CASE WHEN regexp_full_match(trim(route_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(route_id) AS BIGINT) END AS route_id,
    CASE WHEN regexp_full_match(trim(owner_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(owner_station_id) AS BIGINT) END AS owner_station_id,
    CASE WHEN regexp_full_match(trim(train_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(train_id) AS BIGINT) END AS train_id,
    CASE WHEN regexp_full_match(trim(departure_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(departure_station_id) AS BIGINT) END AS departure_station_id,
    CASE WHEN regexp_full_match(trim(arrival_station_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(arrival_station_id) AS BIGINT) END AS arrival_station_id,
    CASE WHEN regexp_full_match(trim(departure_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?')
         THEN TRY_CAST(replace(trim(departure_time), 'T', ' ') AS TIMESTAMP) END AS departure_time,
    CASE WHEN regexp_full_match(trim(arrival_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?')
         THEN TRY_CAST(replace(trim(arrival_time), 'T', ' ') AS TIMESTAMP) END AS arrival_time,
    CASE WHEN regexp_full_match(trim(crew_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(crew_id) AS BIGINT) END AS crew_id,
    route_id AS t_route_id, owner_station_id AS t_owner, train_id AS t_train, departure_station_id AS t_dep,
    arrival_station_id AS t_arr, departure_time AS t_dt, arrival_time AS t_at, crew_id AS t_crew
  FROM route_edits
)
SELECT edit_id, action, route_id, owner_station_id, train_id, departure_station_id, arrival_station_id,
  departure_time, arrival_time, crew_id,
  list_filter([
    CASE WHEN t_route_id <> '' AND route_id IS NULL THEN 'route_id' END,
    CASE WHEN t_owner <> '' AND owner_station_id IS NULL THEN 'owner_station_id' END,
    CASE WHEN t_train <> '' AND train_id IS NULL THEN 'train_id' END,
    CASE WHEN t_dep <> '' AND departure_station_id IS NULL THEN 'departure_station_id' END,
    CASE WHEN t_arr <> '' AND arrival_station_id IS NULL THEN 'arrival_station_id' END,
    CASE WHEN t_dt <> '' AND departure_time IS NULL THEN 'departure_time' END,
    CASE WHEN t_at <> '' AND arrival_time IS NULL THEN 'arrival_time' END,
    CASE WHEN t_crew <> '' AND crew_id IS NULL THEN 'crew_id' END
  ], lambda x: x IS NOT NULL) AS bad_fields
FROM p
"""

INSERTED_ROUTES_SQL = f"""
WITH c AS ({COERCED_ROUTE_EDITS_SQL}),
ok AS (
  SELECT c.* FROM c JOIN route_edits e USING (edit_id)
  WHERE c.action = 'insert' AND e.route_id = '' AND len(c.bad_fields) = 0
    AND c.owner_station_id IN (SELECT station_id FROM stations)
    AND c.departure_station_id IN (SELECT station_id FROM stations)
    AND c.arrival_station_id IN (SELECT station_id FROM stations)
    AND c.train_id IN (SELECT train_id FROM trains)
    AND (c.crew_id IS NULL OR c.crew_id IN (SELECT crew_id FROM crews))
    AND c.arrival_time > c.departure_time
)
SELECT edit_id, (SELECT COALESCE(MAX(route_id), 0) FROM routes) + row_number() OVER (ORDER BY edit_id) AS route_id,
  owner_station_id, train_id, departure_station_id, arrival_station_id, departure_time, arrival_time, crew_id
FROM ok
"""

PATCHED_ROUTES_SQL = f"""
WITH c AS ({COERCED_ROUTE_EDITS_SQL}),
u AS (SELECT * FROM c WHERE action = 'update' AND len(bad_fields) = 0 AND route_id IS NOT NULL),
p AS (
  SELECT route_id,
    arg_max(owner_station_id, edit_id) FILTER (WHERE owner_station_id IS NOT NULL) AS owner_station_id,
    arg_max(train_id, edit_id) FILTER (WHERE train_id IS NOT NULL) AS train_id,
    arg_max(departure_station_id, edit_id) FILTER (WHERE departure_station_id IS NOT NULL) AS departure_station_id,
    arg_max(arrival_station_id, edit_id) FILTER (WHERE arrival_station_id IS NOT NULL) AS arrival_station_id,
    arg_max(departure_time, edit_id) FILTER (WHERE departure_time IS NOT NULL) AS departure_time,
    arg_max(arrival_time, edit_id) FILTER (WHERE arrival_time IS NOT NULL) AS arrival_time,
    arg_max(crew_id, edit_id) FILTER (WHERE crew_id IS NOT NULL) AS crew_id
  FROM u GROUP BY route_id
)
SELECT r.route_id,
  COALESCE(p.owner_station_id, r.owner_station_id) AS owner_station_id,
  COALESCE(p.train_id, r.train_id) AS train_id,
  COALESCE(p.departure_station_id, r.departure_station_id) AS departure_station_id,
  COALESCE(p.arrival_station_id, r.arrival_station_id) AS arrival_station_id,
  COALESCE(p.departure_time, r.departure_time) AS departure_time,
  COALESCE(p.arrival_time, r.arrival_time) AS arrival_time,
  COALESCE(p.crew_id, r.crew_id) AS crew_id
FROM routes r LEFT JOIN p ON r.route_id = p.route_id
"""

DELETED_ROUTES_SQL = f"""
WITH c AS ({COERCED_ROUTE_EDITS_SQL}),
ids AS (SELECT DISTINCT route_id FROM c WHERE action = 'delete' AND route_id IS NOT NULL),
rr AS (SELECT route_id, COUNT(*) AS n FROM routes WHERE route_id IN (SELECT route_id FROM ids) GROUP BY route_id),
sr AS (SELECT route_id, COUNT(*) AS n FROM route_data WHERE route_id IN (SELECT route_id FROM rr) GROUP BY route_id)
SELECT rr.route_id, CAST(rr.n AS BIGINT) AS route_rows, CAST(COALESCE(sr.n, 0) AS BIGINT) AS stop_rows
FROM rr LEFT JOIN sr ON rr.route_id = sr.route_id
"""
