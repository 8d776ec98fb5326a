"""Route edits applied in entry order, against a row-by-row model in plain Python.

The model reads the edits one at a time, as the form does, and keeps the
routes in a dict; the Spark job must end with the same outcomes and tables.
"""

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from railspark import jobs
from railspark.model import CREWS, ROUTE_DATA, ROUTE_EDITS_SCHEMA, ROUTES, STATIONS, TRAINS
from railspark.plans import route_changes
from railspark.streaming import feeds
from railspark.sources.tables import load_change_input, load_table
from tests.conftest import data_dir

ID_RE = re.compile(r"[+-]?[0-9]+")
TIME_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?")
FIELDS = ["route_id", "owner_station_id", "train_id", "departure_station_id", "arrival_station_id",
          "departure_time", "arrival_time", "crew_id"]
VALUES = FIELDS[1:]


def read_id(text):
    t = text.strip(" ")
    if not ID_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def read_time(text):
    m = TIME_RE.fullmatch(text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def parse(edit):
    out, bad = {}, []
    for f in FIELDS:
        raw = edit[f]
        v = None if raw == "" else (read_time(raw) if f.endswith("_time") else read_id(raw))
        if raw != "" and v is None:
            bad.append(f)
        out[f] = v
    return out, bad


def model(routes, stops, edits, stations, trains, crews):
    def valid(r):
        return (r["owner_station_id"] in stations and r["departure_station_id"] in stations
                and r["arrival_station_id"] in stations and r["train_id"] in trains
                and (r["crew_id"] is None or r["crew_id"] in crews)
                and r["departure_time"] is not None and r["arrival_time"] is not None
                and r["arrival_time"] > r["departure_time"])

    table = {}
    for r in routes:
        table.setdefault(r["route_id"], []).append(dict(r))
    mark = max((r["route_id"] for r in routes), default=0)
    deleted = set()
    outcomes = {}
    for e in sorted(edits, key=lambda e: e["edit_id"]):
        p, bad = parse(e)
        act = e["action"]
        if act == "insert":
            row = {f: p[f] for f in VALUES}
            ok = (not bad and e["route_id"] == "" and all(row[f] is not None for f in VALUES if f != "crew_id")
                  and valid(row))
            if ok:
                mark += 1
                table[mark] = [dict(row, route_id=mark)]
                outcomes[e["edit_id"]] = ("applied", mark)
            else:
                outcomes[e["edit_id"]] = ("rejected", p["route_id"])
        elif act in ("update", "delete"):
            rid = p["route_id"]
            if bad:
                outcomes[e["edit_id"]] = ("rejected", rid)
            elif rid is None or rid not in table:
                outcomes[e["edit_id"]] = ("no_op", rid)
            elif act == "delete":
                del table[rid]
                deleted.add(rid)
                outcomes[e["edit_id"]] = ("applied", rid)
            else:
                new = dict(table[rid][0])
                for f in VALUES:
                    if p[f] is not None:
                        new[f] = p[f]
                if valid(new):
                    table[rid] = [dict(new) for _ in table[rid]]
                    outcomes[e["edit_id"]] = ("applied", rid)
                else:
                    outcomes[e["edit_id"]] = ("rejected", rid)
        else:
            outcomes[e["edit_id"]] = ("rejected", p["route_id"])
    new_routes = [r for rows in table.values() for r in rows]
    new_stops = [s for s in stops if s["route_id"] not in deleted]
    return outcomes, new_routes, new_stops


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _key(r, cols):
    return tuple(repr(r[c]) for c in cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_edits_matches_row_by_row_model(spark, folder):
    base = data_dir(folder)
    routes = load_table(spark, base, "routes")
    stops = load_table(spark, base, "route_data")
    edits = load_change_input(spark, base, "route_edits")
    lookups = {n: load_table(spark, base, n) for n in ("stations", "trains", "crews")}
    outcomes, new_routes, new_stops, _ = route_changes.apply_edits(edits, routes, stops, lookups)

    want_out, want_routes, want_stops = model(
        _rows(routes), _rows(stops), _rows(edits),
        {r[0] for r in lookups["stations"].select("station_id").collect()},
        {r[0] for r in lookups["trains"].select("train_id").collect()},
        {r[0] for r in lookups["crews"].select("crew_id").collect()},
    )
    got_out = {r["edit_id"]: (r["outcome"], r["route_id"]) for r in outcomes.collect()}
    assert got_out == want_out
    cols = routes.columns
    assert sorted(_key(r, cols) for r in _rows(new_routes)) == sorted(_key(r, cols) for r in want_routes)
    scols = stops.columns
    assert sorted(_key(r, scols) for r in _rows(new_stops)) == sorted(_key(r, scols) for r in want_stops)


def test_edits_touching_one_route_in_sequence(spark):
    """Made-up edits: insert, update of the new id, a bad update, delete, update after delete."""
    t0 = dt.datetime(2026, 3, 1, 10, 0)
    stations = spark.createDataFrame([(1, "А", None, None, 0), (2, "Б", None, None, 0)], STATIONS.schema)
    trains = spark.createDataFrame([(5, 1, 1, "Поезд")], TRAINS.schema)
    crews = spark.createDataFrame([(9, "Бригада")], CREWS.schema)
    routes = spark.createDataFrame([(10, 1, 5, 1, 2, t0, t0 + dt.timedelta(hours=3), None)] * 2, ROUTES.schema)
    stops = spark.createDataFrame(
        [(10, 1, 2, t0, t0 + dt.timedelta(minutes=5)), (11, 1, 1, t0, t0 + dt.timedelta(minutes=5))],
        ROUTE_DATA.schema,
    )
    e = [
        (1, "insert", "", "1", "5", "1", "2", "2026-03-02 08:00", "2026-03-02T09:30:00.5", " 9 ", t0),
        (2, "update", "11", "", "", "", "", "", "2026-03-02 07:00", "", t0),   # arrival before departure
        (3, "update", "11", "2", "", "", "", "", "", "", t0),
        (4, "update", "10", "", "", "", "", "", "", "1.5", t0),                 # unreadable crew
        (5, "delete", "10", "", "", "", "", "", "", "", t0),
        (6, "update", "10", "2", "", "", "", "", "", "", t0),
        (7, "delete", " 11", "", "", "", "", "", "", "", t0),
        (8, "insert", "", "1", "5", "1", "2", "2026-03-03", "2026-03-04", "", t0),
    ]
    edits = spark.createDataFrame(e, ROUTE_EDITS_SCHEMA)
    lookups = {"stations": stations, "trains": trains, "crews": crews}
    outcomes, new_routes, new_stops, mark = route_changes.apply_edits(edits, routes, stops, lookups)
    got = {r["edit_id"]: (r["outcome"], r["route_id"]) for r in outcomes.collect()}
    assert got == {
        1: ("applied", 11), 2: ("rejected", 11), 3: ("applied", 11), 4: ("rejected", 10),
        5: ("applied", 10), 6: ("no_op", 10), 7: ("applied", 11), 8: ("applied", 12),
    }
    assert mark == 12
    assert [r["route_id"] for r in new_routes.collect()] == [12]
    assert new_stops.count() == 0


def test_stream_of_edits_matches_batch_and_survives_restart(spark, tmp_path):
    base = data_dir("sf0.01")
    edits = load_change_input(spark, base, "route_edits")
    landing = tmp_path / "landing"
    parts = edits.withColumn("_part", F.ntile(4).over(Window.orderBy("edit_id")))
    routes, stops = load_table(spark, base, "routes"), load_table(spark, base, "route_data")
    lookups = {n: load_table(spark, base, n) for n in ("stations", "trains", "crews")}
    root = str(tmp_path / "state")
    src = str(landing) + "/part*/*.parquet"
    # Two runs on one checkpoint: the feed stops after two files and resumes.
    for run in ((1, 2), (3, 4)):
        for k in run:
            parts.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(str(landing / f"part{k}"))
        feeds.route_edits_stream(spark, routes, stops, lookups, src, root, max_files=1)
    got, got_routes, got_stops = feeds.route_stream_results(spark, root, stops)
    want = jobs.apply_route_edits(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(f"{root}/commits").select("batch_id").distinct().count() == 4
    _, want_routes, want_stops, _ = route_changes.apply_edits(edits, routes, stops, lookups)
    for a, b in ((got_routes, want_routes), (got_stops, want_stops)):
        assert sorted(map(repr, map(tuple, a.collect()))) == sorted(map(repr, map(tuple, b.collect())))


def test_fold_carries_state_across_small_arrow_batches(spark):
    """A route's events may span Arrow batches; tiny batches must not change the result."""
    base = data_dir("odd")
    routes, stops = load_table(spark, base, "routes"), load_table(spark, base, "route_data")
    edits = load_change_input(spark, base, "route_edits")
    lookups = {n: load_table(spark, base, n) for n in ("stations", "trains", "crews")}
    results = []
    for size in ("2", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            out, new_routes, _, _ = route_changes.apply_edits(edits, routes, stops, lookups)
            results.append((sorted(map(tuple, out.collect())), sorted(map(repr, map(tuple, new_routes.collect())))))
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert results[0] == results[1]


_ID_TEXT = st.sampled_from(["", "1", "2", "7", " 1 ", "1.5"])
_TIME_TEXT = st.sampled_from(["", "2026-05-01 10:00", "2026-05-01 12:00", "2026-05-01T09:00:00.5", "2026-13-01"])
_EDIT = st.tuples(
    st.sampled_from(["insert", "update", "delete"]),
    st.sampled_from(["", "10", "11", "12", "13", "x"]),
    _ID_TEXT, st.sampled_from(["", "5", "6"]), _ID_TEXT, _ID_TEXT, _TIME_TEXT, _TIME_TEXT,
    st.sampled_from(["", "9", "8"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_EDIT, min_size=1, max_size=10))
def test_random_edit_sequences_match_the_model(spark, edits_spec):
    """Made-up edits over a tiny network with a repeated stored route."""
    t0 = dt.datetime(2026, 5, 1, 8, 0)
    stations = spark.createDataFrame([(1, "А", None, None, 0), (2, "Б", None, None, 0)], STATIONS.schema)
    trains = spark.createDataFrame([(5, 1, 1, "Поезд")], TRAINS.schema)
    crews = spark.createDataFrame([(9, "Бригада")], CREWS.schema)
    stored = [(10, 1, 5, 1, 2, t0, t0 + dt.timedelta(hours=3), None)] * 2 + [(11, 2, 5, 2, 1, t0, None, 9)]
    stop_rows = [(10, 1, 2, t0, t0 + dt.timedelta(minutes=5)), (11, 1, 1, None, None), (12, 1, 1, None, None)]
    routes = spark.createDataFrame(stored, ROUTES.schema)
    stops = spark.createDataFrame(stop_rows, ROUTE_DATA.schema)
    rows = [(i + 1, *e, t0) for i, e in enumerate(edits_spec)]
    edits = spark.createDataFrame(rows, ROUTE_EDITS_SCHEMA)
    lookups = {"stations": stations, "trains": trains, "crews": crews}
    outcomes, new_routes, new_stops, _ = route_changes.apply_edits(edits, routes, stops, lookups)
    want_out, want_routes, want_stops = model(
        _rows(routes), _rows(stops), _rows(edits), {1, 2}, {5}, {9}
    )
    assert {r["edit_id"]: (r["outcome"], r["route_id"]) for r in outcomes.collect()} == want_out
    cols, scols = routes.columns, stops.columns
    assert sorted(_key(r, cols) for r in _rows(new_routes)) == sorted(_key(r, cols) for r in want_routes)
    assert sorted(_key(r, scols) for r in _rows(new_stops)) == sorted(_key(r, scols) for r in want_stops)


def test_every_copy_of_an_edited_route_takes_the_patch(spark):
    """Made-up network: one stored route repeated 2,000 times, then patched."""
    t0 = dt.datetime(2026, 5, 1, 8, 0)
    stations = spark.createDataFrame([(1, "А", None, None, 0), (2, "Б", None, None, 0)], STATIONS.schema)
    trains = spark.createDataFrame([(5, 1, 1, "Поезд")], TRAINS.schema)
    crews = spark.createDataFrame([(9, "Бригада")], CREWS.schema)
    values = (10, 1, 5, 1, 2, t0, t0 + dt.timedelta(hours=3), None)
    copies = spark.range(2000).select(
        *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, ROUTES.schema.fields)]
    )
    routes = copies.unionByName(
        spark.createDataFrame([(11, 2, 5, 2, 1, t0, t0 + dt.timedelta(hours=1), 9)], ROUTES.schema)
    )
    stops = spark.createDataFrame([], ROUTE_DATA.schema)
    edits = spark.createDataFrame(
        [(1, "update", "10", "2", "", "", "", "", "", "9", t0)], ROUTE_EDITS_SCHEMA
    )
    lookups = {"stations": stations, "trains": trains, "crews": crews}
    outcomes, new_routes, _, _ = route_changes.apply_edits(edits, routes, stops, lookups)
    assert [tuple(r) for r in outcomes.collect()] == [(1, "applied", 10)]
    got = new_routes.groupBy("route_id", "owner_station_id", "crew_id").count().orderBy("route_id").collect()
    assert [tuple(r) for r in got] == [(10, 2, 9, 2000), (11, 2, 9, 1)]


def test_departures_after_edits_match_the_model(spark):
    base = data_dir("sf0.01")
    routes, stops = load_table(spark, base, "routes"), load_table(spark, base, "route_data")
    edits = load_change_input(spark, base, "route_edits")
    stations = load_table(spark, base, "stations")
    lookups = {n: load_table(spark, base, n) for n in ("stations", "trains", "crews")}
    _, want_routes, _ = model(
        _rows(routes), _rows(stops), _rows(edits),
        {r[0] for r in stations.select("station_id").collect()},
        {r[0] for r in lookups["trains"].select("train_id").collect()},
        {r[0] for r in lookups["crews"].select("crew_id").collect()},
    )
    names = {r.station_id: r.name for r in stations.collect()}
    counts = {}
    for r in want_routes:
        name = names.get(r["departure_station_id"])
        if name is not None:
            counts[name] = counts.get(name, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    got = [tuple(r) for r in jobs.departures_after_edits(spark, base).collect()]
    assert got == want
