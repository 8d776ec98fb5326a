"""Form entries against a model that applies them one at a time."""

import datetime as dt
import random

import pytest

from railspark import jobs
from railspark.model import ADDRESS_PLACEHOLDER, TABLES
from railspark.plans import entries
from railspark.plans.staff import distinct_changes
from railspark.sources.tables import load_change_input, load_table, load_tables
from tests.conftest import data_dir, norm_rows
from tests.test_network_upkeep import NETWORK, at, written


def one_by_one(requests, changes, stations, staff, positions, crews):
    """Outcomes of all entries, new stations and the staff row of every inn."""
    too_long = lambda text, limit: text is not None and len(text.rstrip(" ")) > limit
    out, held, top, new = [], {s.inn for s in stations if s.inn}, max(s.station_id for s in stations), []
    for r in sorted(requests, key=lambda r: r.request_id):
        name, inn = r.name or None, r.inn or None
        if not (name or inn or r.address):
            outcome = "no_op"
        elif name is None or too_long(name, 150) or too_long(inn, 12) or (inn and len(inn) not in (10, 12)):
            outcome = "rejected"
        elif inn in held:
            outcome = "skipped"
        else:
            outcome, top = "applied", top + 1
            held |= {inn} - {None}
            new.append((top, name, inn, r.address or ADDRESS_PLACEHOLDER, 0))
        out.append(("stations", r.request_id, outcome, str(top) if outcome == "applied" else None))
    known = {s.station_id for s in stations} | {s[0] for s in new}, {p.position_id for p in positions}, {c.crew_id for c in crews}
    rows = {s.inn: tuple(s)[1:] for s in sorted(staff, key=repr) if s.inn}

    def breaks(inn, row):
        station, name, position, crew = row
        return (inn is None or len(inn) != 12 or station not in known[0] or name is None or too_long(name, 200) or position not in known[1]
                or (crew is not None and crew not in known[2]))

    for c in sorted(changes, key=lambda c: c.change_id):
        image = tuple(c.after) if c.after else (None,) * 5
        inn = image[0] if c.op == "INSERT" else c.before.inn if c.before else None
        if c.op == "INSERT":
            outcome = "no_op" if not any(x is not None for x in image) else "rejected" if breaks(inn, image[1:]) else "skipped" if inn in rows else "applied"
            row = image[1:]
        elif c.op == "UPDATE":
            row = tuple(x if x is not None else old for x, old in zip(image[1:], rows.get(inn, image[1:])))
            outcome = "no_op" if inn not in rows or image[1:] == (None,) * 4 else "rejected" if breaks(inn, row) else "applied"
        elif c.op == "DELETE":
            outcome, row = "applied" if inn in rows else "no_op", None
        else:
            continue
        if outcome == "applied":
            rows[inn] = row
            if row is None:
                del rows[inn]
        out.append(("staff", c.change_id, outcome, inn if outcome == "applied" else None))
    return out, new, rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entries_match_the_model(spark, folder):
    base = data_dir(folder)
    t = {n: df.collect() for n, df in load_tables(spark, base, ["stations", "staff", "positions", "crews"]).items()}
    changes = distinct_changes(load_change_input(spark, base, "staff_changes")).collect()
    want, new, staff = one_by_one(load_change_input(spark, base, "station_requests").collect(), changes, **t)
    found, out = written(spark, "form_entries", lambda: jobs.apply_form_entries(spark, base))
    assert norm_rows(found) == norm_rows(want)
    assert {r[2] for r in want} == {"no_op", "rejected", "skipped", "applied"}
    assert norm_rows(load_table(spark, out, "stations").collect()) == norm_rows([*map(tuple, t["stations"]), *new])
    after = load_table(spark, out, "staff")
    assert {(r.inn, *tuple(r)[1:]) for r in after.where("inn IS NOT NULL").collect()} == {(inn, *row) for inn, row in staff.items()}


def test_other_tables_take_entries(spark):
    t = {n: spark.createDataFrame(NETWORK[n], spec.schema) for n, spec in TABLES.items()}
    names = spark.createDataFrame([(1, "Г"), (2, "А"), (3, "Г"), (4, None)], "entry_id long, crew_name string")
    outcomes, new = entries.add_rows("crews", names, t)
    assert sorted(map(tuple, outcomes.collect())) == [(1, "applied", "5"), (2, "skipped", None), (3, "skipped", None), (4, "no_op", None)]
    assert [tuple(r) for r in new.collect()] == [(5, "Г")]

    stops = [(1, "add", 2, 2, 4, at(2), at(3)), (2, "edit", 2, 2, None, at(3), None), (3, "edit", 2, 2, None, at(2.5), None),
             (4, "add", 2, 2, 4, at(2), at(3)), (5, "delete", 1, 2, None, None, None), (6, "edit", 1, 2, 3, None, None),
             (7, "add", 77, 1, 1, None, None), (8, "add", 2, None, 1, None, None), (9, "delete", 2, None, None, None, None)]
    typed = spark.createDataFrame(stops, "entry_id long, action string, route_id long, stop_number int, station_id long, arrival_time timestamp_ntz, departure_time timestamp_ntz")
    outcomes, after = entries.change_rows("route_data", typed, t)
    assert sorted(map(tuple, outcomes.collect())) == [
        (1, "applied", "2:2"), (2, "rejected", None), (3, "applied", "2:2"), (4, "skipped", None), (5, "applied", "1:2"),
        (6, "no_op", None), (7, "rejected", None), (8, "rejected", None), (9, "no_op", None)]
    assert norm_rows(after["route_data"].collect()) == norm_rows([*NETWORK["route_data"][:2], NETWORK["route_data"][3], (2, 2, 4, at(2.5), at(3))])

    far = dt.datetime(9999, 1, 1)
    edit = spark.createDataFrame([(1, "edit", 1, *[None] * 5, far, 2)], "entry_id long, action string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in TABLES["routes"].schema))
    stored = t | {"routes": t["routes"].union(t["routes"].where("route_id = 1"))}
    outcomes, after = entries.change_rows("routes", edit, stored)
    assert [r.outcome for r in outcomes.collect()] == ["applied"]
    assert [(r.crew_id, r.arrival_time) for r in after["routes"].where("route_id = 1").collect()] == [(2, far)] * 2  # both copies


def test_used_rows_stay_and_stops_go_with_their_route(spark):
    t = {n: spark.createDataFrame(NETWORK[n], spec.schema) for n, spec in TABLES.items()}
    crews = spark.createDataFrame([(1, "delete", 3, None), (2, "delete", 2, None), (3, "delete", 4, None)], "entry_id long, action string, crew_id long, crew_name string")
    outcomes, after = entries.change_rows("crews", crews, t)
    assert sorted(map(tuple, outcomes.collect())) == [(1, "rejected", None), (2, "applied", "2"), (3, "rejected", None)]
    assert sorted(r.crew_id for r in after["crews"].collect()) == [1, 3, 4]

    routes = spark.createDataFrame([(1, "delete", 1, *[None] * 7)], "entry_id long, action string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in TABLES["routes"].schema))
    _, after = entries.change_rows("routes", routes, t)
    assert sorted(r.route_id for r in after["routes"].collect()) == [2, 3]
    assert [tuple(r) for r in after["route_data"].collect()] == [(2, 1, 1, None, at(1))]


@pytest.mark.parametrize("seed", range(3))
def test_unique_values_are_kept_entry_by_entry(spark, seed):
    """Random entries on few keys and names, so that refusals depend on each other."""
    draw = random.Random(seed)
    held = {i: "ABCDEF"[i] for i in range(5)}
    typed = [(n, draw.choice(["add", "edit", "edit", "delete"]), draw.randrange(8), draw.choice([*"ABCDEFGH", None])) for n in range(60)]
    rows, want = dict(held), []
    for n, action, key, name in typed:
        taken = name in {v for k, v in rows.items() if k != key}
        if action == "add":
            outcome = "rejected" if name is None else "skipped" if key in rows or taken else "applied"
        elif key not in rows or (action == "edit" and name is None):
            outcome = "no_op"
        else:
            outcome = "rejected" if action == "edit" and taken else "applied"
        if outcome == "applied":
            rows[key] = name
            if action == "delete":
                del rows[key]
        want.append((n, outcome, str(key) if outcome == "applied" else None))
    crews = spark.createDataFrame([*held.items()], TABLES["crews"].schema)
    outcomes, after = entries.change_rows("crews", spark.createDataFrame(typed, "entry_id long, action string, crew_id long, crew_name string"), {"crews": crews})
    assert sorted(map(tuple, outcomes.collect())) == want
    assert dict(map(tuple, after["crews"].collect())) == rows
