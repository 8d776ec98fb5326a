"""Rebuilding, merging names, taking in all changes and journeys, on a small network and on the stored tables.

The network and its changes are made up for the test.
"""

import datetime as dt
import os

import pytest

from railspark import jobs
from railspark.model import CHANGE_INPUTS, TABLES
from railspark.plans import journeys, lookup_names
from railspark.session import shared_dir
from railspark.sources.tables import load_table
from tests.conftest import data_dir

DAY = dt.datetime(2026, 5, 4)


def at(hour: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour)


def written(spark, job: str, run):
    """The result of ``run`` and the folder that the job wrote meanwhile."""
    folder = f"{shared_dir(spark)}/{job}"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    rows = run().collect()
    (new,) = set(os.listdir(folder)) - before
    return rows, f"{folder}/{new}"


def store(spark, folder, rows: dict[str, list]) -> str:
    for name, spec in TABLES.items():
        spark.createDataFrame(rows.get(name, []), spec.schema).write.parquet(f"{folder}/{name}.parquet")
    for name, schema in CHANGE_INPUTS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


NETWORK = {
    "stations": [(1, "Верх", "1234567890", "a", 9), (2, "Низ", "1234567891", None, None), (3, "Низ", "1234567890", None, 0), (4, "Край", "12", None, 0)],
    "train_types": [(1, "Скорый"), (2, "Почтовый"), (5, "Скорый"), (7, "скорый")],
    "positions": [(1, "Сторож")],
    "crews": [(1, "А"), (2, "Б"), (3, "А"), (4, "А")],
    "trains": [(1, 1, 5, "x"), (2, 3, 2, "y"), (3, 2, 99, "z"), (4, 2, 5, "w")],
    "staff": [("100000000001", 1, "И", 1, 3), ("100000000001", 1, "И", 1, 3), ("100000000002", 2, "П", 1, None), ("100000000003", 4, "С", 1, 4)],
    "routes": [(1, 1, 1, 1, 2, at(1), at(2), 4), (2, 1, 2, 1, 2, at(1), at(2), None), (3, 1, 4, 2, 1, at(5), at(4), 99)],
    "route_data": [(1, 1, 1, None, at(1)), (1, 1, 2, None, at(1)), (1, 2, 2, at(2), None), (2, 1, 1, None, at(1))],
}


def test_merged_names_move_references(spark, tmp_path):
    rows, out = written(spark, "merged_names", lambda: jobs.merge_repeated_lookup_names(spark, store(spark, tmp_path, NETWORK)))
    assert sorted(map(tuple, rows)) == [("crews", 3, 1, 2), ("crews", 4, 1, 2), ("train_types", 5, 1, 2)]
    after = {n: load_table(spark, out, n) for n in lookup_names.TABLES_INVOLVED}
    assert sorted(r.crew_id for r in after["crews"].collect()) == [1, 2]
    assert sorted((r.inn, r.crew_id) for r in after["staff"].collect()) == [
        ("100000000001", 1), ("100000000001", 1), ("100000000002", None), ("100000000003", 1)]
    assert sorted((r.route_id, r.crew_id) for r in after["routes"].collect()) == [(1, 1), (2, None), (3, 99)]
    assert sorted((r.train_id, r.train_type_id) for r in after["trains"].collect()) == [(1, 1), (2, 2), (3, 99), (4, 1)]


def soonest(calls: list, start: int, time: dt.datetime) -> dict:
    """Row by row: rides are taken until nobody can be anywhere earlier."""
    best, changed = {start: time}, True
    while changed:
        changed = False
        for a in calls:
            if a.departure_time is None or a.station_id not in best or a.departure_time < best[a.station_id]:
                continue
            for b in calls:
                ride = a.route_id == b.route_id and a.place < b.place and b.arrival_time is not None and b.arrival_time >= a.departure_time
                if ride and b.arrival_time < best.get(b.station_id, dt.datetime.max):
                    best[b.station_id], changed = b.arrival_time, True
    return best


def test_journeys_match_riding_row_by_row(spark):
    routes = [(1, 0, 0, 10, 40, at(1), at(5), None)] * 2 + [(2, 0, 0, 20, 50, at(3), at(6), None), (3, 0, 0, 20, 60, at(1), at(2), None),
              (4, 0, 0, 50, 10, at(6), at(7), None), (5, 0, 0, 10, 70, at(9), at(8), None), (6, 0, 0, 70, 80, at(1), None, None)]
    stops = [(1, 1, 20, at(2), at(3)), (1, 1, 25, at(2), at(2)), (1, 2, 30, at(1.5), None), (4, -1, 90, None, at(6.5)), (99, 1, 10, None, at(1)), (99, 2, 95, at(2), None)]
    routes, stops = spark.createDataFrame(routes, TABLES["routes"].schema), spark.createDataFrame(stops, TABLES["route_data"].schema)
    found = dict(map(tuple, journeys.earliest_arrivals(routes, stops, 10, at(0)).collect()))
    # 60 leaves before anyone is at 20, and 70 is reached before its train departs.
    assert found == {10: at(0), 20: at(2), 25: at(2), 30: at(1.5), 40: at(5), 50: at(6)}
    assert found == soonest(journeys.route_calls(routes, stops).collect(), 10, at(0))


def test_journeys_on_stored_tables(spark):
    routes, stops = (load_table(spark, data_dir("sf0.001"), n) for n in ("routes", "route_data"))
    calls = journeys.route_calls(routes, stops).where("route_id % 7 = 0")  # the row-by-row search is slow
    few = [df.where("route_id % 7 = 0") for df in (routes, stops)]
    for start in (7, -1):
        found = dict(map(tuple, journeys.earliest_arrivals(*few, start, dt.datetime(2026, 2, 1)).collect()))
        assert found == soonest(calls.collect(), start, dt.datetime(2026, 2, 1))
