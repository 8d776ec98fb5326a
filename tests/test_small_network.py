"""A branch line made up for the test: every expected row is worked out by hand.

Two of its five stations share a name, one has no trains and one no address.
"""

import datetime as dt

import pytest

from railspark import jobs
from railspark.model import ROUTE_EDITS_SCHEMA, TABLES
from railspark.operators.keys import running_offsets
from railspark.plans import  reports, route_changes, staff
from railspark.sources.tables import SchemaMismatch, load_table

DAY = dt.datetime(2026, 9, 14)


def at(hour: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=hour)


@pytest.fixture(scope="module")
def net(spark):
    rows = {
        "stations": [(10, "Ключи", "7700000010", "ул. Лесная, 1", 0), (20, "Разъезд", "7700000020", "ул. Речная, 4", 0),
                     (30, "Разъезд", "7700000030", None, 0), (40, "Устье", "7700000040", "Адрес не указан", 0),
                     (50, "Холмы", "7700000050", "пл. Труда, 2", 0)],
        "train_types": [(1, "Рельсобус"), (2, "Грузовой")],
        "positions": [(1, "Дежурный"), (2, "Машинист"), (3, "Кассир")],
        "crews": [(5, "Утро"), (6, "Вечер")],
        "trains": [(101, 20, 1, "А"), (102, 30, 1, "Б"), (103, 30, 2, "В"), (104, 40, 2, "Г"), (105, 10, 1, "Д")],
        "staff": [("770000000001", 20, "Первый", 1, None), ("770000000002", 30, "Второй", 1, None),
                  ("770000000003", 40, "Третий", 2, 5), ("770000000004", 40, "Четвёртый", 2, 6), ("770000000005", 40, "Пятый", 1, None)],
        "routes": [(201, 20, 101, 20, 50, at(6), at(8), 5), (202, 30, 102, 30, 10, at(7), at(9), 5),
                   (203, 40, 104, 40, 20, at(8), at(12), 6)],
        "route_data": [(201, 1, 20, None, at(6)), (201, 2, 40, at(7), at(7) + dt.timedelta(minutes=5)), (201, 3, 50, at(8), None),
                       (203, 1, 40, None, at(8)), (203, 2, 20, at(12), None)],
    }
    return {n: spark.createDataFrame(v, TABLES[n].schema) for n, v in rows.items()}


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_merge_namesakes(net):
    assert [tuple(r) for r in reports.trains_per_station(net["stations"], net["trains"]).collect()] == [
        ("Разъезд", 3), ("Ключи", 1), ("Устье", 1), ("Холмы", 0)]
    assert rows_of(reports.staff_by_position(net["stations"], net["staff"], net["positions"])) == [
        ("Разъезд", "Дежурный", 2), ("Устье", "Дежурный", 1), ("Устье", "Машинист", 2)]
    assert rows_of(reports.routes_per_departure(net["stations"], net["routes"])) == [("Разъезд", 2), ("Устье", 1)]
    assert rows_of(reports.station_train_stats(net["stations"], net["trains"])) == [("Разъезд", 3)]
    assert sorted(r.station_id for r in reports.known_address_stations(net["stations"]).collect()) == [10, 20, 50]


def test_edits_keep_far_times_and_large_ids(spark, net):
    big = 2**53 + 1
    station = spark.createDataFrame([(big, "Даль", "7700000099", "", 0)], TABLES["stations"].schema)
    stored = spark.createDataFrame([(900, big, 101, big, 10, at(1), at(2), None)], TABLES["routes"].schema)
    typed = [("900", "", "2300-01-01 00:00", ""), ("900", "", "9999-12-31 23:59", ""), ("201", "0001-01-01 00:00", "", "")]
    edits = spark.createDataFrame(
        [(i, "update", r, "", "", "", "", start, end, crew, DAY) for i, (r, start, end, crew) in enumerate(typed)], ROUTE_EDITS_SCHEMA)
    lookups = {n: net[n] for n in ("trains", "crews")} | {"stations": net["stations"].union(station)}
    outcomes, routes, _, _ = route_changes.apply_edits(edits, net["routes"].union(stored), net["route_data"], lookups)
    assert {r.outcome for r in outcomes.collect()} == {"applied"}
    found = {r[0]: r[1:] for r in routes.selectExpr(
        "route_id", "owner_station_id", "CAST(departure_time AS STRING)", "CAST(arrival_time AS STRING)").collect()}
    assert found[900] == (big, "2026-09-14 01:00:00", "9999-12-31 23:59:00")
    assert found[201][1] == "0001-01-01 00:00:00"


def test_deleted_highest_id_is_not_reused(spark, net):
    edits = spark.createDataFrame(
        [(1, "delete", "203", "", "", "", "", "", "", "", DAY),
         (2, "insert", "", "10", "105", "10", "50", "2026-10-01 10:00", "2026-10-01 12:00", "", DAY)], ROUTE_EDITS_SCHEMA)
    lookups = {n: net[n] for n in ("stations", "trains", "crews")}
    outcomes, routes, stops, mark = route_changes.apply_edits(edits, net["routes"], net["route_data"], lookups)
    assert {r.edit_id: (r.outcome, r.route_id) for r in outcomes.collect()} == {1: ("applied", 203), 2: ("applied", 204)}
    assert sorted(r.route_id for r in routes.collect()) == [201, 202, 204] and mark == 204 and stops.count() == 3


def test_numbering_with_many_ranges(spark):
    numbered = running_offsets(spark.range(5000).withColumnRenamed("id", "o"), "o", 7, buckets=600)
    assert numbered.where("first_id != o + 8").count() == 0 and numbered.count() == 5000


@pytest.mark.parametrize("change", [lambda df: df.drop("crew_name"), lambda df: df.selectExpr("CAST(crew_id AS INT) crew_id", "crew_name")])
@pytest.mark.parametrize("first", [True, False])
def test_one_different_part_file_is_refused(spark, net, tmp_path, change, first):
    parts = [change(net["crews"]), net["crews"]]
    for df in parts if first else parts[::-1]:
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/crews.parquet")
    with pytest.raises(SchemaMismatch):
        load_table(spark, str(tmp_path), "crews")


def test_generators_take_a_number(spark, net, tmp_path):
    for name, df in net.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.generate_trains(spark, str(tmp_path), n=12).count() == 12
    assert jobs.generate_trains(spark, str(tmp_path)).count() == 5
    assert jobs.generate_stops(spark, str(tmp_path), base_time=DAY, n=4).count() == 4
