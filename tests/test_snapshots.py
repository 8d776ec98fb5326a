"""Snapshots that follow one another, their key marks, and the check of many part files. The network is made up for the test."""

import datetime as dt

import pytest

from railspark import jobs
from railspark.sources import tables
from tests.test_network_upkeep import NETWORK, store

NEW = "2026-0{}-10 10:00"


def day(month: int) -> dt.datetime:
    return dt.datetime(2026, month, 3)


def edit(number: int, action: str, month: int, route: str = "") -> tuple:
    fields = ["1", "1", "1", "2", NEW.format(month), NEW.format(month).replace("10:00", "11:00"), ""]
    return (number, action, route, *(fields if action == "insert" else [""] * 7), day(month))


def test_quarters_build_on_each_other(spark, tmp_path):
    changes = {
        "route_edits": [edit(1, "insert", 2), edit(2, "delete", 5, "4"), edit(3, "insert", 8), edit(4, "delete", 8, "4")],
        "delete_requests": [(1, "crews", "2", "", day(5))],
        "station_requests": [(1, "Новая", "5555555555", "", [(1, "n")], day(8)), (2, "Без имени", "5555555556", "", [(1, None)], day(8))],
    }
    found = jobs.apply_changes_by_quarter(spark, store(spark, tmp_path, NETWORK | changes)).collect()
    assert len(found) == 24 and {r.key_mark for r in found if r.table_name in ("staff", "route_data")} == {None}
    seen = {(r.quarter.month, r.table_name): (r.row_count, r.key_mark) for r in found}
    assert [seen[m, "routes"] for m in (1, 4, 7)] == [(4, 4), (3, 4), (4, 5)]
    assert [seen[m, "crews"] for m in (1, 4, 7)] == [(4, 4), (3, 4), (3, 4)]
    assert [seen[m, "stations"] for m in (1, 4, 7)] == [(4, 4), (4, 4), (5, 5)] and seen[7, "trains"] == (5, 5)


def test_a_quarter_writes_routes_and_stops_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "new_output_dir", lambda _, job: f"{tmp_path}/{job}")
    changes = {
        "route_edits": [edit(1, "insert", 2), edit(2, "delete", 5, "4")],
        "delete_requests": [(1, "routes", "1", "", day(2)), (2, "routes", "2", "", day(5)), (3, "routes", "4", "", day(5))],
    }
    found = jobs.apply_changes_by_quarter(spark, store(spark, tmp_path / "in", NETWORK | changes)).where("table_name = 'routes'").collect()
    assert {(r.quarter.month, r.row_count, r.key_mark) for r in found} == {(1, 3, 4), (4, 1, 4)}
    for name in ("routes", "route_data"):
        assert len(list((tmp_path / "quarters").rglob(f"{name}.parquet"))) == 2


@pytest.mark.parametrize("few", [0, 100])
def test_every_part_file_is_checked(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(tables, "FEW_FILES", few)
    for name in ("routes", "staff_changes", "station_requests"):
        path = f"{tmp_path}/{name}.parquet"
        spark.createDataFrame([], tables.schema_of(name)).repartition(1).write.parquet(path)
        for _ in range(3):
            spark.createDataFrame([], tables.schema_of(name)).repartition(1).write.mode("append").parquet(path)
        assert tables.load_table(spark, str(tmp_path), name).count() == 0
        first = tables.schema_of(name).fields[0].name
        spark.createDataFrame([], tables.schema_of(name)).drop(first).repartition(1).write.mode("append").parquet(path)
        with pytest.raises(tables.SchemaMismatch, match=first):
            tables.load_table(spark, str(tmp_path), name)
