"""Results that do not depend on partitioning, and plans that stay distributed."""

import contextlib
import datetime as dt
import io

import pytest

from railspark import jobs
from railspark.model import schema_of
from railspark.operators import keys
from railspark.plans import journeys, timetable
from tests.conftest import data_dir, norm_rows

JOBS = [
    jobs.trains_per_station,
    jobs.staff_by_position,
    jobs.validate_snapshot,
    jobs.merge_staff_changes,
    jobs.staff_count_deltas,
    jobs.register_stations_with_trains,
    jobs.apply_route_edits,
    jobs.apply_delete_requests,
    jobs.browse_table,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_partition_count(spark, job):
    base = data_dir("odd")
    results = []
    for n in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(norm_rows(job(spark, base).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


PLANNED = [
    jobs.trains_per_station,
    jobs.staff_by_position,
    jobs.routes_per_departure,
    jobs.stops_per_station,
    jobs.station_train_stats,
    jobs.check_foreign_keys,
    jobs.check_primary_key,
    jobs.check_unique,
    jobs.staff_count_deltas,
    jobs.merge_staff_changes,
    jobs.recount_staff_count,
    jobs.departures_by_day,
]


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_plans_hold_no_python_and_no_single_partition_step(spark, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, data_dir("sf0.01")).explain("formatted")
    plan = buf.getvalue()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    assert "Scan parquet" in plan


def test_station_loads_are_summed_in_more_tasks_as_stops_grow(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 10)
    used = []
    monkeypatch.setattr(timetable, "running_offsets", lambda *args: used.append(keys.running_offsets(*args)) or used[0])
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    stops = spark.createDataFrame([(i, 1, i % 3, at(i % 9), at(i % 9 + 2)) for i in range(90)], schema_of("route_data"))
    found = {tuple(r) for r in timetable.station_peak_load(stops).collect()}
    assert found == {(k, 10, at(k)) for k in range(3)}
    assert used[0].rdd.getNumPartitions() == 18


def test_calls_are_dealt_over_more_tasks_as_routes_grow(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_ROWS", 10)
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    routes = spark.createDataFrame([(i, 1, 1, 1, 2, at(1), at(5), None) for i in range(90)], schema_of("routes"))
    stops = spark.createDataFrame([(i, 1, 3, at(2), at(3)) for i in range(90)], schema_of("route_data"))
    calls = journeys.route_calls(routes, stops)
    assert calls.count() == 270 and calls.rdd.getNumPartitions() == 27
