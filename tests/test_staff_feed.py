"""The staff feed: daily all-or-nothing batches against a row-by-row model,
and the two streams against their batch jobs across a stop and a restart."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railspark import jobs
from railspark.model import STAFF_CHANGES_SCHEMA
from railspark.plans import staff
from railspark.sources.tables import load_change_input, load_table
from railspark.streaming import feeds
from tests.conftest import data_dir


def _batches_model(staff_rows, changes, stations, positions, crews):
    first = {}
    for c in changes:
        cur = first.get(c["change_id"])
        if cur is None or c["received_at"] < cur["received_at"]:
            first[c["change_id"]] = c
    days = {}
    for c in first.values():
        days.setdefault(c["received_at"].date(), []).append(c)

    def breaks(img):
        name = img["full_name"]
        return (
            img["inn"] is None or len(img["inn"]) != 12
            or (name is not None and len(name.rstrip(" ")) > 200)
            or img["station_id"] not in stations or img["position_id"] not in positions
            or (img["crew_id"] is not None and img["crew_id"] not in crews)
        )

    table = {r["inn"]: r for r in staff_rows}
    report = {}
    for day in sorted(days):
        batch = sorted(days[day], key=lambda c: c["change_id"])
        ok = not any(c["op"] in ("INSERT", "UPDATE") and c["after"] is not None and breaks(c["after"]) for c in batch)
        report[day] = (len(batch), ok)
        if not ok:
            continue
        for c in batch:
            b, a = c["before"], c["after"]
            if c["op"] == "DELETE" and b is not None and b["inn"] is not None:
                table.pop(b["inn"], None)
            elif c["op"] in ("INSERT", "UPDATE") and a is not None and a["inn"] is not None:
                if c["op"] == "UPDATE" and b is not None and b["inn"] is not None and b["inn"] != a["inn"]:
                    table.pop(b["inn"], None)
                table[a["inn"]] = a
    return report, table


def test_daily_batches_match_row_by_row_model(spark):
    base = data_dir("sf0.01")
    st, stations, positions, crews = (load_table(spark, base, n) for n in ("staff", "stations", "positions", "crews"))
    changes = load_change_input(spark, base, "staff_changes")
    days, merged = staff.daily_batches(st, changes, stations, positions, crews)
    want_days, want_table = _batches_model(
        [r.asDict(recursive=True) for r in st.collect()],
        [r.asDict(recursive=True) for r in changes.collect()],
        {r[0] for r in stations.select("station_id").collect()},
        {r[0] for r in positions.select("position_id").collect()},
        {r[0] for r in crews.select("crew_id").collect()},
    )
    got_days = {r["batch_day"]: (r["changes"], r["accepted"]) for r in days.collect()}
    assert got_days == want_days
    assert any(not ok for _, ok in want_days.values()) and any(ok for _, ok in want_days.values())
    got = {r["inn"]: tuple(r) for r in merged.collect()}
    want = {k: tuple(v[c] for c in ("inn", "station_id", "full_name", "position_id", "crew_id")) for k, v in want_table.items()}
    assert got == want


def _split_feed(spark, changes, landing, parts, run):
    ordered = changes.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "change_id")))
    for k in run:
        ordered.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{landing}/part{k}")


def test_counter_stream_restarts_without_double_counting(spark, tmp_path):
    base = data_dir("sf0.01")
    stations = load_table(spark, base, "stations")
    changes = load_change_input(spark, base, "staff_changes")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    src = landing + "/part*/*.parquet"
    for run in ((1, 2), (3, 4, 5)):
        _split_feed(spark, changes, landing, 5, run)
        feeds.staff_count_stream(spark, stations, src, root, max_files=1)
    got = sorted(map(tuple, feeds.latest_counts(spark, stations, root).collect()), key=repr)
    want = sorted(map(tuple, jobs.maintain_staff_count(spark, base).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("logged", [2, 20])
def test_merge_stream_restarts_and_orders_late_changes(spark, tmp_path, monkeypatch, logged):
    monkeypatch.setattr(feeds, "LOGGED_BATCHES", logged)
    base = data_dir("sf0.01")
    st = load_table(spark, base, "staff")
    changes = load_change_input(spark, base, "staff_changes")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    src = landing + "/part*/*.parquet"
    for run in ((1, 2, 3), (4, 5, 6)):
        _split_feed(spark, changes, landing, 6, run)
        feeds.merge_staff_stream(spark, st, src, root, max_files=1)
    got = sorted(map(tuple, feeds.latest_staff(spark, st, root).collect()), key=repr)
    want = sorted(map(tuple, jobs.merge_staff_changes(spark, base).collect()), key=repr)
    assert got == want
    whole = {p.name for p in (tmp_path / "state" / "state").glob("batch_id=*")}
    assert whole == ({"batch_id=1", "batch_id=3", "batch_id=5"} if logged == 2 else set())


def test_counter_deltas_follow_the_trigger_rule(spark):
    """Made-up changes: insert, transfer, same-station update, delete, a copy and an unknown op."""
    img = "struct<inn:string,station_id:bigint,full_name:string,position_id:bigint,crew_id:bigint>"
    t = dt.datetime(2026, 5, 1)
    rows = [
        (1, "INSERT", t, t, None, ("111111111111", 1, "Ф", 1, None)),
        (2, "UPDATE", t, t, ("111111111111", 1, "Ф", 1, None), ("111111111111", 2, "Ф", 1, None)),
        (3, "UPDATE", t, t, ("111111111111", 2, "Ф", 1, None), ("111111111111", 2, "Г", 1, None)),
        (4, "DELETE", t, t, ("111111111111", 2, "Г", 1, None), None),
        (4, "DELETE", t, t + dt.timedelta(days=1), ("111111111111", 2, "Г", 1, None), None),
        (5, "update", t, t, ("111111111111", 2, "Г", 1, None), ("111111111111", 3, "Г", 1, None)),
    ]
    df = spark.createDataFrame(
        rows, f"change_id long, op string, changed_at timestamp_ntz, received_at timestamp_ntz, before {img}, after {img}"
    )
    got = {r["station_id"]: r["delta"] for r in staff.staff_count_deltas(df).collect()}
    assert got == {1: 0, 2: 0}
    problems = {tuple(r) for r in staff.validate_staff_changes(df).collect()}
    assert problems == {(5, "unknown_op")}


def test_history_matches_changes_applied_one_by_one(spark):
    base = data_dir("sf0.01")
    stored = load_table(spark, base, "staff").where("inn IS NOT NULL").distinct()
    changes = staff.distinct_changes(load_change_input(spark, base, "staff_changes"))
    now = {r.inn: (tuple(r), None) for r in stored.collect()}
    closed = []

    def turn(inn, image, at):
        old = now.get(inn)
        if old and old[0] == image or not old and image is None:
            return
        if old:
            closed.append((*old[0], old[1], at))
            del now[inn]
        if image is not None:
            now[inn] = (image, at)

    for c in changes.orderBy("change_id").collect():
        new, old = c.after and c.after.inn, c.before and c.before.inn
        if c.op == "DELETE" and old is not None:
            turn(old, None, c.changed_at)
        if c.op in ("INSERT", "UPDATE") and new is not None:
            if c.op == "UPDATE" and old not in (None, new):
                turn(old, None, c.changed_at)
            turn(new, tuple(c.after), c.changed_at)
    want = closed + [(*image, since, None) for image, since in now.values()]
    found = jobs.staff_history(spark, base).collect()
    columns = (*staff.STAFF_COLUMNS, "valid_from", "valid_to")
    assert sorted([tuple(r[c] for c in columns) for r in found], key=repr) == sorted(want, key=repr)
    numbers = {}
    for r in found:
        numbers.setdefault(r.inn, []).append(r.version)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in numbers.values()) and max(map(len, numbers.values())) > 1


def test_history_has_a_gap_between_leaving_and_returning(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    clerk, driver = ("770000000001", 1, "A", 2, None), ("770000000001", 1, "A", 3, 5)
    rows = [
        (1, "UPDATE", day(1), day(1), clerk, clerk), (2, "DELETE", day(2), day(9), clerk, None), (4, "UPDATE", day(6), day(6), driver, clerk),
        (3, "INSERT", day(5), day(5), None, driver), (3, "INSERT", day(5), day(7), None, driver), (5, "DELETE", day(8), day(8), None, None),
    ]
    found = staff.staff_history(
        spark.createDataFrame([clerk, clerk], staff.STAFF.schema), spark.createDataFrame(rows, STAFF_CHANGES_SCHEMA)
    ).orderBy("version").collect()
    assert [(r.version, r.position_id, r.valid_from, r.valid_to) for r in found] == [
        (1, 2, None, day(2)), (2, 3, day(5), day(6)), (3, 2, day(6), None)]
