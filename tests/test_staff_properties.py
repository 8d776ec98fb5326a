"""Random small staff feeds: the set-based merge and deltas equal a row-by-row model.

The feeds, taxpayer numbers and names are made up for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railspark.model import STAFF, STAFF_CHANGES_SCHEMA
from railspark.plans import staff

INNS = [f"{770000000000 + i}" for i in range(4)]
T0 = dt.datetime(2026, 6, 1)

image = st.one_of(
    st.none(),
    st.tuples(st.sampled_from(INNS), st.integers(1, 3), st.sampled_from(["Иванов И. И.", "Петров П. П."]),
              st.integers(1, 2), st.one_of(st.none(), st.integers(1, 2))),
)
change = st.tuples(st.sampled_from(["INSERT", "UPDATE", "DELETE", "update"]), image, image,
                   st.integers(0, 5), st.booleans())


def _feed(changes):
    rows = []
    for cid, (op, before, after, late, copy) in enumerate(changes, 1):
        row = (cid, op, T0 + dt.timedelta(hours=cid), T0 + dt.timedelta(hours=cid, days=late), before, after)
        rows.append(row)
        if copy:
            rows.append(row[:3] + (row[3] + dt.timedelta(days=1),) + row[4:])
    return rows


def _model(stored, rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[3]):
        first.setdefault(r[0], r)
    table = {s[0]: s for s in stored}
    deltas = {}
    for cid in sorted(first):
        _, op, _, _, b, a = first[cid]
        bs, as_ = (b[1] if b else None), (a[1] if a else None)
        if op == "INSERT" and as_ is not None:
            deltas[as_] = deltas.get(as_, 0) + 1
        if op == "DELETE" and bs is not None:
            deltas[bs] = deltas.get(bs, 0) - 1
        if op == "UPDATE" and bs is not None and as_ is not None and bs != as_:
            deltas[bs] = deltas.get(bs, 0) - 1
            deltas[as_] = deltas.get(as_, 0) + 1
        if op == "DELETE" and b is not None:
            table.pop(b[0], None)
        elif op in ("INSERT", "UPDATE") and a is not None:
            if op == "UPDATE" and b is not None and b[0] != a[0]:
                table.pop(b[0], None)
            table[a[0]] = a
    return table, deltas


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=12))
def test_merge_and_deltas_equal_row_by_row_model(spark, changes):
    stored = [(INNS[0], 1, "Сидоров С. С.", 1, None), (INNS[0], 1, "Сидоров С. С.", 1, None),
              (INNS[1], 2, "Кузнецов К. К.", 2, 1)]
    rows = _feed(changes)
    feed = spark.createDataFrame(rows, STAFF_CHANGES_SCHEMA)
    staff_df = spark.createDataFrame(stored, STAFF.schema)
    want_table, want_deltas = _model(stored, rows)
    got = {r["inn"]: tuple(r) for r in staff.merge_staff_changes(staff_df, feed).collect()}
    assert got == want_table
    got_d = {r["station_id"]: r["delta"] for r in staff.staff_count_deltas(feed).collect()}
    assert got_d == want_deltas
