"""Every job with a SQL statement of what it returns, compared on the stored tables.

DuckDB runs the statement over the same Parquet files; rows are compared as
multisets. Both the regular tables and the odd copy (NULLs, repeated rows and
repeated keys) are used.
"""

import duckdb
import pytest

from railspark import jobs
from railspark.plans import  reports
from railspark.sources import tables
from tests.conftest import data_dir, duck


ORDERED = [
    (jobs.stops_per_station, reports.STOPS_PER_STATION_SQL, "total_stops DESC, station_name"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,order", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_report_order(spark, folder, job, sql, order):
    base = data_dir(folder)
    got = [tuple(r) for r in job(spark, base).collect()]
    want = duck(base).execute(f"SELECT * FROM ({sql}) ORDER BY {order}").fetchall()
    assert got == [tuple(r) for r in want]


@pytest.mark.parametrize("term", ["вокзал", "ВОКЗАЛ", "_а", "ск%й", "1"])
def test_report_terms_match_ilike(spark, term):
    base = data_dir("sf0.01")
    got = [tuple(r) for r in jobs.trains_per_station(spark, base, term=term).collect()]
    matches = lambda name: duckdb.execute("SELECT ? ILIKE '%' || ? || '%' ESCAPE '\\'", [name, term]).fetchone()[0]
    assert got == [tuple(r) for r in jobs.trains_per_station(spark, base).collect() if matches(r[0])]
