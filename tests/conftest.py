import os
import tempfile

import duckdb
import pytest

from railspark.session import build_session


def data_dir(name: str) -> str:
    """A folder of the test tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", 8)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="railspark-tests-"))
    yield s


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def norm_rows(rows) -> list:
    def norm(v):
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
