"""The seed network, key marks, truncation and the integrity of an accepted change."""

import datetime as dt

from pyspark.sql import functions as F

from railspark import jobs
from railspark.sources.tables import load_tables
from tests.conftest import data_dir


def test_seed_job_reports_the_seed_sizes(spark):
    got = {r.table_name: r.row_count for r in jobs.seed_database(spark, data_dir("sf0.001")).collect()}
    assert got["staff"] == 300 and got["route_data"] == 100 and len(got) == 8


def test_quarantine_splits_every_row(spark):
    base = data_dir("odd")
    got = {r.table_name: (r.kept_rows, r.quarantined_rows) for r in jobs.quarantine_invalid_rows(spark, base).collect()}
    tables = load_tables(spark, base)
    for name, df in tables.items():
        assert sum(got[name]) == df.count()
    assert got["route_data"][1] > 0


def test_registered_stations_and_trains_keep_the_rules(spark):
    base = data_dir("sf0.01")
    out = jobs.trains_per_station_after_registration(spark, base)
    assert out.count() > 0
    reg = jobs.register_stations_with_trains(spark, base)
    acc = reg.where("accepted")
    ids = [r.station_id for r in acc.orderBy("request_id").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    firsts = acc.orderBy("request_id").collect()
    for a, b in zip(firsts, firsts[1:]):
        assert b.first_train_id == a.first_train_id + a.train_count


def test_a_file_with_other_columns_or_types_is_refused(spark, tmp_path):
    import pytest

    from railspark.sources.tables import SchemaMismatch, load_table

    base = data_dir("sf0.001")
    crews = spark.read.parquet(f"{base}/crews.parquet")
    crews.withColumn("crew_id", F.col("crew_id").cast("int")).write.parquet(str(tmp_path / "a" / "crews.parquet"))
    crews.drop("crew_name").write.parquet(str(tmp_path / "b" / "crews.parquet"))
    for folder in ("a", "b"):
        with pytest.raises(SchemaMismatch):
            load_table(spark, str(tmp_path / folder), "crews")
    assert load_table(spark, base, "crews").count() == crews.count()


def test_clustered_copies_equal_inputs_and_cover_narrow_ranges(spark, tmp_path):
    from railspark.sources.tables import load_table, write_clustered

    base = data_dir("sf0.01")
    for name, col, key in (("trains", "station_id", "train_id"), ("staff", "station_id", "inn"), ("routes", "departure_time", "route_id")):
        df = load_table(spark, base, name)
        path = str(tmp_path / f"{name}.parquet")
        write_clustered(df, col, key, path, partitions=4)
        back = spark.read.parquet(path)
        assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, map(tuple, df.collect())))
        ranges = (
            back.where(F.col(col).isNotNull())
            .groupBy(F.input_file_name().alias("f"))
            .agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
            .orderBy("lo")
            .collect()
        )
        assert len(ranges) > 1
        for a, b in zip(ranges, ranges[1:]):
            assert a.hi <= b.lo
