"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the stored Parquet tables of ``base`` with their declared
schemas, runs one operation of the library and returns the result as a lazy
DataFrame. Jobs that change data also write their output tables under the
session's shared folder (``spark.checkpoint.dir``), each run into a fresh
directory, so a job never overwrites what it reads.

Jobs with a parameter ``out`` write a whole snapshot there. It can be the
``base`` of the next job, which then takes its change inputs from ``inputs``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.model import CHANGE_INPUTS, TABLES
from railspark.plans import (
    deletes, entries, generate, integrity, journeys, lookup_names, marks, rebuild, reports, route_changes, snapshots, staff, stations_changes,
    timetable,
)
from railspark.session import materialize, new_output_dir
from railspark.streaming import feeds
from railspark.sources.tables import (
    conform,
    load_change_input,
    load_table,
    load_tables,
    recreate_tables,
    row_counts,
    table_parts,
    table_path,
    write_clustered,
    write_snapshot,
)


def _t(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return list(load_tables(spark, base, names).values())


# Reads and reports ---------------------------------------------------------


def load_snapshot(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the eight tables strictly, write them with their key marks as the snapshot ``out``, count rows."""
    out = snapshots.follow_snapshot(spark, base, out or new_output_dir(spark, "snapshot"), replaced=load_tables(spark, base))
    return row_counts(spark, load_tables(spark, out))


def load_change_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct first-column ids of the four change inputs."""
    parts = []
    for name, schema in CHANGE_INPUTS.items():
        df = load_change_input(spark, base, name)
        first = schema.fields[0].name
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(first).alias("distinct_ids"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_ids")
        )
    return reduce(DataFrame.unionByName, parts)


def browse_table(
    spark: SparkSession,
    base: str,
    search_column: str = "full_name",
    term: str = "",
    sort_column: str = "inn",
    descending: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """The table browser on staff."""
    (staff,) = _t(spark, base, "staff")
    return reports.browse(staff, ["inn"], search_column, term, sort_column, descending, collation)


def browse(
    spark: SparkSession,
    base: str,
    table: str = "stations",
    search_column: str | None = None,
    term: str = "",
    sort_column: str | None = None,
    descending: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """The table browser on any of the eight tables; sorts on the first column by default."""
    (df,) = _t(spark, base, table)
    return reports.browse(df, list(TABLES[table].key), search_column, term, sort_column, descending, collation)


def browse_routes(
    spark: SparkSession,
    base: str,
    search_column: str = "route_id",
    term: str = "",
    sort_column: str = "route_id",
    descending: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """The table browser on routes."""
    (routes,) = _t(spark, base, "routes")
    return reports.browse(routes, ["route_id"], search_column, term, sort_column, descending, collation)


def trains_per_station(spark: SparkSession, base: str, term: str = "", descending: bool = True) -> DataFrame:
    """Trains per station name, zero for names without trains, sorted by the count."""
    stations, trains = _t(spark, base, "stations", "trains")
    return reports.trains_per_station(stations, trains, term, descending)


def staff_by_position(spark: SparkSession, base: str, term: str = "", descending: bool = True) -> DataFrame:
    """Staff per station name and position name, sorted by the count."""
    stations, staff, positions = _t(spark, base, "stations", "staff", "positions")
    return reports.staff_by_position(stations, staff, positions, term, descending)


def routes_per_departure(spark: SparkSession, base: str, term: str = "", descending: bool = True) -> DataFrame:
    """Routes per departure station name, sorted by the count."""
    stations, routes = _t(spark, base, "stations", "routes")
    return reports.routes_per_departure(stations, routes, term, descending)


def stops_per_station(spark: SparkSession, base: str, term: str = "", descending: bool = True) -> DataFrame:
    """Stops per station name over the stops table, sorted by the count."""
    stations, route_data = _t(spark, base, "stations", "route_data")
    return reports.stops_per_station(stations, route_data, term, descending)


def known_address_stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose address is neither NULL nor the placeholder."""
    (stations,) = _t(spark, base, "stations")
    return reports.known_address_stations(stations)


def station_train_stats(spark: SparkSession, base: str) -> DataFrame:
    """Station names with two or more trains."""
    stations, trains = _t(spark, base, "stations", "trains")
    return reports.station_train_stats(stations, trains)


# Integrity -----------------------------------------------------------------


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Rows leaving a required column NULL."""
    return integrity.check_not_null(load_tables(spark, base))


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """Key values held by more than one row."""
    return integrity.check_primary_key(load_tables(spark, base))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Rows sharing a value of a unique column."""
    return integrity.check_unique(load_tables(spark, base, ["stations", "train_types", "positions", "crews"]))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose reference finds no parent."""
    return integrity.check_foreign_keys(load_tables(spark, base))


def check_row_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rows failing one of the four row checks."""
    return integrity.check_row_rules(load_tables(spark, base, ["stations", "staff", "routes", "route_data"]))


def check_max_length(spark: SparkSession, base: str) -> DataFrame:
    """Text values over their length limit."""
    names = [n for n in TABLES if TABLES[n].max_length]
    return integrity.check_max_length(load_tables(spark, base, names))


def check_delete_restrict(spark: SparkSession, base: str) -> DataFrame:
    """For each delete request, the references that still hold its key."""
    return integrity.check_delete_restrict(
        load_change_input(spark, base, "delete_requests"), load_tables(spark, base)
    )


def validate_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """All violations of the stored tables, written as a table and read back."""
    v = integrity.validate_snapshot(load_tables(spark, base))
    path = new_output_dir(spark, "violations")
    v.write.parquet(path)
    return spark.read.parquet(path)


def quarantine_invalid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Write clean and quarantined copies of each table; report the two counts."""
    tables = load_tables(spark, base)
    out = new_output_dir(spark, "quarantine")
    vpath = f"{out}/violations"
    integrity.validate_snapshot(tables).write.parquet(vpath)
    violations = spark.read.parquet(vpath)
    parts = []
    for name, (kept, bad) in integrity.quarantine(tables, violations).items():
        kept.write.parquet(f"{out}/clean/{name}.parquet")
        bad.write.parquet(f"{out}/quarantined/{name}.parquet")
        k = spark.read.parquet(f"{out}/clean/{name}.parquet").select(F.lit(1).alias("_k"), F.lit(0).alias("_q"))
        q = spark.read.parquet(f"{out}/quarantined/{name}.parquet").select(F.lit(0).alias("_k"), F.lit(1).alias("_q"))
        parts.append(
            k.unionByName(q).agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("kept_rows"),
                F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("quarantined_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Staff counters and the staff change feed ------------------------------------


def staff_count_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Net staff-count change per station from the staff feed."""
    return staff.staff_count_deltas(load_change_input(spark, base, "staff_changes"))


def maintain_staff_count(spark: SparkSession, base: str) -> DataFrame:
    """Add the feed's net deltas to the stored counters and write stations."""
    (stations,) = _t(spark, base, "stations")
    deltas = staff.staff_count_deltas(load_change_input(spark, base, "staff_changes"))
    return _write_counted(spark, staff.apply_deltas(stations, deltas), "maintained_stations")


def _write_counted(spark: SparkSession, stations: DataFrame, job: str) -> DataFrame:
    path = table_path(new_output_dir(spark, job), "stations")
    conform(stations, "stations").write.parquet(path)
    return spark.read.parquet(path).select("station_id", "staff_count")


def recount_staff_count(spark: SparkSession, base: str) -> DataFrame:
    """Recompute counters from staff and write stations with them."""
    counted = staff.recount_staff_count(*_t(spark, base, "stations", "staff"))
    return _write_counted(spark, counted, "recounted_stations").select("station_id", F.col("staff_count").cast("bigint"))


def staff_count_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stations whose stored counter differs from the staff listed there."""
    stations, staff_t = _t(spark, base, "stations", "staff")
    return staff.staff_count_drift(stations, staff_t)


def merge_staff_changes(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the feed into staff by inn and write the merged table."""
    (staff_t,) = _t(spark, base, "staff")
    merged = staff.merge_staff_changes(staff_t, load_change_input(spark, base, "staff_changes"))
    path = f"{new_output_dir(spark, 'merged_staff')}/staff.parquet"
    conform(merged, "staff").write.parquet(path)
    return spark.read.parquet(path)


def apply_staff_batches_all_or_nothing(spark: SparkSession, base: str) -> DataFrame:
    """Apply the feed per arrival day, all or nothing; write staff after accepted days."""
    staff_t, stations, positions, crews = _t(spark, base, "staff", "stations", "positions", "crews")
    changes = load_change_input(spark, base, "staff_changes")
    out = new_output_dir(spark, "staff_batches")
    days, merged = staff.daily_batches(staff_t, changes, stations, positions, crews)
    days.write.parquet(f"{out}/batches.parquet")
    conform(merged, "staff").write.parquet(f"{out}/staff.parquet")
    return spark.read.parquet(f"{out}/batches.parquet")


def validate_staff_changes(spark: SparkSession, base: str) -> DataFrame:
    """Problems of the feed; flagged change rows are written to a quarantine."""
    changes = load_change_input(spark, base, "staff_changes")
    out = new_output_dir(spark, "staff_change_checks")
    problems = staff.validate_staff_changes(changes)
    problems.write.parquet(f"{out}/problems.parquet")
    found = spark.read.parquet(f"{out}/problems.parquet")
    # At most seven kinds of problem per change, so the per-change list stays small.
    flagged = found.groupBy("change_id").agg(F.array_sort(F.collect_set("problem")).alias("problems"))
    changes.join(flagged, "change_id").write.parquet(f"{out}/quarantine.parquet")
    return found


# Station requests ----------------------------------------------------------------


def insert_stations_with_defaults(spark: SparkSession, base: str) -> DataFrame:
    """New stations from requests, blanks taking the defaults, with new ids."""
    (stations,) = _t(spark, base, "stations")
    return stations_changes.insert_with_defaults(stations, load_change_input(spark, base, "station_requests"))


def insert_stations_skip_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """New stations from requests, skipping repeated taxpayer numbers."""
    (stations,) = _t(spark, base, "stations")
    return stations_changes.insert_skip_conflicts(stations, load_change_input(spark, base, "station_requests"))


def _register(spark: SparkSession, base: str, out: str | None, inputs: str | None) -> str:
    """Writes the outcomes, and the snapshot with the new stations and trains added."""
    stations, trains, train_types = _t(spark, base, "stations", "trains", "train_types")
    requests, known = load_change_input(spark, inputs or base, "station_requests"), snapshots.key_marks(spark, base, ["stations", "trains"])
    outcomes, new_stations, new_trains = stations_changes.register_with_trains(stations, trains, train_types, requests, known)
    out = out or new_output_dir(spark, "registered")
    outcomes.write.parquet(f"{out}/outcomes.parquet")
    return snapshots.follow_snapshot(spark, base, out, added={"stations": new_stations, "trains": new_trains})


def register_stations_with_trains(spark: SparkSession, base: str, out: str | None = None, inputs: str | None = None) -> DataFrame:
    """Register stations with their trains; add them to the tables."""
    return spark.read.parquet(f"{_register(spark, base, out, inputs)}/outcomes.parquet")


def trains_per_station_after_registration(spark: SparkSession, base: str) -> DataFrame:
    """Trains per station name after registering the requested stations and trains."""
    return trains_per_station(spark, _register(spark, base, None, None))


# Route edits -----------------------------------------------------------------------


def _route_lookups(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {n: load_table(spark, base, n) for n in ("stations", "trains", "crews")}


def coerce_route_edit_text(spark: SparkSession, base: str) -> DataFrame:
    """The route form's text read as ids and times, naming unreadable fields."""
    return route_changes.coerce_edits(load_change_input(spark, base, "route_edits"))


def insert_routes_with_keys(spark: SparkSession, base: str, out: str | None = None, inputs: str | None = None) -> DataFrame:
    """Accepted inserts with new ids; they are added to the routes, and the key mark rises."""
    (routes,) = _t(spark, base, "routes")
    edits = load_change_input(spark, inputs or base, "route_edits")
    out, mark = out or new_output_dir(spark, "inserted_routes"), snapshots.key_marks(spark, base, ["routes"])["routes"]
    route_changes.insert_routes(edits, routes, _route_lookups(spark, base), mark).write.parquet(f"{out}/inserted.parquet")
    inserted = spark.read.parquet(f"{out}/inserted.parquet")
    snapshots.follow_snapshot(spark, base, out, added={"routes": inserted.drop("edit_id")})
    return inserted


def update_routes_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Routes patched by the form's updates; writes the patched table."""
    (routes,) = _t(spark, base, "routes")
    patched = route_changes.patch_routes(load_change_input(spark, base, "route_edits"), routes)
    path = f"{new_output_dir(spark, 'patched_routes')}/routes.parquet"
    conform(patched, "routes").write.parquet(path)
    return spark.read.parquet(path)


def delete_routes_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Routes deleted by the form with their stops; writes both tables."""
    routes, route_data = _t(spark, base, "routes", "route_data")
    edits = load_change_input(spark, base, "route_edits")
    report, rest, stops = route_changes.delete_routes(edits, routes, route_data)
    out = new_output_dir(spark, "deleted_routes")
    report.write.parquet(f"{out}/report.parquet")
    rest.write.parquet(f"{out}/routes.parquet")
    stops.write.parquet(f"{out}/route_data.parquet")
    return spark.read.parquet(f"{out}/report.parquet")


def _apply_route_edits(spark: SparkSession, base: str, out: str | None, inputs: str | None) -> str:
    routes, route_data = _t(spark, base, "routes", "route_data")
    edits, mark = load_change_input(spark, inputs or base, "route_edits"), snapshots.key_marks(spark, base, ["routes"])["routes"]
    outcomes, routes, route_data, mark = route_changes.apply_edits(edits, routes, route_data, _route_lookups(spark, base), mark)
    out = out or new_output_dir(spark, "route_edits")
    outcomes.write.parquet(f"{out}/outcomes.parquet")
    return snapshots.follow_snapshot(spark, base, out, replaced={"routes": routes, "route_data": route_data}, marks={"routes": mark})


def apply_route_edits(spark: SparkSession, base: str, out: str | None = None, inputs: str | None = None) -> DataFrame:
    """Apply the route form's edits in entry order; write routes and stops."""
    return spark.read.parquet(f"{_apply_route_edits(spark, base, out, inputs)}/outcomes.parquet")


def departures_after_edits(spark: SparkSession, base: str) -> DataFrame:
    """Routes per departure station name after applying the route form's edits."""
    return routes_per_departure(spark, _apply_route_edits(spark, base, None, None))


# Deletes, marks and truncation -------------------------------------------------------


def lookup_requested_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows named by each delete request's key."""
    parsed = deletes.parse_requests(load_change_input(spark, base, "delete_requests"))
    return deletes.matched_rows(parsed, load_tables(spark, base))


def apply_delete_requests(spark: SparkSession, base: str, out: str | None = None, inputs: str | None = None) -> DataFrame:
    """Judge and apply delete requests; write the tables without deleted rows."""
    tables, out = load_tables(spark, base), out or new_output_dir(spark, "delete_requests")
    deletes.judge_requests(load_change_input(spark, inputs or base, "delete_requests"), tables).write.parquet(f"{out}/judged.parquet")
    judged = spark.read.parquet(f"{out}/judged.parquet")
    snapshots.follow_snapshot(spark, base, out, replaced=deletes.apply_deletes(judged, tables, deletes.changed_tables(judged)))
    return judged.select("request_id", "outcome", "rows_removed")


def resync_key_marks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Set each key mark to the table's largest id; the marks are stored with the snapshot ``out`` of the same tables."""
    out = out or new_output_dir(spark, "marks")
    found = marks.next_ids(load_tables(spark, base, marks.generated_key_tables())).collect()
    snapshots.write_manifest(spark, out, table_parts(spark, base, TABLES), {r.table_name: r.next_id for r in found})
    return spark.read.parquet(table_path(out, "manifest")).where("next_id IS NOT NULL").select("table_name", "next_id")


def truncate_cascade(spark: SparkSession, base: str, names: tuple[str, ...] = ("crews",)) -> DataFrame:
    """Empty the named tables and all that reference them; write the tables."""
    after, report = marks.truncate(load_tables(spark, base), set(names))
    out = new_output_dir(spark, "truncated")
    write_snapshot(after, out)
    report.write.parquet(f"{out}/_report.parquet")
    return spark.read.parquet(f"{out}/_report.parquet")


# Streams -----------------------------------------------------------------------------


def staff_count_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Counters kept current over the staff feed read as a stream."""
    (stations,) = _t(spark, base, "stations")
    root = new_output_dir(spark, "staff_count_stream")
    feeds.staff_count_stream(spark, stations, table_path(base, "staff_changes"), root, max_files)
    return feeds.latest_counts(spark, stations, root)


def merge_staff_changes_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Staff upserted from the feed read as a stream."""
    (staff_t,) = _t(spark, base, "staff")
    root = new_output_dir(spark, "staff_merge_stream")
    feeds.merge_staff_stream(spark, staff_t, table_path(base, "staff_changes"), root, max_files)
    return feeds.latest_staff(spark, staff_t, root)


def apply_route_edits_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Route edits applied as they arrive; outcomes of every committed batch."""
    routes, route_data = _t(spark, base, "routes", "route_data")
    root = new_output_dir(spark, "route_edits_stream")
    feeds.route_edits_stream(
        spark, routes, route_data, _route_lookups(spark, base), table_path(base, "route_edits"), root, max_files
    )
    outcomes, _, _ = feeds.route_stream_results(spark, root, route_data)
    return outcomes


# Layout and synthetic data -------------------------------------------------------------


def write_clustered_tables(spark: SparkSession, base: str) -> DataFrame:
    """Copies of trains and staff laid out by station and routes by departure time."""
    trains, staff_t, routes = _t(spark, base, "trains", "staff", "routes")
    out = new_output_dir(spark, "clustered")
    write_clustered(trains, "station_id", "train_id", table_path(out, "trains"))
    write_clustered(staff_t, "station_id", "inn", table_path(out, "staff"))
    write_clustered(routes, "departure_time", "route_id", table_path(out, "routes"))
    return load_table(spark, out, "routes")


def _count(spark: SparkSession, base: str, name: str) -> int:
    return load_table(spark, base, name).count()


def generate_trains(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """``n`` generated trains (as many as ``base`` stores by default), at random stations and types."""
    c = {t: _count(spark, base, t) for t in ("trains", "stations", "train_types")}
    return generate.generate_trains(spark, c["trains"] if n is None else n, c["stations"], c["train_types"])


def generate_staff(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """``n`` generated staff, as many as ``base`` stores by default."""
    c = {t: _count(spark, base, t) for t in ("staff", "stations", "positions", "crews")}
    return generate.generate_staff(spark, c["staff"] if n is None else n, c["stations"], c["positions"], c["crews"])


def generate_routes(spark: SparkSession, base: str, base_time: dt.datetime | None = None, n: int | None = None) -> DataFrame:
    """``n`` generated hourly routes, as many as ``base`` stores by default."""
    c = {t: _count(spark, base, t) for t in ("routes", "stations", "trains", "crews")}
    b = base_time or generate.read_clock(spark)
    return generate.generate_routes(spark, b, c["routes"] if n is None else n, c["stations"], c["trains"], c["crews"])


def generate_stops(spark: SparkSession, base: str, base_time: dt.datetime | None = None, n: int | None = None) -> DataFrame:
    """A generated first stop for routes 1 to ``n``, as many as ``base`` stores by default."""
    c = {t: _count(spark, base, t) for t in ("routes", "stations")}
    b = base_time or generate.read_clock(spark)
    return generate.generate_stops(spark, b, c["routes"] if n is None else n, c["stations"])


def seed_database(spark: SparkSession, base: str, base_time: dt.datetime | None = None) -> DataFrame:
    """Recreate the eight tables with only the seed network; report row counts.

    The stored tables' schemas are checked, their rows are never read. The
    new tables and the station key mark are written to a fresh folder.
    """
    for name in TABLES:
        load_table(spark, base, name)
    out = new_output_dir(spark, "seed")
    recreate_tables(spark, out)
    write_snapshot(generate.seed_tables(spark, base_time or generate.read_clock(spark)), out, mode="overwrite")
    seeded = load_tables(spark, out)
    marks.next_ids({"stations": seeded["stations"]}).write.parquet(f"{out}/_marks.parquet")
    return row_counts(spark, seeded)


def staff_by_position_after_changes(spark: SparkSession, base: str) -> DataFrame:
    """Report 2 on the staff table left by merging the change feed."""
    stations, positions = _t(spark, base, "stations", "positions")
    merged = merge_staff_changes(spark, base)
    return reports.staff_by_position(stations, merged, positions)


def staff_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions of every person's row through the change feed."""
    (staff_t,) = _t(spark, base, "staff")
    return staff.staff_history(staff_t, load_change_input(spark, base, "staff_changes"))


def route_crew_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Routes that depart while their crew is still on its previous route."""
    return timetable.route_crew_overlaps(*_t(spark, base, "routes"))


def station_peak_load(spark: SparkSession, base: str) -> DataFrame:
    """The most trains at each station at once, and since when."""
    return timetable.station_peak_load(*_t(spark, base, "route_data"))


def station_timetable(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals and departures of every station."""
    return timetable.station_timetable(*_t(spark, base, "routes", "route_data", "stations", "trains", "train_types"))


def earliest_arrivals(
    spark: SparkSession, base: str, start_station: int = 7, start_time: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """When a passenger leaving ``start_station`` at ``start_time`` can be at every other station."""
    return journeys.earliest_arrivals(*_t(spark, base, "routes", "route_data"), start_station, start_time)


def merge_repeated_lookup_names(spark: SparkSession, base: str) -> DataFrame:
    """Keep one row per name in the lookup tables; write them and the tables that refer to them."""
    tables = load_tables(spark, base, lookup_names.TABLES_INVOLVED)
    merges = materialize(lookup_names.repeated_names(tables), "repeated_names")
    moved = materialize(lookup_names.moved_references(tables, merges), "moved_references")
    write_snapshot(lookup_names.merge_names(tables, merges), new_output_dir(spark, "merged_names"))
    return moved


def rebuild_valid_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Load the stored rows anew under all rules; write the loaded and the rejected rows."""
    out = new_output_dir(spark, "rebuilt")
    loaded, counts = {}, []
    for name in rebuild.LOAD_ORDER:
        (stored,) = _t(spark, base, name)
        good, rejected = rebuild.load_valid_rows(name, stored, loaded)
        write_snapshot({name: good}, out)
        rejected.write.parquet(table_path(f"{out}/rejected", name))
        loaded[name] = load_table(spark, out, name)
        kept, bad = loaded[name].count(), spark.read.parquet(table_path(f"{out}/rejected", name)).count()
        counts.append((name, kept, stored.count() - kept - bad, bad))
    return spark.createDataFrame(counts, "table_name string, loaded_rows bigint, skipped_rows bigint, rejected_rows bigint")


def apply_form_entries(spark: SparkSession, base: str) -> DataFrame:
    """Add requested stations, then add, edit and delete staff by the change feed, one entry at a time; write both tables."""
    t = load_tables(spark, base, ["stations", "staff", "positions", "crews"])
    out = new_output_dir(spark, "form_entries")
    typed = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("name", "inn", "address")]
    requests = load_change_input(spark, base, "station_requests").select(
        F.col("request_id").alias("entry_id"), *typed, F.lit(None).cast("int").alias("staff_count")
    )
    station_outcomes, added = entries.add_rows("stations", requests, t)
    write_snapshot({"stations": t["stations"].unionByName(added)}, out)
    t["stations"] = load_table(spark, out, "stations")

    action = F.create_map(*map(F.lit, ("INSERT", "add", "UPDATE", "edit", "DELETE", "delete")))[F.col("op")]
    columns = [F.col(f"after.{c}").alias(c) for c in TABLES["staff"].columns if c != "inn"]
    inn = F.when(F.col("op") == "INSERT", F.col("after.inn")).otherwise(F.col("before.inn")).alias("inn")
    changes = staff.distinct_changes(load_change_input(spark, base, "staff_changes"))
    changes = changes.select(F.col("change_id").alias("entry_id"), action.alias("action"), inn, *columns).where("action IS NOT NULL")
    staff_outcomes, after = entries.change_rows("staff", changes, t)
    write_snapshot(after, out)
    outcomes = {"stations": station_outcomes, "staff": staff_outcomes}
    return reduce(DataFrame.unionByName, [df.select(F.lit(n).alias("table_name"), "*") for n, df in outcomes.items()])


def _take_in(spark: SparkSession, base: str, inputs: dict[str, DataFrame], out: str) -> str:
    """Take in registrations, the staff feed, route edits and delete requests, and recount staff.

    Each step works on the tables that the one before left. Routes and stops are
    written once, after the deletes. Returns the last snapshot's folder.
    """
    t, known = load_tables(spark, base), snapshots.key_marks(spark, base)
    _, stations, trains = stations_changes.register_with_trains(
        t["stations"], t["trains"], t["train_types"], inputs["station_requests"], known
    )
    merged = staff.merge_staff_changes(t["staff"], inputs["staff_changes"])
    now = snapshots.follow_snapshot(spark, base, f"{out}/entered", {"stations": stations, "trains": trains}, {"staff": merged}, known)

    t = load_tables(spark, now)
    lookups = {n: t[n] for n in ("stations", "trains", "crews")}
    edits = inputs["route_edits"]
    _, t["routes"], t["route_data"], mark = route_changes.apply_edits(edits, t["routes"], t["route_data"], lookups, known["routes"])

    judged = materialize(deletes.judge_requests(inputs["delete_requests"], t), "judged_deletes")
    left = deletes.apply_deletes(judged, t, deletes.changed_tables(judged) | {"routes", "route_data"})
    left["stations"] = staff.recount_staff_count(left.get("stations", t["stations"]), left.get("staff", t["staff"]))
    return snapshots.follow_snapshot(spark, now, f"{out}/tables", replaced=left, marks={"routes": mark})


def apply_all_changes(spark: SparkSession, base: str) -> DataFrame:
    """Take in all change inputs, recount staff and check the result; write tables and violations."""
    out = new_output_dir(spark, "all_changes")
    after = load_tables(spark, _take_in(spark, base, {n: load_change_input(spark, base, n) for n in CHANGE_INPUTS}, out))
    integrity.validate_snapshot(after).write.parquet(f"{out}/violations.parquet")
    found = spark.read.parquet(f"{out}/violations.parquet").groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    before = row_counts(spark, load_tables(spark, base)).withColumnRenamed("row_count", "rows_before")
    counts = row_counts(spark, after).withColumnRenamed("row_count", "rows_after")
    return before.join(counts, "table_name").join(found, "table_name", "left").fillna(0, "violations")


def apply_changes_by_quarter(spark: SparkSession, base: str) -> DataFrame:
    """Take in the change inputs quarter by quarter, each from the snapshot and key marks that the quarter before left.

    Inputs belong to the quarter in which they were made; those without a time are left out.
    """
    times = {"staff_changes": "changed_at", "station_requests": "submitted_at", "route_edits": "edited_at", "delete_requests": "requested_at"}
    quarter = {n: F.trunc(F.col(c).cast("date"), "quarter") for n, c in times.items()}
    inputs = {n: load_change_input(spark, base, n) for n in times}
    quarters = reduce(DataFrame.union, [df.select(quarter[n].alias("q")) for n, df in inputs.items()]).where("q IS NOT NULL").distinct()
    now, out, reports_ = base, new_output_dir(spark, "quarters"), []
    for (day,) in quarters.orderBy("q").collect():  # a row per quarter
        now = _take_in(spark, now, {n: df.where(quarter[n] == F.lit(day)) for n, df in inputs.items()}, f"{out}/{day}")
        known = spark.read.parquet(table_path(now, "manifest")).select("table_name", (F.col("next_id") - 1).alias("key_mark"))
        reports_.append(row_counts(spark, load_tables(spark, now)).join(known, "table_name").select(F.lit(day).alias("quarter"), "table_name", "row_count", "key_mark"))
    if not reports_:
        return spark.createDataFrame([], "quarter date, table_name string, row_count bigint, key_mark bigint")
    return reduce(DataFrame.union, reports_)


def stop_numbering_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Routes whose stop numbers are not 1..n without gaps or repeats."""
    (route_data,) = _t(spark, base, "route_data")
    return reports.stop_numbering_gaps(route_data)


def departures_by_day(spark: SparkSession, base: str, term: str = "") -> DataFrame:
    """Routes per departure station name and day of departure."""
    stations, routes = _t(spark, base, "stations", "routes")
    return reports.departures_by_day(stations, routes, term)


def stops_outside_route_times(spark: SparkSession, base: str) -> DataFrame:
    """Stops whose times fall outside their route's departure and arrival."""
    routes, route_data = _t(spark, base, "routes", "route_data")
    return reports.stops_outside_route_times(routes, route_data)
