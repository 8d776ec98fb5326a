"""The read API: the table browser, the three count reports and the two views.

Reports group by station *name*, not id, so namesakes merge. Every report
first counts the large child table per parent id (a partial aggregate that
shuffles at most one row per id and task), then attaches names from the
bounded ``stations`` lookup and folds the per-id counts into per-name totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.functions.expressions import matches_term
from railspark.model import ADDRESS_PLACEHOLDER
from railspark.operators.keys import broadcast_if_small, with_positions


def _filter_term(df: DataFrame, column: str, term: str | None) -> DataFrame:
    cond = matches_term(F.col(column), term)
    return df if cond is None else df.where(cond)


def _count_order(count_col: str, descending: bool, *ties: str) -> list[Column]:
    c = F.col(count_col)
    return [c.desc() if descending else c.asc()] + [F.col(t).asc() for t in ties]


def sort_key(column: str, descending: bool, collation: str | None = None) -> Column:
    """Typed sort on one column: NULLs last ascending and first descending.

    ``collation`` (for example ``"UNICODE_CI"`` or ``"ru"``) orders a text
    column by that collation instead of binary order; searches never use it.
    """
    c = F.col(column)
    if collation is not None:
        c = F.collate(c, collation)
    return c.desc_nulls_first() if descending else c.asc_nulls_last()


def browse(
    df: DataFrame,
    key: list[str],
    search_column: str | None = None,
    term: str | None = "",
    sort_column: str | None = None,
    descending: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Rows matching ``term`` on the text of ``search_column``, sorted, with ``row_pos``.

    The sort is one range shuffle; positions are then assigned per partition
    from a checkpointed copy, so no task ever holds the whole table.
    """
    out = df
    if search_column is not None:
        out = _filter_term(out, search_column, term)
    sort_column = sort_column or df.columns[0]
    string_sort = isinstance(df.schema[sort_column].dataType, T.StringType)
    order = [sort_key(sort_column, descending, collation if string_sort else None)]
    order += [F.col(k).asc_nulls_last() for k in key]
    return with_positions(out.orderBy(*order), "row_pos")


def stations_matching(stations: DataFrame, term: str | None) -> DataFrame:
    """``(station_id, station_name)`` of stations whose name matches the term."""
    st = stations.select("station_id", F.col("name").alias("station_name"))
    return _filter_term(st, "station_name", term)


def trains_per_station(
    stations: DataFrame, trains: DataFrame, term: str | None = "", descending: bool = True
) -> DataFrame:
    """Trains per station name; names without trains show 0."""
    st = stations_matching(stations, term)
    per_id = trains.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (
        per_id.join(broadcast_if_small(st), "station_id")
        .groupBy("station_name")
        .agg(F.sum("n").alias("total_trains"))
    )
    names = st.select("station_name").distinct()
    return (
        names.join(per_name, "station_name", "left")
        .select("station_name", F.coalesce("total_trains", F.lit(0)).cast("bigint").alias("total_trains"))
        .orderBy(*_count_order("total_trains", descending, "station_name"))
    )


def _children_per_name(
    stations: DataFrame,
    children: DataFrame,
    child_station_col: str,
    out_col: str,
    term: str | None,
    descending: bool,
) -> DataFrame:
    st = stations_matching(stations, term)
    per_id = children.groupBy(F.col(child_station_col).alias("station_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_id.join(broadcast_if_small(st), "station_id")
        .groupBy("station_name")
        .agg(F.sum("n").cast("bigint").alias(out_col))
        .where(F.col(out_col) > 0)
        .orderBy(*_count_order(out_col, descending, "station_name"))
    )


def routes_per_departure(
    stations: DataFrame, routes: DataFrame, term: str | None = "", descending: bool = True
) -> DataFrame:
    """Routes per departure station name; names without departures are absent."""
    return _children_per_name(
        stations, routes, "departure_station_id", "total_routes", term, descending
    )


def stops_per_station(
    stations: DataFrame, route_data: DataFrame, term: str | None = "", descending: bool = True
) -> DataFrame:
    """Stops per station name over the stops table; names without stops are absent."""
    return _children_per_name(
        stations, route_data, "station_id", "total_stops", term, descending
    )


def staff_by_position(
    stations: DataFrame,
    staff: DataFrame,
    positions: DataFrame,
    term: str | None = "",
    descending: bool = True,
) -> DataFrame:
    """Staff per (station name, position name); pairs without staff are absent."""
    st = stations_matching(stations, term)
    per_pair = staff.groupBy("station_id", "position_id").agg(F.count(F.lit(1)).alias("n"))
    pos = positions.select("position_id", F.col("position_name"))
    return (
        per_pair.join(broadcast_if_small(st), "station_id")
        .join(broadcast_if_small(pos), "position_id")
        .groupBy("station_name", "position_name")
        .agg(F.sum("n").cast("bigint").alias("staff_total"))
        .where(F.col("staff_total") > 0)
        .orderBy(*_count_order("staff_total", descending, "station_name", "position_name"))
    )


def known_address_stations(stations: DataFrame) -> DataFrame:
    """Stations whose address is neither NULL nor the placeholder (exact compare)."""
    return stations.where(F.col("address") != F.lit(ADDRESS_PLACEHOLDER)).select(
        "station_id", "name", "inn", "address"
    )


def station_train_stats(stations: DataFrame, trains: DataFrame) -> DataFrame:
    """Station names holding two or more trains, with the count; no order."""
    per_id = trains.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
    st = stations.select("station_id", F.col("name").alias("station_name"))
    return (
        per_id.join(broadcast_if_small(st), "station_id")
        .groupBy("station_name")
        .agg(F.sum("n").cast("bigint").alias("total_trains"))
        .where(F.col("total_trains") >= 2)
    )


# Oracle SQL for the default parameters (empty term, descending), over views
# named after the tables.
STOPS_PER_STATION_SQL = """
SELECT s.name AS station_name, CAST(COUNT(*) AS BIGINT) AS total_stops
FROM route_data d JOIN stations s ON d.station_id = s.station_id
GROUP BY s.name
"""

KNOWN_ADDRESS_STATIONS_SQL = """
SELECT station_id, name, inn, address FROM stations
WHERE address IS NOT NULL AND address <> 'Адрес не указан'
"""

BROWSED_STAFF_SQL = """
SELECT *, row_number() OVER (ORDER BY inn ASC NULLS LAST) AS row_pos FROM staff
"""

BROWSED_ROUTES_SQL = """
SELECT *, row_number() OVER (ORDER BY route_id ASC NULLS LAST) AS row_pos FROM routes
"""


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register the tables and the two named views as temp views of this snapshot.

    Views are plain functions of the tables, so a new snapshot needs a new
    registration; Catalyst inlines them into any query that reads them.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    known_address_stations(tables["stations"]).createOrReplaceTempView("v_known_address_stations")
    station_train_stats(tables["stations"], tables["trains"]).createOrReplaceTempView("v_station_train_stats")


def stop_numbering_gaps(route_data: DataFrame) -> DataFrame:
    """Routes whose stops are not numbered 1, 2, ..., n without gaps or repeats.

    One grouped aggregate per route: the count of stop rows, of distinct stop
    numbers, and the lowest and highest number. A route is listed when its
    distinct numbers are not exactly 1..highest or a number occurs twice.
    """
    per_route = route_data.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stop_rows"),
        F.count_distinct("stop_number").alias("distinct_numbers"),
        F.min("stop_number").alias("first_number"),
        F.max("stop_number").alias("last_number"),
    )
    gaps = (F.col("first_number") != 1) | (F.col("distinct_numbers") != F.col("last_number"))
    repeats = F.col("stop_rows") != F.col("distinct_numbers")
    return per_route.where(gaps | repeats).select(
        "route_id",
        F.col("stop_rows").cast("bigint"),
        F.col("distinct_numbers").cast("bigint"),
        "first_number",
        "last_number",
    )


def departures_by_day(stations: DataFrame, routes: DataFrame, term: str | None = "") -> DataFrame:
    """Routes per departure station name and calendar day of departure.

    Routes are counted per (departure station id, day) first, then named from
    the bounded stations lookup; namesakes merge as in the other reports.
    Routes without a departure time or with an unknown station are left out.
    """
    st = stations_matching(stations, term)
    per_id_day = (
        routes.where(F.col("departure_time").isNotNull())
        .groupBy(F.col("departure_station_id").alias("station_id"), F.to_date("departure_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_id_day.join(broadcast_if_small(st), "station_id")
        .groupBy("station_name", "day")
        .agg(F.sum("n").cast("bigint").alias("departures"))
        .orderBy("day", "station_name")
    )


STOP_NUMBERING_GAPS_SQL = """
SELECT route_id, CAST(COUNT(*) AS BIGINT) AS stop_rows, CAST(COUNT(DISTINCT stop_number) AS BIGINT) AS distinct_numbers,
  MIN(stop_number) AS first_number, MAX(stop_number) AS last_number
FROM route_data WHERE route_id IS NOT NULL
GROUP BY route_id
HAVING MIN(stop_number) <> 1 OR COUNT(DISTINCT stop_number) <> MAX(stop_number) OR COUNT(*) <> COUNT(DISTINCT stop_number)
"""

DEPARTURES_BY_DAY_SQL = """
SELECT s.name AS station_name, CAST(r.departure_time AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS departures
FROM routes r JOIN stations s ON r.departure_station_id = s.station_id
WHERE r.departure_time IS NOT NULL
GROUP BY s.name, CAST(r.departure_time AS DATE)
"""


def stops_outside_route_times(routes: DataFrame, route_data: DataFrame) -> DataFrame:
    """Stops that arrive before their route departs or leave after it arrives.

    A data-quality report, not a schema rule: NULL times pass, and stops of
    routes that do not exist are left out. Routes are reduced to one row per
    id (copies are exact) before the join on ``route_id``.
    """
    spans = routes.groupBy("route_id").agg(
        F.min("departure_time").alias("route_departure"), F.max("arrival_time").alias("route_arrival")
    )
    early = F.coalesce(F.col("arrival_time") < F.col("route_departure"), F.lit(False))
    late = F.coalesce(F.col("departure_time") > F.col("route_arrival"), F.lit(False))
    return (
        route_data.join(spans, "route_id")
        .where(early | late)
        .select("route_id", "stop_number", "station_id", early.alias("before_departure"), late.alias("after_arrival"))
    )


STOPS_OUTSIDE_ROUTE_TIMES_SQL = """
WITH spans AS (
  SELECT route_id, MIN(departure_time) AS dep, MAX(arrival_time) AS arr FROM routes GROUP BY route_id
)
SELECT d.route_id, d.stop_number, d.station_id,
  COALESCE(d.arrival_time < s.dep, FALSE) AS before_departure,
  COALESCE(d.departure_time > s.arr, FALSE) AS after_arrival
FROM route_data d JOIN spans s ON d.route_id = s.route_id
WHERE COALESCE(d.arrival_time < s.dep, FALSE) OR COALESCE(d.departure_time > s.arr, FALSE)
"""
