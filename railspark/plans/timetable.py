"""Timetables, track use and crew plans: who is where, and when.

Orders that run through a busy station or crew are never kept in one task: rows
are dealt into ranges of the order, and each range learns what came before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.operators.keys import broadcast_if_small, partitions_for, running_offsets
from railspark.session import materialize


def route_crew_overlaps(routes: DataFrame) -> DataFrame:
    """Routes that depart before their crew's previous route has arrived.

    The routes of a crew are ordered by departure, then id; copies count once.
    """
    order = ["crew_id", "departure_time", "route_id"]
    row = F.struct(*order, "arrival_time")
    plan = routes.where(F.col("crew_id").isNotNull()).select(*order, "arrival_time").distinct()
    parts = int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(plan.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "crew-plan")
    # The last row of each range is the one before the next range's first: one row per range.
    before = F.lag("last").over(Window.orderBy("_range")).alias("_before")
    lasts = ranged.groupBy("_range").agg(F.max(row).alias("last")).select("_range", before)
    previous = F.coalesce(F.lag(row).over(Window.partitionBy("_range").orderBy(*order)), F.col("_before"))
    return (
        ranged.join(F.broadcast(lasts), "_range")
        .withColumn("_previous", previous)
        .where((F.col("_previous.crew_id") == F.col("crew_id")) & (F.col("_previous.arrival_time") > F.col("departure_time")))
        .select(
            "route_id", "crew_id", "departure_time",
            F.col("_previous.route_id").alias("previous_route_id"), F.col("_previous.arrival_time").alias("previous_arrival_time"),
        )
    )


def station_peak_load(route_data: DataFrame) -> DataFrame:
    """The most trains that stand at each station at once, and since when.

    A stop holds its track from arrival up to, not including, departure. All
    that arrive also leave, so a station's changes add up to zero, and one
    running total over all stations in turn gives each station's own. Tasks
    become more with the table, not larger.
    """
    parts = partitions_for(route_data.sparkSession, 2 * route_data.count())
    stops = route_data.where(F.col("departure_time") > F.col("arrival_time")).repartition(parts, "route_id", "stop_number").distinct()
    moves = F.array(
        F.struct(F.col("arrival_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("departure_time").alias("at"), F.lit(-1).alias("change")),
    )
    moves = stops.select("station_id", F.explode(moves).alias("m")).select("station_id", "m.*").repartition(parts, "station_id", "at")
    moves = moves.groupBy("station_id", "at").agg(F.sum("change").alias("change"))
    loads = running_offsets(moves, ["station_id", "at"], -1, F.col("change"), "before", parts)
    peak = F.min(F.struct((-F.col("before") - F.col("change")).alias("empty"), "at")).alias("peak")
    return loads.groupBy("station_id").agg(peak).select(
        "station_id", (-F.col("peak.empty")).alias("peak_trains"), F.col("peak.at").alias("peak_from")
    )


def _names(table: DataFrame, key: str, name: str) -> DataFrame:
    return table.groupBy(F.col(key).alias("_k")).agg(F.min(name).alias("_name"))


def station_timetable(
    routes: DataFrame, route_data: DataFrame, stations: DataFrame, trains: DataFrame, train_types: DataFrame
) -> DataFrame:
    """Every call of every route with its station, times, train, origin and destination.

    A route calls at its departure station (``start``), at its stops and at its
    arrival station (``end``). Copies count once; a name without a row is NULL.
    """
    station_names = broadcast_if_small(_names(stations, "station_id", "name"))
    type_names = broadcast_if_small(_names(train_types, "train_type_id", "type_name"))

    def named(df: DataFrame, key: Column, names: DataFrame, out: str) -> DataFrame:
        return df.join(names, key == names["_k"], "left").withColumn(out, F.col("_name")).drop("_k", "_name")

    trains = trains.groupBy(F.col("train_id").alias("_train")).agg(F.min(F.struct("name", "train_type_id")).alias("_t"))
    trains = named(trains, F.col("_t.train_type_id"), type_names, "train_type").select("_train", F.col("_t.name").alias("train_name"), "train_type")
    trips = routes.distinct().join(trains, F.col("train_id") == F.col("_train"), "left")
    trips = named(trips, F.col("departure_station_id"), station_names, "from_station")
    trips = named(trips, F.col("arrival_station_id"), station_names, "to_station")

    no_time, about = F.lit(None).cast("timestamp_ntz"), ["train_name", "train_type", "from_station", "to_station"]
    no_stop = F.lit(None).cast("int")

    def call(kind: str, station: str, stop: Column, arrival: Column, departure: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("call"), F.col(station).alias("station_id"), stop.alias("stop_number"),
            arrival.alias("arrival_time"), departure.alias("departure_time"),
        )

    ends = F.array(
        call("start", "departure_station_id", no_stop, no_time, F.col("departure_time")),
        call("end", "arrival_station_id", no_stop, F.col("arrival_time"), no_time),
    )
    stops = route_data.distinct().select(
        "route_id", call("stop", "station_id", F.col("stop_number"), F.col("arrival_time"), F.col("departure_time")).alias("c")
    )
    calls = [trips.select("route_id", F.explode(ends).alias("c"), *about), stops.join(trips.select("route_id", *about), "route_id")]
    calls = named(reduce(DataFrame.unionByName, calls), F.col("c.station_id"), station_names, "station_name")
    return calls.select(
        "c.station_id", "station_name", "route_id", "c.call", "c.stop_number", "c.arrival_time", "c.departure_time", *about
    )


# What the jobs return, over views named after the tables.
ROUTE_CREW_OVERLAPS_SQL = """
WITH r AS (SELECT DISTINCT route_id, crew_id, departure_time, arrival_time FROM routes WHERE crew_id IS NOT NULL),
p AS (
  SELECT route_id, crew_id, departure_time, LAG(route_id) OVER w AS previous_route_id, LAG(arrival_time) OVER w AS previous_arrival_time
  FROM r WINDOW w AS (PARTITION BY crew_id ORDER BY departure_time NULLS FIRST, route_id NULLS FIRST)
)
SELECT * FROM p WHERE previous_arrival_time > departure_time
"""

STATION_PEAK_LOAD_SQL = """
WITH s AS (SELECT DISTINCT * FROM route_data WHERE departure_time > arrival_time),
m AS (SELECT station_id, arrival_time AS t, 1 AS d FROM s UNION ALL SELECT station_id, departure_time, -1 FROM s),
n AS (SELECT station_id, t, SUM(d) AS d FROM m GROUP BY station_id, t),
l AS (SELECT station_id, t, SUM(d) OVER (PARTITION BY station_id ORDER BY t) AS trains FROM n),
k AS (SELECT station_id, t, trains, MAX(trains) OVER (PARTITION BY station_id) AS peak FROM l)
SELECT station_id, CAST(peak AS BIGINT) AS peak_trains, MIN(t) AS peak_from FROM k WHERE trains = peak GROUP BY station_id, peak
"""

STATION_TIMETABLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM routes),
s AS (SELECT station_id, MIN(name) AS name FROM stations GROUP BY station_id),
c AS (
  SELECT departure_station_id AS station_id, route_id, 'start' AS call, NULL AS stop_number, NULL AS arrival_time, departure_time,
    train_id, departure_station_id AS a, arrival_station_id AS b FROM r
  UNION ALL
  SELECT arrival_station_id, route_id, 'end', NULL, arrival_time, NULL, train_id, departure_station_id, arrival_station_id FROM r
  UNION ALL
  SELECT d.station_id, d.route_id, 'stop', d.stop_number, d.arrival_time, d.departure_time, train_id, departure_station_id, arrival_station_id
  FROM (SELECT DISTINCT * FROM route_data) d JOIN r ON d.route_id = r.route_id
)
SELECT c.station_id, s.name AS station_name, c.route_id, c.call, c.stop_number, c.arrival_time, c.departure_time,
  t.name AS train_name, y.type_name AS train_type, f.name AS from_station, g.name AS to_station
FROM c LEFT JOIN s ON c.station_id = s.station_id
  LEFT JOIN (SELECT DISTINCT * FROM trains) t ON c.train_id = t.train_id
  LEFT JOIN (SELECT DISTINCT * FROM train_types) y ON t.train_type_id = y.train_type_id
  LEFT JOIN s f ON c.a = f.station_id LEFT JOIN s g ON c.b = g.station_id
"""
