"""How soon passengers can be where, changing trains as needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.operators.keys import broadcast_if_small, partitions_for
from railspark.session import materialize, reuse

#: Places of a route's first and last call in the order of its stop numbers, which are 32-bit.
START, END = -(2**40), 2**40


def route_calls(routes: DataFrame, route_data: DataFrame) -> DataFrame:
    """``(route_id, place, station_id, arrival_time, departure_time)`` for every call of every stored route.

    The calls are dealt by route, over more tasks the more there are.
    """
    parts = partitions_for(routes.sparkSession, 2 * routes.count() + route_data.count())
    routes, route_data = (t.repartition(parts, "route_id") for t in (routes, route_data))
    no_time = F.lit(None).cast("timestamp_ntz")
    ends = F.array(
        F.struct(F.lit(START).alias("place"), F.col("departure_station_id").alias("station_id"), no_time.alias("arrival_time"), "departure_time"),
        F.struct(F.lit(END).alias("place"), F.col("arrival_station_id").alias("station_id"), "arrival_time", no_time.alias("departure_time")),
    )
    stops = route_data.join(routes.select("route_id").distinct(), "route_id", "left_semi").select(
        "route_id", F.col("stop_number").cast("bigint").alias("place"), "station_id", "arrival_time", "departure_time"
    )
    return routes.select("route_id", F.explode(ends).alias("c")).select("route_id", "c.*").unionByName(stops).repartition(parts, "route_id").distinct()


def earliest_arrivals(routes: DataFrame, route_data: DataFrame, start_station: int, start_time: dt.datetime) -> DataFrame:
    """``(station_id, arrives_at)`` for every station in reach of ``start_station`` from ``start_time`` on.

    Every round adds one train ride. A ride begins at a call that departs no
    earlier than the passenger is there, and ends at a later call of the route
    that arrives no earlier than that departure. The calls stay dealt by route
    between the rounds, so only the best arrival per station is shuffled.
    """
    calls = reuse(route_calls(routes, route_data))
    start = calls.sparkSession.range(1).select(
        F.lit(start_station).cast("bigint").alias("station_id"), F.lit(start_time.isoformat(" ")).cast("timestamp_ntz").alias("arrives_at")
    )
    best, before = materialize(start, "arrivals"), None
    earlier = Window.partitionBy("route_id").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    # Stations are only added and times only fall, so equal sums mean that nothing changed.
    total = [F.count(F.lit(1)), F.sum(F.unix_micros(F.col("arrives_at").cast("timestamp")).cast("decimal(38)"))]
    while (now := tuple(best.agg(*total).first())) != before:
        boarded = F.when(F.col("departure_time") >= F.col("arrives_at"), F.col("departure_time"))
        rides = calls.join(broadcast_if_small(best), "station_id", "left").withColumn("_boarded", F.min(boarded).over(earlier))
        reached = rides.where(F.col("arrival_time") >= F.col("_boarded")).select("station_id", F.col("arrival_time").alias("arrives_at"))
        best = materialize(best.unionByName(reached).groupBy("station_id").agg(F.min("arrives_at").alias("arrives_at")), "arrivals")
        before = now
    calls.unpersist()
    return best
