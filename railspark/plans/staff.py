"""The staff change feed: counter deltas, counter upkeep, merges and checks.

A change row carries ``op`` and the ``before`` and ``after`` images of a staff
row. The feed is redelivered at least once, so every job first reduces it to
one row per ``change_id`` (the earliest received copy).

Counters follow the incremental rule of the schema's row trigger: an insert
adds one at the new station, a delete removes one at the old station and a
transfer does both; nothing is ever recounted unless asked for.

Merges are set-based: every change becomes one or two *events* on an ``inn``
(set the row to an image, or remove it). The last event per ``inn`` decides
the row, so the whole feed applies in one grouped aggregate with partial
aggregation, however many times one person changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.expressions import over_length
from railspark.model import STAFF
from railspark.operators.keys import broadcast_if_small

OPS = ("INSERT", "UPDATE", "DELETE")
STAFF_COLUMNS = STAFF.columns


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: the earliest received copy (ties broken on values)."""
    first = F.min(F.struct("received_at", "op", "changed_at", "before", "after")).alias("c")
    return changes.groupBy("change_id").agg(first).select(
        "change_id", "c.op", "c.changed_at", "c.received_at", "c.before", "c.after"
    )


def _op(name: str) -> Column:
    return F.col("op") == F.lit(name)


def delta_rows(changes: DataFrame) -> DataFrame:
    """``(station_id, delta)`` rows, one per counter movement of each change."""
    old = F.col("before.station_id")
    new = F.col("after.station_id")
    moved = old.isNotNull() & new.isNotNull() & (old != new)
    plus = F.when((_op("INSERT") | (_op("UPDATE") & moved)) & new.isNotNull(), F.struct(new.alias("s"), F.lit(1).alias("d")))
    minus = F.when((_op("DELETE") | (_op("UPDATE") & moved)) & old.isNotNull(), F.struct(old.alias("s"), F.lit(-1).alias("d")))
    moves = F.filter(F.array(minus, plus), lambda m: m.isNotNull())
    return changes.select(F.explode(moves).alias("m")).select(
        F.col("m.s").alias("station_id"), F.col("m.d").cast("bigint").alias("delta")
    )


def staff_count_deltas(changes: DataFrame) -> DataFrame:
    """Net counter change per station id over the distinct changes."""
    return delta_rows(distinct_changes(changes)).groupBy("station_id").agg(
        F.sum("delta").cast("bigint").alias("delta")
    )


def apply_deltas(stations: DataFrame, deltas: DataFrame) -> DataFrame:
    """Stations with stored counter plus delta; a NULL counter stays NULL, unknown ids are dropped."""
    counted = (F.col("staff_count") + F.coalesce("delta", F.lit(0))).cast("int")
    return stations.join(deltas, "station_id", "left").withColumn("staff_count", counted).select(stations.columns)


def staff_per_station(staff: DataFrame) -> DataFrame:
    """``(station_id, actual)``: distinct staff ``inn`` per station that has any."""
    return (
        staff.where(F.col("inn").isNotNull())
        .select("station_id", "inn")
        .distinct()
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("actual"))
    )


def recount_staff_count(stations: DataFrame, staff: DataFrame) -> DataFrame:
    """Stations with the staff listed there as counter; stations without staff get 0."""
    counted = F.coalesce("actual", F.lit(0)).cast("int")
    return stations.join(staff_per_station(staff), "station_id", "left").withColumn("staff_count", counted).select(stations.columns)


def staff_count_drift(stations: DataFrame, staff: DataFrame) -> DataFrame:
    """Stations whose stored counter is missing or differs from the staff listed there."""
    counts = stations.join(staff_per_station(staff), "station_id", "left").select(
        "station_id", F.col("staff_count").alias("stored"), F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual")
    )
    return counts.where(F.col("stored").isNull() | (F.col("stored") != F.col("actual")))


# Merging ---------------------------------------------------------------------


def change_events(changes: DataFrame, order: Column) -> DataFrame:
    """``(inn, ord, image)`` events: image NULL removes the row, else sets it.

    ``order`` is the position of the change in the sequence of application.
    """
    set_inn = F.col("after.inn")
    old_inn = F.col("before.inn")
    sets = F.when(
        (_op("INSERT") | _op("UPDATE")) & set_inn.isNotNull(),
        F.struct(set_inn.alias("inn"), F.col("after").alias("image")),
    )
    removes = F.when(
        (_op("DELETE") & old_inn.isNotNull())
        | (_op("UPDATE") & old_inn.isNotNull() & set_inn.isNotNull() & (old_inn != set_inn)),
        F.struct(old_inn.alias("inn"), F.lit(None).cast(STAFF.schema).alias("image")),
    )
    events = F.filter(F.array(removes, sets), lambda e: e.isNotNull())
    return changes.select(order.alias("ord"), F.explode(events).alias("e")).select(
        F.col("e.inn").alias("inn"), "ord", F.col("e.image").alias("image")
    )


def merge_events(staff: DataFrame, events: DataFrame) -> DataFrame:
    """Stored rows (one per inn) overlaid with the last event per inn."""
    ord_type = events.schema["ord"].dataType
    stored = staff.select(
        "inn",
        F.lit(None).cast(ord_type).alias("ord"),
        F.struct(*[F.col(c) for c in STAFF_COLUMNS]).alias("image"),
    )
    # max_by ignores NULL orderings, so stored rows get the lowest explicit rank.
    ranked = stored.withColumn("_r", F.lit(0)).unionByName(events.withColumn("_r", F.lit(1)))
    last = ranked.groupBy("inn").agg(
        F.max_by(F.struct(F.col("image").isNull().alias("gone"), "image"), F.struct("_r", "ord")).alias("w")
    )
    return last.where(~F.col("w.gone")).select(*[F.col(f"w.image.{c}").alias(c) for c in STAFF_COLUMNS])


def merge_staff_changes(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Staff after every distinct change, applied in ``change_id`` order."""
    events = change_events(distinct_changes(changes), F.col("change_id"))
    return merge_events(staff, events)


def staff_history(staff: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each person's row, from the change that began it to the one that ended it.

    Stored staff is the state before the feed, and distinct changes apply in
    ``change_id`` order. A change that leaves all values equal begins no version.
    """
    events = change_events(distinct_changes(changes), F.struct("change_id", "changed_at"))
    stored = staff.where(F.col("inn").isNotNull()).groupBy("inn").agg(F.min(F.struct(*STAFF_COLUMNS)).alias("image"))
    stored = stored.select("inn", F.lit(None).cast(events.schema["ord"].dataType).alias("ord"), "image")
    along = Window.partitionBy("inn").orderBy(F.col("ord").asc_nulls_first())
    states = stored.unionByName(events).withColumn("_before", F.lag("image").over(along))
    turns = states.where(~F.col("image").eqNullSafe(F.col("_before"))).withColumn("valid_to", F.lead("ord.changed_at").over(along))
    versions = turns.where(F.col("image").isNotNull()).withColumn("version", F.row_number().over(along).cast("bigint"))
    values = [F.col(f"image.{c}").alias(c) for c in STAFF_COLUMNS if c != "inn"]
    return versions.select("inn", "version", *values, F.col("ord.changed_at").alias("valid_from"), "valid_to")


def _writes(changes: DataFrame) -> Column:
    return (_op("INSERT") | _op("UPDATE")) & F.col("after").isNotNull()


def _spread() -> Column:
    """A value per change that stands in for a missing reference, so that those rows don't share a join key."""
    return F.xxhash64("change_id")


def image_breaks_rules(stations: DataFrame, positions: DataFrame, crews: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes whose written after image breaks a staff rule, with a ``bad`` flag."""
    st = broadcast_if_small(stations.select(F.col("station_id").alias("_st")).distinct())
    pos = broadcast_if_small(positions.select(F.col("position_id").alias("_pos")).distinct())
    cr = crews.select(F.col("crew_id").alias("_cr")).distinct()
    a = changes.withColumn("_w", _writes(changes))
    j = (
        a.join(st, F.col("after.station_id") == st["_st"], "left")
        .join(pos, F.col("after.position_id") == pos["_pos"], "left")
        .join(cr, F.coalesce("after.crew_id", _spread()) == cr["_cr"], "left")
    )
    bad = F.col("_w") & (
        F.coalesce(F.length("after.inn") != 12, F.lit(True))
        | F.coalesce(over_length(F.col("after.full_name"), 200), F.lit(False))
        | F.col("_st").isNull()
        | F.col("_pos").isNull()
        | (F.col("after.crew_id").isNotNull() & F.col("_cr").isNull())
    )
    return j.withColumn("bad", bad).drop("_w", "_st", "_pos", "_cr")


def daily_batches(
    staff: DataFrame, changes: DataFrame, stations: DataFrame, positions: DataFrame, crews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply the feed one arrival day at a time, all or nothing per day.

    Whether a day is accepted depends only on the images it writes and the
    lookup tables, never on the staff state, so every day is judged at once;
    accepted days then merge in (day, change_id) order in one aggregate.
    Returns ``(per-day report, staff after accepted days)``.
    """
    first_seen = changes.groupBy("change_id").agg(F.to_date(F.min("received_at")).alias("batch_day"))
    distinct = distinct_changes(changes).join(first_seen, "change_id")
    judged = image_breaks_rules(stations, positions, crews, distinct)
    days = judged.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("changes"),
        (~F.bool_or("bad")).alias("accepted"),
    )
    accepted = distinct.join(days.where("accepted").select("batch_day"), "batch_day", "left_semi")
    events = change_events(accepted, F.struct("batch_day", "change_id"))
    return days.select("batch_day", F.col("changes").cast("bigint"), "accepted"), merge_events(staff, events)


# Feed checks -----------------------------------------------------------------


def validate_staff_changes(changes: DataFrame) -> DataFrame:
    """``(change_id, problem)`` for every change that cannot be trusted as is."""
    b, a = F.col("before"), F.col("after")

    def lacks(img: Column) -> Column:
        return img.isNull() | img["inn"].isNull() | img["station_id"].isNull()

    problems = [
        ("unknown_op", ~F.col("op").isin(*OPS) | F.col("op").isNull()),
        ("missing_before", (_op("UPDATE") | _op("DELETE")) & lacks(b)),
        ("missing_after", (_op("INSERT") | _op("UPDATE")) & lacks(a)),
        ("unexpected_before", _op("INSERT") & b.isNotNull()),
        ("unexpected_after", _op("DELETE") & a.isNotNull()),
        ("key_changed", _op("UPDATE") & (b["inn"] != a["inn"])),
    ]
    found = F.filter(
        F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in problems]), lambda x: x.isNotNull()
    )
    per_row = changes.select("change_id", F.explode(found).alias("problem"))
    conflicting = (
        changes.select("change_id", "op", "changed_at", "before", "after")
        .distinct()
        .groupBy("change_id")
        .agg(F.count(F.lit(1)).alias("_v"))
        .where(F.col("_v") > 1)
        .select("change_id", F.lit("conflicting_copies").alias("problem"))
    )
    return per_row.unionByName(conflicting).distinct()


# Oracle SQL over views named after the tables. Copies of a change are reduced
# to one row per change_id first; they agree on everything but arrival time.
_DISTINCT_CHANGES_SQL = """
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn FROM staff_changes
  ) WHERE rn = 1
)"""

STAFF_COUNT_DELTAS_SQL = _DISTINCT_CHANGES_SQL + """, d AS (
  SELECT "after".station_id AS station_id, 1 AS delta FROM c
  WHERE op = 'INSERT' AND "after".station_id IS NOT NULL
  UNION ALL SELECT "before".station_id, -1 FROM c WHERE op = 'DELETE' AND "before".station_id IS NOT NULL
  UNION ALL SELECT "before".station_id, -1 FROM c
  WHERE op = 'UPDATE' AND "before".station_id IS NOT NULL AND "after".station_id IS NOT NULL
    AND "before".station_id <> "after".station_id
  UNION ALL SELECT "after".station_id, 1 FROM c
  WHERE op = 'UPDATE' AND "before".station_id IS NOT NULL AND "after".station_id IS NOT NULL
    AND "before".station_id <> "after".station_id
)
SELECT station_id, CAST(SUM(delta) AS BIGINT) AS delta FROM d GROUP BY station_id
"""

MAINTAINED_STAFF_COUNT_SQL = f"""
WITH deltas AS ({STAFF_COUNT_DELTAS_SQL})
SELECT s.station_id, CAST(s.staff_count + COALESCE(d.delta, 0) AS INTEGER) AS staff_count
FROM stations s LEFT JOIN deltas d ON s.station_id = d.station_id
"""

RECOUNTED_STAFF_COUNT_SQL = """
SELECT s.station_id, CAST(COUNT(DISTINCT st.inn) AS BIGINT) AS staff_count
FROM stations s LEFT JOIN staff st ON st.station_id = s.station_id
GROUP BY s.station_id
"""

STAFF_COUNT_DRIFT_SQL = f"""
WITH r AS ({RECOUNTED_STAFF_COUNT_SQL})
SELECT s.station_id, s.staff_count AS stored, r.staff_count AS actual
FROM stations s JOIN r ON s.station_id = r.station_id
WHERE s.staff_count IS NULL OR s.staff_count <> r.staff_count
"""

MERGED_STAFF_SQL = _DISTINCT_CHANGES_SQL + """, ev AS (
  SELECT "after".inn AS inn, change_id AS ord, FALSE AS gone, "after".station_id AS station_id,
         "after".full_name AS full_name, "after".position_id AS position_id, "after".crew_id AS crew_id
  FROM c WHERE op IN ('INSERT', 'UPDATE') AND "after".inn IS NOT NULL
  UNION ALL SELECT "before".inn, change_id, TRUE, NULL, NULL, NULL, NULL FROM c
  WHERE op = 'DELETE' AND "before".inn IS NOT NULL
  UNION ALL SELECT "before".inn, change_id, TRUE, NULL, NULL, NULL, NULL FROM c
  WHERE op = 'UPDATE' AND "before".inn IS NOT NULL AND "after".inn IS NOT NULL AND "before".inn <> "after".inn
), stored AS (
  SELECT DISTINCT inn, CAST(-9223372036854775808 AS BIGINT) AS ord, FALSE AS gone, station_id, full_name, position_id, crew_id
  FROM staff
), allev AS (SELECT * FROM stored UNION ALL SELECT * FROM ev),
last AS (
  SELECT *, row_number() OVER (PARTITION BY inn ORDER BY ord DESC) AS rn FROM allev
)
SELECT inn, station_id, full_name, position_id, crew_id FROM last WHERE rn = 1 AND NOT gone
"""

STAFF_CHANGE_PROBLEMS_SQL = """
SELECT DISTINCT change_id, problem FROM (
  SELECT change_id, 'unknown_op' AS problem FROM staff_changes WHERE op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE')
  UNION ALL SELECT change_id, 'missing_before' FROM staff_changes
  WHERE op IN ('UPDATE', 'DELETE') AND ("before" IS NULL OR "before".inn IS NULL OR "before".station_id IS NULL)
  UNION ALL SELECT change_id, 'missing_after' FROM staff_changes
  WHERE op IN ('INSERT', 'UPDATE') AND ("after" IS NULL OR "after".inn IS NULL OR "after".station_id IS NULL)
  UNION ALL SELECT change_id, 'unexpected_before' FROM staff_changes WHERE op = 'INSERT' AND "before" IS NOT NULL
  UNION ALL SELECT change_id, 'unexpected_after' FROM staff_changes WHERE op = 'DELETE' AND "after" IS NOT NULL
  UNION ALL SELECT change_id, 'key_changed' FROM staff_changes WHERE op = 'UPDATE' AND "before".inn <> "after".inn
  UNION ALL SELECT change_id, 'conflicting_copies' FROM (
    SELECT DISTINCT change_id, op, changed_at, "before", "after" FROM staff_changes
  ) GROUP BY change_id HAVING COUNT(*) > 1
)
"""

STAFF_BY_POSITION_AFTER_MERGE_SQL = f"""
WITH merged AS ({MERGED_STAFF_SQL})
SELECT s.name AS station_name, p.position_name, CAST(COUNT(*) AS BIGINT) AS staff_total
FROM merged m JOIN stations s ON m.station_id = s.station_id JOIN positions p ON m.position_id = p.position_id
GROUP BY s.name, p.position_name
"""

STAFF_BATCH_DAYS_SQL = _DISTINCT_CHANGES_SQL + """, judged AS (
  SELECT CAST(received_at AS DATE) AS batch_day,
    op IN ('INSERT', 'UPDATE') AND "after" IS NOT NULL AND (
      "after".inn IS NULL OR length("after".inn) <> 12
      OR COALESCE(length(rtrim("after".full_name, ' ')) > 200, FALSE)
      OR "after".station_id IS NULL OR "after".station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
      OR "after".position_id IS NULL OR "after".position_id NOT IN (SELECT position_id FROM positions WHERE position_id IS NOT NULL)
      OR ("after".crew_id IS NOT NULL AND "after".crew_id NOT IN (SELECT crew_id FROM crews WHERE crew_id IS NOT NULL))
    ) AS bad
  FROM c
)
SELECT batch_day, CAST(COUNT(*) AS BIGINT) AS changes, NOT bool_or(bad) AS accepted FROM judged GROUP BY batch_day
"""
