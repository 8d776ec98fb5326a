"""Station inserts from typed requests, and stations registered with their trains.

Requests are a batch, applied as if one by one in ``request_id`` order. The
only dependency between requests is the unique ``inn``: a request is refused
when an *earlier accepted* request holds the same ``inn``. Every other rule
looks at the request alone, so acceptance is decided set-wise: among the
requests that pass all other rules, the first per ``inn`` wins (a grouped
``min``, with partial aggregation, instead of a window over a hot ``inn``).

New keys are consecutive above the table's mark and follow request order.
They come from :func:`running_offsets`, which numbers balanced ranges of the
ordering column independently instead of using one global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions.expressions import over_length
from railspark.model import ADDRESS_PLACEHOLDER
from railspark.operators.keys import broadcast_if_small, max_key, running_offsets, running_offsets_many
from railspark.session import reuse


def _blank(c: str) -> Column:
    return F.col(c) == F.lit("")


def station_candidates(requests: DataFrame) -> DataFrame:
    """Requests as station rows through the generic form: blank takes the default."""
    return requests.where(~(_blank("name") & _blank("inn") & _blank("address"))).select(
        "request_id",
        F.when(~_blank("name"), F.col("name")).alias("name"),
        F.when(~_blank("inn"), F.col("inn")).alias("inn"),
        F.when(_blank("address"), F.lit(ADDRESS_PLACEHOLDER)).otherwise(F.col("address")).alias("address"),
        F.lit(0).cast("int").alias("staff_count"),
    )


def _numbered(cands: DataFrame, mark: int) -> DataFrame:
    out = running_offsets(cands, "request_id", mark, out_col="station_id")
    return out.select("request_id", "station_id", "name", "inn", "address", "staff_count")


def insert_with_defaults(stations: DataFrame, requests: DataFrame) -> DataFrame:
    """One new station per non-blank request, ids above the largest stored id."""
    return _numbered(station_candidates(requests), max_key(stations, "station_id"))


def first_per_value(df: DataFrame, col: str, order_col: str) -> DataFrame:
    """Rows whose ``order_col`` is the lowest among rows sharing ``col``."""
    firsts = df.groupBy(col).agg(F.min(order_col).alias(order_col))
    return df.join(firsts, [col, order_col], "left_semi")


def insert_skip_conflicts(stations: DataFrame, requests: DataFrame) -> DataFrame:
    """Candidates whose ``inn`` is new to the table and to earlier candidates."""
    cands = station_candidates(requests)
    stored = stations.where(F.col("inn").isNotNull()).select("inn").distinct()
    with_inn = cands.where(F.col("inn").isNotNull()).join(stored, "inn", "left_anti")
    kept = first_per_value(with_inn, "inn", "request_id").unionByName(cands.where(F.col("inn").isNull()))
    return _numbered(kept, max_key(stations, "station_id"))


def register_with_trains(
    stations: DataFrame, trains: DataFrame, train_types: DataFrame, requests: DataFrame, marks: dict[str, int] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register each request's station and its trains, all or nothing per request.

    New ids go on from ``marks``, by default from the largest stored ones.
    Returns ``(outcomes, new station rows, new train rows)``.
    """
    # An entry without a type or name is kept, and fails its request.
    kept = F.filter("trains", lambda t: F.coalesce((t["train_type_id"] != 0) & (t["name"] != ""), F.lit(True)))
    req = requests.select("request_id", "name", "inn", "address", kept.alias("kept"))

    types = broadcast_if_small(train_types.select(F.col("train_type_id").alias("_type")).distinct())
    items = req.select("request_id", F.explode("kept").alias("t"))
    item_faults = (
        items.join(types, F.col("t.train_type_id") == types["_type"], "left")
        .groupBy("request_id")
        .agg(
            F.bool_or(F.col("_type").isNull()).alias("unknown_type"),
            F.bool_or(F.coalesce(over_length(F.col("t.name"), 100), F.lit(True))).alias("long_train_name"),
        )
    )
    judged = req.join(item_faults, "request_id", "left")
    static_ok = (
        ~_blank("name")
        & (F.size("kept") > 0)
        & F.coalesce(F.length("inn").isin(10, 12), F.lit(False))
        & ~F.coalesce(over_length(F.col("name"), 150), F.lit(False))
        & ~F.coalesce(F.col("unknown_type"), F.lit(False))
        & ~F.coalesce(F.col("long_train_name"), F.lit(False))
    )
    ok = judged.where(static_ok)
    stored = stations.where(F.col("inn").isNotNull()).select("inn").distinct()
    accepted = first_per_value(ok.join(stored, "inn", "left_anti"), "inn", "request_id")

    ms = marks["stations"] if marks else max_key(stations, "station_id")
    mt = marks["trains"] if marks else max_key(trains, "train_id")
    numbered = running_offsets_many(
        accepted, "request_id", [("station_id", ms, None), ("first_train_id", mt, F.size("kept"))]
    ).withColumn("train_count", F.size("kept").cast("int"))
    numbered = reuse(numbered)

    outcomes = (
        requests.select("request_id")
        .join(numbered.select("request_id", "station_id", "first_train_id", "train_count"), "request_id", "left")
        .select(
            "request_id",
            F.col("station_id").isNotNull().alias("accepted"),
            "station_id",
            "first_train_id",
            F.coalesce("train_count", F.lit(0)).cast("int").alias("train_count"),
        )
    )
    new_stations = numbered.select(
        "station_id", "name", "inn", "address", F.lit(0).cast("int").alias("staff_count")
    )
    new_trains = numbered.select("station_id", "first_train_id", F.posexplode("kept").alias("pos", "t")).select(
        (F.col("first_train_id") + F.col("pos")).alias("train_id"),
        "station_id",
        F.col("t.train_type_id").alias("train_type_id"),
        F.col("t.name").alias("name"),
    )
    return outcomes, new_stations, new_trains


# Oracle SQL over views named after the tables.
_CANDIDATES_SQL = """
WITH cand AS (
  SELECT request_id, NULLIF(name, '') AS name, NULLIF(inn, '') AS inn,
    CASE WHEN address = '' THEN 'Адрес не указан' ELSE address END AS address, CAST(0 AS INTEGER) AS staff_count
  FROM station_requests WHERE NOT (name = '' AND inn = '' AND address = '')
)"""

STATIONS_INSERTED_WITH_DEFAULTS_SQL = _CANDIDATES_SQL + """
SELECT request_id, (SELECT COALESCE(MAX(station_id), 0) FROM stations) + row_number() OVER (ORDER BY request_id) AS station_id,
  name, inn, address, staff_count
FROM cand
"""

STATIONS_INSERTED_SKIPPING_CONFLICTS_SQL = _CANDIDATES_SQL + """, kept AS (
  SELECT * FROM cand c
  WHERE c.inn IS NULL OR (
    c.inn NOT IN (SELECT inn FROM stations WHERE inn IS NOT NULL)
    AND c.request_id = (SELECT MIN(request_id) FROM cand d WHERE d.inn = c.inn)
  )
)
SELECT request_id, (SELECT COALESCE(MAX(station_id), 0) FROM stations) + row_number() OVER (ORDER BY request_id) AS station_id,
  name, inn, address, staff_count
FROM kept
"""

_REGISTRATION_SQL = """
WITH r AS (
  SELECT request_id, name, inn, list_filter(trains, lambda t: COALESCE(t.train_type_id <> 0 AND t.name <> '', true)) AS kept
  FROM station_requests
), ok AS (
  SELECT * FROM r
  WHERE name <> '' AND len(kept) > 0 AND length(inn) IN (10, 12)
    AND length(rtrim(name, ' ')) <= 150
    AND len(list_filter(kept, lambda t: COALESCE(length(rtrim(t.name, ' ')) > 100, true))) = 0
    AND NOT EXISTS (
      SELECT 1 FROM (SELECT request_id AS rid, unnest(kept) AS t FROM r) x
      WHERE x.rid = r.request_id AND COALESCE(x.t.train_type_id NOT IN (SELECT train_type_id FROM train_types), true)
    )
    AND inn NOT IN (SELECT inn FROM stations WHERE inn IS NOT NULL)
), acc AS (
  SELECT * FROM ok o WHERE o.request_id = (SELECT MIN(request_id) FROM ok p WHERE p.inn = o.inn)
), numbered AS (
  SELECT request_id,
    (SELECT COALESCE(MAX(station_id), 0) FROM stations) + row_number() OVER (ORDER BY request_id) AS station_id,
    (SELECT COALESCE(MAX(train_id), 0) FROM trains) + 1
      + COALESCE(SUM(len(kept)) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_train_id,
    CAST(len(kept) AS INTEGER) AS train_count, name
  FROM acc
)"""

REGISTERED_STATIONS_SQL = _REGISTRATION_SQL + """
SELECT q.request_id, n.request_id IS NOT NULL AS accepted, n.station_id, n.first_train_id,
  CAST(COALESCE(n.train_count, 0) AS INTEGER) AS train_count
FROM station_requests q LEFT JOIN numbered n ON q.request_id = n.request_id
"""

TRAINS_PER_STATION_AFTER_REGISTRATION_SQL = _REGISTRATION_SQL + """,
all_stations AS (SELECT station_id, name FROM stations UNION ALL SELECT station_id, name FROM numbered),
all_trains AS (
  SELECT station_id FROM trains
  UNION ALL SELECT station_id FROM (SELECT station_id, unnest(range(train_count)) AS i FROM numbered)
)
SELECT s.name AS station_name, CAST(COUNT(t.station_id) AS BIGINT) AS total_trains
FROM all_stations s LEFT JOIN all_trains t ON s.station_id = t.station_id
GROUP BY s.name
"""
