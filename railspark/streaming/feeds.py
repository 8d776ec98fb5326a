"""Change feeds read as streams, with restarts.

Three continuous jobs, each the streaming form of a batch job:

* :func:`staff_count_stream` keeps station counters current. Seen change ids
  and per-station delta sums live in Spark's checkpointed state store
  (``dropDuplicates`` then a grouped sum), so a redelivered change adds
  nothing and a restarted query neither loses nor repeats a batch.
* :func:`merge_staff_stream` upserts the feed into staff. Its state is the
  staff table with, per ``inn``, the order of the last change applied and a
  tombstone for removed rows; merging is a "last change wins" maximum, so a
  batch re-run after a failure, a redelivered change or a late change with a
  lower ``change_id`` all end in the same table. Batches go to a log, which is
  merged into the whole state now and then.
* :func:`route_edits_stream` applies route edits batch by batch, carrying
  routes, stops and the route key mark from one batch to the next. Stops,
  the largest table, are rewritten only by a batch that deletes a route;
  other batches leave the previous stop files current.

The two upsert jobs keep versioned state under ``root``: batch ``k`` reads the
last version committed before ``k`` and overwrites its own version, then
appends a commit row. A batch replayed after a crash therefore recomputes the
same version from the same input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.model import ROUTE_EDITS_SCHEMA, STAFF, STAFF_CHANGES_SCHEMA
from railspark.plans import route_changes
from railspark.plans.staff import apply_deltas, change_events, delta_rows
from railspark.sources.tables import conform

# One row per committed micro-batch: its id, the route key mark after it (of the
# staff merge, the batch whose state is whole), and
# the batch whose files hold the current stops (-1: the stops read at start).
_COMMITS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("mark", T.LongType()),
        T.StructField("stops_batch", T.LongType()),
    ]
)


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder of files.

    The source needs a folder or a glob; a one-character class on the last
    character turns a file path into a glob matching just that path.
    """
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def _read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(stream_path(source))


def _run(writer, checkpoint: str, available_now: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def _last_commit(spark: SparkSession, root: str, before: int | None = None):
    """(batch_id, mark, stops_batch) of the newest committed batch, before ``before`` if given."""
    try:
        commits = spark.read.schema(_COMMITS).parquet(f"{root}/commits")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":  # no batch committed yet
            return None
        raise
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    row = commits.orderBy(F.col("batch_id").desc()).select("batch_id", "mark", "stops_batch").first()
    return None if row is None else (int(row[0]), row[1], row[2])


def _commit(
    spark: SparkSession, root: str, batch_id: int, mark: int | None = None, stops_batch: int | None = None
) -> None:
    spark.createDataFrame([(batch_id, mark, stops_batch)], _COMMITS).write.mode("append").parquet(f"{root}/commits")


# Staff counters ------------------------------------------------------------------


def staff_count_stream(
    spark: SparkSession,
    stations: DataFrame,
    source: str,
    root: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Counters after each micro-batch, written to ``root/counts/batch_id=<k>``."""
    changes = _read_stream(spark, source, STAFF_CHANGES_SCHEMA, max_files)
    sums = delta_rows(changes.dropDuplicates(["change_id"])).groupBy("station_id").agg(
        F.sum("delta").alias("delta")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        apply_deltas(stations, batch).select("station_id", "staff_count").write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")
        _commit(spark, root, batch_id)

    return _run(sums.writeStream.outputMode("complete").foreachBatch(write), f"{root}/checkpoint", available_now)


def latest_counts(spark: SparkSession, stations: DataFrame, root: str) -> DataFrame:
    last = _last_commit(spark, root)
    if last is None:
        return stations.select("station_id", "staff_count")
    return spark.read.parquet(f"{root}/counts/batch_id={last[0]}")


# Staff merge -----------------------------------------------------------------------

_STATE_ORDER = T.LongType()
#: Batches in the log before the whole staff is written again.
LOGGED_BATCHES = 20


def _last_events(events: DataFrame) -> DataFrame:
    """Last event per inn wins; removed rows stay as tombstones with their order."""
    last = events.groupBy("inn").agg(F.max_by(F.struct("ord", "image"), F.struct("_r", "ord")).alias("w"), F.max("_r").alias("_r"))
    return last.select("inn", F.col("w.ord").alias("ord"), F.col("w.image").alias("image"), "_r")


def initial_staff_state(staff: DataFrame) -> DataFrame:
    return staff.select(
        "inn",
        F.lit(None).cast(_STATE_ORDER).alias("ord"),
        F.struct(*[F.col(c) for c in STAFF.columns]).alias("image"),
        F.lit(0).alias("_r"),
    )


def _staff_state(spark: SparkSession, staff: DataFrame, root: str, whole: int, upto: int) -> DataFrame:
    """The state after batch ``upto``: that written whole after batch ``whole`` (-1: the stored staff), and the log since."""
    state = initial_staff_state(staff) if whole < 0 else spark.read.parquet(f"{root}/state/batch_id={whole}")
    if upto == whole:
        return state
    log = spark.read.parquet(f"{root}/log").where(F.col("batch_id").between(whole + 1, upto)).drop("batch_id")
    return _last_events(state.unionByName(log))


def merge_staff_stream(
    spark: SparkSession,
    staff: DataFrame,
    source: str,
    root: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Upsert each micro-batch into the staff state under ``root``.

    A batch only writes its own last event per person to a log. After every
    ``LOGGED_BATCHES`` batches the whole state is written, and the log starts anew.
    """
    changes = _read_stream(spark, source, STAFF_CHANGES_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        last = _last_commit(spark, root, before=batch_id)
        whole = -1 if last is None else int(last[1])
        events = change_events(batch, F.col("change_id")).withColumn("_r", F.lit(1))
        _last_events(events).write.mode("overwrite").parquet(f"{root}/log/batch_id={batch_id}")
        if batch_id - whole >= LOGGED_BATCHES:
            _staff_state(spark, staff, root, whole, batch_id).write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
            whole = batch_id
        _commit(spark, root, batch_id, whole)

    return _run(changes.writeStream.foreachBatch(write), f"{root}/checkpoint", available_now)


def staff_view(state: DataFrame) -> DataFrame:
    return state.where(F.col("image").isNotNull()).select(*[F.col(f"image.{c}").alias(c) for c in STAFF.columns])


def latest_staff(spark: SparkSession, staff: DataFrame, root: str) -> DataFrame:
    """The staff table after all committed batches."""
    last = _last_commit(spark, root)
    if last is None:
        return staff.dropDuplicates(["inn"])
    return staff_view(_staff_state(spark, staff, root, int(last[1]), last[0]))


# Route edits -------------------------------------------------------------------------


def route_edits_stream(
    spark: SparkSession,
    routes: DataFrame,
    route_data: DataFrame,
    lookups: dict[str, DataFrame],
    source: str,
    root: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Apply each micro-batch of edits to the tables the previous batch left.

    The route key mark is stored with each commit, so inserts continue
    numbering across batches and restarts.
    """
    edits = _read_stream(spark, source, ROUTE_EDITS_SCHEMA, max_files)

    def stops_of(stops_batch: int) -> DataFrame:
        if stops_batch < 0:
            return route_data
        return spark.read.parquet(f"{root}/tables/batch_id={stops_batch}/route_data.parquet")

    def write(batch: DataFrame, batch_id: int) -> None:
        last = _last_commit(spark, root, before=batch_id)
        if last is None:
            cur_routes, stops_batch, mark = routes, -1, None
        else:
            cur_routes = spark.read.parquet(f"{root}/tables/batch_id={last[0]}/routes.parquet")
            stops_batch, mark = int(last[2]), int(last[1])
        outcomes, new_routes, new_stops, new_mark = route_changes.apply_edits(
            batch, cur_routes, stops_of(stops_batch), lookups, mark
        )
        v = f"{root}/tables/batch_id={batch_id}"
        outcomes.write.mode("overwrite").parquet(f"{root}/outcomes/batch_id={batch_id}")
        conform(new_routes, "routes").write.mode("overwrite").parquet(f"{v}/routes.parquet")
        # Stops change only when a route is deleted; otherwise the previous files stay current.
        applied = spark.read.parquet(f"{root}/outcomes/batch_id={batch_id}").where(F.col("outcome") == "applied")
        deletes = batch.where(F.col("action") == "delete").select("edit_id")
        if applied.join(deletes, "edit_id", "left_semi").limit(1).count() > 0:
            conform(new_stops, "route_data").write.mode("overwrite").parquet(f"{v}/route_data.parquet")
            stops_batch = batch_id
        _commit(spark, root, batch_id, new_mark, stops_batch)

    return _run(edits.writeStream.foreachBatch(write), f"{root}/checkpoint", available_now)


def route_stream_results(spark: SparkSession, root: str, route_data: DataFrame):
    """Outcomes of all committed batches, and the current routes and stops.

    Returns ``(outcomes, routes, route_data)``; before any commit the tables
    are the ones the stream started from (routes as None).
    """
    last = _last_commit(spark, root)
    if last is None:
        return spark.createDataFrame([], "edit_id long, outcome string, route_id long"), None, route_data
    committed = spark.read.schema(_COMMITS).parquet(f"{root}/commits").select("batch_id").distinct()
    outcomes = spark.read.parquet(f"{root}/outcomes").join(committed, "batch_id", "left_semi").drop("batch_id")
    routes = spark.read.parquet(f"{root}/tables/batch_id={last[0]}/routes.parquet")
    stops = (
        route_data
        if last[2] < 0
        else spark.read.parquet(f"{root}/tables/batch_id={last[2]}/route_data.parquet")
    )
    return outcomes.dropDuplicates(["edit_id"]), routes, stops
