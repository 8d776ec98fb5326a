"""Balanced sharding that keeps linked documents together.

Documents with equal texts are linked. They start spread over all shards and then
move, round by round, to the shard where most of their copies are. Full shards
swap documents, in pairs or in longer cycles, so that moves need no free room.
Documents without links fill what is left, so every shard ends with the same
number of rows, give or take one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.operators.keys import running_offsets
from railspark.session import materialize

SHARDS = 16


def _by_shard(counts: list[int]):
    """A shard's entry in a list with one number per shard."""
    return F.get(F.array(*[F.lit(n).cast("bigint") for n in counts]), F.col("shard"))


def _per_shard(df: DataFrame, value, shards: int) -> list[int]:
    """Sum of ``value`` for each shard; one row per shard reaches the driver."""
    found = {r[0]: int(r[1]) for r in df.groupBy("shard").agg(F.sum(value)).collect()}
    return [found.get(s, 0) for s in range(shards)]


def possible_moves(wished: list[list[int]], room: list[int]) -> list[list[int]]:
    """How many of the rows ``wished`` from shard to shard can move at once without filling any beyond its room.

    Moves are taken along cycles of shards, which keep every load, and along
    paths that end in a shard with room.
    """
    shards = range(len(room))
    left, room, moves = [list(x) for x in wished], list(room), [[0] * len(room) for _ in room]
    for a in shards:
        for b in shards:
            while left[a][b] > 0:
                came, queue = {b: a}, [b]
                for x in queue:  # grows while it is read: nearest shards first
                    for y in shards:
                        if left[x][y] > 0 and y not in came:
                            came[y] = x
                            queue.append(y)
                end = a if a in came else next((x for x in queue if room[x] > 0), None)
                if end is None:
                    break
                path, x = [], end
                while not path or x != a:
                    path.append((came[x], x))
                    x = came[x]
                n = min([left[x][y] for x, y in path] + ([] if end == a else [room[end]]))
                for x, y in path:
                    left[x][y] -= n
                    moves[x][y] += n
                room[end] -= n
                room[a] += n
    return moves


def _gathered(groups: DataFrame, quota: list[int]) -> DataFrame:
    """Label propagation on ``(digest, origin, n, shard)``: the copies of a text that started in one shard move as one.

    Every move brings copies to a shard with at least as many, so the rounds come
    to an end: when neither swaps nor moves into free room are left.
    """
    shards = len(quota)
    same = Window.partitionBy("digest")
    number, idle = 0, 0
    while idle < 2:
        number += 1
        load = _per_shard(groups, F.col("n"), shards)
        room = [q - x for q, x in zip(quota, load)]
        votes = groups.withColumn("votes", F.sum("n").over(Window.partitionBy("digest", "shard")))
        # Ties fall differently in every round, so that copies which found no way to each other try the opposite one.
        votes = votes.withColumn("rank", F.struct("votes", F.xxhash64("digest", "shard", F.lit(number)).alias("tie"), "shard"))
        votes = votes.withColumn("most", F.max("n").over(same))
        # After a round without moves, only shards that can take any part of the text are wished for.
        open_to = _by_shard(room) >= F.col("most") if idle else F.lit(True)
        wishes = votes.withColumn("best", F.max(F.when(open_to, F.col("rank"))).over(same)).drop("most")
        wishes = materialize(wishes, "shard-wishes")
        moving = wishes.where(F.col("best") > F.col("rank")).select(
            "digest", "origin", "n", (F.col("shard") * shards + F.col("best.shard")).alias("way"), (-F.col("best.votes")).alias("size")
        )
        wished = [[0] * shards for _ in quota]
        for way, n in moving.groupBy("way").agg(F.sum("n")).collect():  # one row per pair of shards
            wished[way // shards][way % shards] = int(n)
        moves = F.get(F.array(*[F.lit(n).cast("bigint") for x in possible_moves(wished, room) for n in x]), F.col("way"))
        moving = materialize(moving.withColumn("limit", moves).where(F.col("n") <= F.col("limit")), "shard-moves")
        asked = {way: int(n) for way, n in moving.groupBy("way").agg(F.sum("n")).collect()}
        if not asked:
            idle += 1
            continue
        idle = 0
        # A running total per pair of shards, largest groups first, ends at the pair's limit.
        order = running_offsets(moving, ["way", "size", "digest", "origin"], -1, F.col("n"), "before")
        earlier = F.get(F.array(*[F.lit(sum(n for w, n in asked.items() if w < way)).cast("bigint") for way in range(shards**2)]), F.col("way"))
        accepted = order.where(F.col("before") - earlier + F.col("n") <= F.col("limit"))
        accepted = accepted.select("digest", "origin", (F.col("way") % shards).alias("to"))
        groups = wishes.join(accepted, ["digest", "origin"], "left").select("digest", "origin", "n", F.coalesce("to", "shard").alias("shard"))
        groups = materialize(groups, "shard-groups")
    return groups


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A shard and a gapless slot there for every row of ``docs``, which needs doc_id and text.

    ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` its checksum; a
    null text counts as empty. The law is ``rows``: shards differ by at most one
    row. A group of copies larger than a shard is split over as few as the
    moves reach. Repeated rows are placed one by one. Other columns are not read.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("digest"), F.monotonically_increasing_id().alias("row"),
    )
    rows = rows.withColumn("origin", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    rows = materialize(rows, "shard-rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    groups = rows.groupBy("digest", "origin").agg(F.count(F.lit(1)).alias("n"))
    groups = groups.withColumn("copies", F.sum("n").over(Window.partitionBy("digest"))).where(F.col("copies") > 1)
    groups = _gathered(materialize(groups.select("digest", "origin", "n", F.col("origin").alias("shard")), "shard-groups"), quota)

    placed = rows.join(groups.select("digest", "origin", "shard"), ["digest", "origin"], "left")
    linked = materialize(placed.where("shard IS NOT NULL"), "shard-linked")
    load = _per_shard(linked, F.lit(1), shards)
    linked = running_offsets(linked, ["shard", "digest", "row"], -1, out_col="place")
    linked = linked.withColumn("slot", F.col("place") - _by_shard([sum(load[:s]) for s in range(shards)])).drop("place")
    linked = materialize(linked.withColumn("fits", F.col("slot") < _by_shard(quota)), "shard-linked")

    # Free documents, and copies beyond a quota, take the open places in turn.
    held = [min(x, q) for x, q in zip(load, quota)]
    opened = [sum(quota[:s]) - sum(held[:s]) for s in range(shards + 1)]
    free = placed.where("shard IS NULL").drop("shard").unionByName(linked.where("NOT fits").drop("shard", "slot", "fits"))
    free = running_offsets(free, ["digest", "row"], -1, out_col="turn")
    ends = F.array(*[F.lit(n).cast("bigint") for n in opened[1:]])
    free = free.withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("turn"))))
    free = free.withColumn("slot", F.col("turn") + _by_shard([h - o for h, o in zip(held, opened)]))
    columns = ["doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot"]
    columns.append(F.lit(None).cast("int").alias("grown_shard"))
    return linked.where("fits").select(*columns).unionAll(free.select(*columns))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shards and slots of the stored ``documents``."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
