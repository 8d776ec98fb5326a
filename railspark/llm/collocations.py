"""Word collocations: phrases that occur more often than their parts would suggest.

Words are numbered by falling frequency, so that frequent pairs of neighbours have
two small numbers. The table of all pairs is cut into square tiles. In crowded
tiles a pair's place in the tile is the address of its counter; pairs of the many
sparse tiles are sorted and counted by runs. Frequent pairs are then numbered by
frequency themselves, and pairs of overlapping pairs give the phrases of three
words, and so on. A phrase can only be frequent if all its parts are, so each
level needs only the frequent phrases of the one before. Where these are too many
to hold in every task, longer phrases are counted by the numbers of their words,
and a filter of fixed size leaves out most that have a rare part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.operators.keys import running_offsets
from railspark.session import materialize

LONGEST = 4
MIN_COUNT = 30
#: A phrase is left out where a longer one makes up this percentage of its occurrences.
COVERED = 80
TOP = 2000
SCORE_SCALE = 2_000_000

#: Most words or phrases of one level that go to every task to number occurrences. With more words, occurrences are
#: joined to them; with more phrases, longer ones are counted word by word.
MAX_BROADCAST = 1_000_000
#: Bits of the filter that tells which phrases can be frequent.
FILTER_BITS = 1 << 29
#: Side of a tile, and how many tiles each way can be crowded enough for counters of their own.
TILE, TILES = 1024, 8
#: Pairs that a task counts at a time, and distinct words that it holds.
BLOCK = 1 << 21
HELD_WORDS = 300_000
#: Stands between phrases that are not neighbours.
GAP = -1

# Lower-cases A-Z and turns everything that ends a piece of text into a full stop.
_LETTERS = bytes.maketrans(b",;:!?\n\x0b\x0c\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b"." * 9 + b"abcdefghijklmnopqrstuvwxyz")


def words_and_stops(text: bytes) -> list[bytes]:
    """The words of a text, with ``.`` between pieces."""
    return text.translate(_LETTERS).replace(b".", b" . ").split()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, word, n)`` over all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                counts.pop(b".", None)
                columns = [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(lang, Counter()).update(words_and_stops(text.as_py()))
                if len(held[lang]) > HELD_WORDS:
                    yield from counted()
        yield from counted()

    counts = texts.mapInArrow(run, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return counts.select("lang", F.col("word").cast("string").alias("word"), "n")


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of two columns of ranks, and how often each occurs."""
    found = []
    tile = np.where((a < TILE * TILES) & (b < TILE * TILES), a // TILE * TILES + b // TILE, TILES * TILES)
    for t in np.flatnonzero(np.bincount(tile, minlength=TILES * TILES + 1)[:-1] >= TILE * TILE // 16):
        inside = tile == t
        counts = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE)
        at = np.flatnonzero(counts)
        found.append((t // TILES * TILE + at // TILE, t % TILES * TILE + at % TILE, counts[at]))
        a, b, tile = a[~inside], b[~inside], tile[~inside]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: len(a)])
    found.append((a[first], b[first], np.diff(np.append(first, len(a)))))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def _frequent(sequences: DataFrame, count: Callable[[np.ndarray], tuple[np.ndarray, ...]], names: list[str]) -> DataFrame:
    """``names`` and ``n``: what ``count`` finds in blocks of numbers, where it is frequent in all."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in count(np.concatenate([*held, [GAP]]))], [*names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                held.append(batch.column(0).slice(low, 256).flatten().to_numpy())
                size += len(held[-1])
                if size >= BLOCK:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)

    counts = sequences.select("ids").mapInArrow(run, ", ".join(f"{c} bigint" for c in [*names, "n"]))
    return counts.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _pair_counts(sequences: DataFrame) -> DataFrame:
    """``(a, b, n)``: frequent pairs of neighbouring numbers."""

    def count(ids: np.ndarray) -> tuple[np.ndarray, ...]:
        pairs = (ids[:-1] != GAP) & (ids[1:] != GAP)
        return count_pairs(ids[:-1][pairs], ids[1:][pairs])

    return _frequent(sequences, count, ["a", "b"])


def _mixed(columns: list[np.ndarray]) -> np.ndarray:
    """A hash of each row of ``columns``."""
    mixed = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        mixed = (mixed ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _phrase_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """``FILTER_BITS`` bits, of which those of all ``phrases`` of ``length`` words are set."""
    bits = FILTER_BITS

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).flatten().to_numpy().reshape(-1, length)
            at = _mixed(list(words.T)) % np.uint64(bits)
            mask = np.uint64(1) << (at % np.uint64(64))
            yield pa.RecordBatch.from_arrays([pa.array((at // np.uint64(64)).astype(np.int64)), pa.array(mask.view(np.int64))], ["slot", "mask"])

    slots = phrases.select("words").mapInArrow(places, "slot bigint, mask bigint").groupBy("slot").agg(F.bit_or("mask").alias("mask")).toPandas()
    found = np.zeros(bits // 64, np.uint64)
    found[slots["slot"].to_numpy(np.int64)] = slots["mask"].to_numpy(np.int64).view(np.uint64)
    return found


def _counts_by_words(sequences: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """``(a, b, n)`` as from :func:`_pair_counts`, for phrases of ``length`` words, from sequences of single words.

    Only distinct phrases are joined with the shorter ``phrases``, never their occurrences.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(_phrase_filter(phrases, length - 1))

    def count(ids: np.ndarray) -> tuple[np.ndarray, ...]:
        ids = np.concatenate([ids, np.full(length, GAP)])
        at = lambda k, size: [ids[i : len(ids) - k + 1 + i] for i in range(size)]
        parts = _mixed(at(length - 1, length - 1)) % np.uint64(len(shared.value) * 64)
        known = shared.value[parts // np.uint64(64)] >> (parts % np.uint64(64)) & np.uint64(1) == 1
        columns = at(length, length)
        kept = np.flatnonzero(known[:-1] & known[1:] & np.all([c != GAP for c in columns], axis=0))
        columns = [c[kept] for c in columns]
        # Phrases of equal hash may split each other's runs; the parts are added up later.
        order = np.argsort(_mixed(columns))
        columns = [c[order] for c in columns]
        new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        first = np.flatnonzero(np.concatenate([[True], new])[: len(order)])
        return *[c[first] for c in columns], np.diff(np.append(first, len(order)))

    names = [f"w{i}" for i in range(length)]
    counts = _frequent(sequences, count, names)
    for part, inside in (("a", names[:-1]), ("b", names[1:])):
        known = phrases.select(F.col("id").alias(part), *[F.get("words", F.lit(i)).alias(c) for i, c in enumerate(inside)])
        counts = counts.join(known, inside)
    return counts.select("a", "b", "n")


def _sequences(lists: list[np.ndarray], rows: pa.Array) -> pa.RecordBatch:
    """A batch of sequences; each begins with a gap, and several gaps in a row become one."""
    short = []
    for ids in lists:
        ids = np.concatenate([[GAP], ids])
        short.append(ids[(ids != GAP) | np.concatenate([[True], ids[:-1] != GAP])])
    return pa.RecordBatch.from_arrays([rows, pa.array(short, pa.list_(pa.int64()))], ["row", "ids"])


def _joined(places: DataFrame, phrases: DataFrame, keys: list[str]) -> DataFrame:
    """Sequences from single ``places`` (row, at and ``keys``), each numbered by a join with ``phrases``."""
    found = places.join(phrases.select(*keys, "id"), keys).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "id"))).alias("x"))
    follows = lambda x, i: F.coalesce(x["at"] == F.get("x", i - 1)["at"] + 1, F.lit(False))
    gap = F.lit(GAP).cast("bigint")
    ids = F.flatten(F.transform("x", lambda x, i: F.when(follows(x, i), F.array(x["id"])).otherwise(F.array(gap, x["id"]))))
    return found.select("row", ids.alias("ids"))


def _word_sequences(texts: DataFrame, words: DataFrame, max_broadcast: int) -> DataFrame:
    """``(row, ids)``: each text's frequent words by number, with gaps where others or the end of a piece stood."""
    texts = texts.select(F.monotonically_increasing_id().alias("row"), "lang", "text")
    if words.count() > max_broadcast:

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, lang, text in zip(*[batch.column(i) for i in range(3)]):
                    found = words_and_stops(text.as_py())
                    columns = [pa.repeat(row, len(found)), pa.array(range(len(found)), pa.int32()), pa.repeat(lang, len(found)), pa.array(found, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "at", "lang", "word"])

        placed = texts.mapInArrow(places, "row bigint, at int, lang string, word binary")
        return _joined(placed.where("word != X'2E'").withColumn("phrase", F.col("word").cast("string")), words, ["lang", "phrase"])

    known: dict[str, dict[bytes, int]] = {}
    for lang, word, number in words.select("lang", F.col("phrase").cast("binary"), "id").toLocalIterator():
        known.setdefault(lang, {})[bytes(word)] = number
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part, lists = batch.slice(low, 256), []
                for lang, text in zip(part.column(1).to_pylist(), part.column(2)):
                    found = words_and_stops(text.as_py())
                    lists.append(np.fromiter(map(shared.value.get(lang, {}).get, found, repeat(GAP)), np.int64, len(found)))
                yield _sequences(lists, part.column(0))

    return texts.mapInArrow(run, "row bigint, ids array<bigint>")


def _next_sequences(sequences: DataFrame, phrases: DataFrame) -> DataFrame:
    """``sequences`` with the numbers of longer phrases, each where the first of its two parts stood."""
    table = phrases.select("a", "b", "id").orderBy("a", "b").toPandas()
    shared = sequences.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy(np.int64) for c in table))

    def numbers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Numbers of the pairs: a search for the first part's stretch, then for the second part within it."""
        first, second, number = shared.value
        low, high = np.searchsorted(first, a), np.searchsorted(first, a, side="right")
        end = high
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (second[np.minimum(middle, len(second) - 1)] < b)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at = np.minimum(low, len(second) - 1)
        return np.where((low < end) & (second[at] == b), number[at], GAP)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                ids, sizes = part.column(1).flatten().to_numpy(), part.column(1).value_lengths().to_numpy()
                longer = np.append(numbers(ids[:-1], ids[1:]), GAP) if len(shared.value[0]) and len(ids) else np.full(len(ids), GAP)
                yield _sequences(np.split(longer, np.cumsum(sizes)[:-1]), part.column(0))

    return sequences.select("row", "ids").mapInArrow(run, "row bigint, ids array<bigint>")


def _ranked(phrases: DataFrame) -> DataFrame:
    """``phrases`` with an ``id`` from 0 by falling frequency."""
    ordered = running_offsets(phrases.withColumn("rarity", -F.col("n")), ["rarity", "lang", "phrase"], -1, out_col="id")
    return materialize(ordered.drop("rarity"), "phrases")


def _longer(counts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Phrases one word longer, from counted pairs of overlapping ``phrases``.

    ``heads`` lists how often the phrase's first word occurs, its first two, and so
    on to the whole; ``tails`` does so from the end.
    """
    first = phrases.select(F.col("id").alias("a"), "lang", F.col("phrase").alias("start"), "heads", F.col("words").alias("before"))
    second = phrases.select(F.col("id").alias("b"), "last", "tails", "words")
    return counts.join(first, "a").join(second, "b").select(
        "a", "b", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n",
        F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"),
        F.concat(F.slice("before", 1, 1), "words").alias("words"),
    )


def _scored(phrases: DataFrame, longer: DataFrame | None, covered: int) -> DataFrame:
    """Phrases that no longer one covers, with the cut that scores lowest."""
    if longer is not None:
        around = longer.select(F.explode(F.array("a", "b")).alias("id"), F.col("n").alias("around")).groupBy("id").agg(F.max("around").alias("around"))
        free = F.col("around").isNull() | (F.col("around").cast("decimal(38,0)") * 100 < F.col("n").cast("decimal(38,0)") * covered)
        phrases = phrases.join(around, "id", "left").where(free)
    # Decimals, as the scaled count can pass 64 bits.
    score = F.expr(f"cast(cast(n AS decimal(28,0)) * {SCORE_SCALE} div (cast(cut.l AS decimal(28,0)) + cut.r) AS bigint)")
    cuts = F.transform(F.sequence(F.lit(1), F.size("heads") - 1), lambda k: F.struct(k.alias("k"), F.get("heads", k - 1).alias("l"), F.get("tails", F.size("heads") - k - 1).alias("r")))
    cuts = phrases.select("lang", "phrase", "n", F.explode(cuts).alias("cut")).select("lang", "phrase", "n", F.struct(score.alias("score"), "cut.k", "cut.l", "cut.r").alias("cut"))
    return cuts.groupBy("lang", "phrase", "n").agg(F.min("cut").alias("cut")).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, longest: int = LONGEST, top: int = TOP, max_broadcast: int = MAX_BROADCAST) -> DataFrame:
    """The best ``top`` phrases of two to ``longest`` words per language of ``docs``, which needs text and lang.

    Phrases lie within pieces of text between ``.,;:!?`` and line ends, A-Z count as
    a-z, and a phrase must occur ``MIN_COUNT`` times. Cut in two parts that occur ``l`` and ``r``
    times, a phrase that occurs ``a`` times scores ``2 * a / (l + r)`` in millionths,
    rounded down; the cut with the lowest score counts. ``n`` are all words of the
    language. Phrases that mostly occur inside one longer phrase are left out.
    Null texts count as empty, null languages as ``und``; repeated rows all count. Other columns are not read.
    """
    texts = _texts(docs)
    words = materialize(_word_counts(texts), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= MIN_COUNT)
    level = _ranked(frequent.select("lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n", F.array("n").alias("heads"), F.array("n").alias("tails")))
    level = level.withColumn("words", F.array("id"))
    sequences = single = materialize(_word_sequences(texts, level, max_broadcast), "word-sequences")
    levels, many = [], False
    for length in range(2, longest + 1):
        level = _ranked(_longer(_counts_by_words(single, level, length) if many else _pair_counts(sequences), level))
        levels.append(level)
        many = many or level.count() > max_broadcast
        if length < longest and not many:
            sequences = materialize(_next_sequences(sequences, level), "phrase-sequences")
    found = _scored(levels[-1], None, COVERED)
    for phrases, longer in zip(levels, levels[1:]):
        found = found.union(_scored(phrases, longer, COVERED))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = found.withColumn("rank", place).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases per language of the stored ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
