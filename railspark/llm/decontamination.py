"""Benchmark decontamination: finds test passages in training texts, changed words included.

A spaced seed is a fixed mask over neighbouring words: the words under its ones
are hashed together, those under its zeros are ignored. A changed word therefore
spoils only the seeds that look at it. Seeds of the benchmark are joined with
those of every position of every document. At each hit the passage is laid over
the document, word by word. A long enough stretch in which most words are equal
decides, whatever share of the passage it is.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators.keys import BROADCAST_MAX_ROWS, broadcast_if_small

#: Five words decide in each mask. With a fifth of the words changed at random, over 99 % of 25-word passages still hit.
MASKS = ("111011", "1101101", "10110011")
MIN_OVERLAP = 0.8
#: Words in place that make a stretch count; shorter passages count as a whole.
MIN_STRETCH = 13
#: So many words put in or left out may lie between two parts of a stretch.
MAX_SHIFT = 2
#: Texts of fewer words than the shortest mask looks at.
BRIEF = rf"^[^\p{{L}}\p{{N}}]*+(?:[\p{{L}}\p{{N}}]++[^\p{{L}}\p{{N}}]*+){{1,{len(MASKS[0]) - 1}}}\z"


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _seeds(words: str, at: Column) -> Column:
    """One hash per mask of the words under its ones, starting at ``at``."""
    return F.array(*[
        F.xxhash64(F.lit(number), *[F.get(words, at + k) for k, look in enumerate(mask) if look == "1"])
        for number, mask in enumerate(MASKS)
    ])


def _in_place(start: Column) -> Column:
    """For each word of ``passage`` whether ``words`` has it in place, the passage beginning at ``start``.

    Words shifted by up to ``MAX_SHIFT`` count too if two neighbours on one side are shifted alike.
    """
    def equal(k: Column, shift: int) -> Column:
        at = start + k + shift
        return F.coalesce(F.when((at >= 0) & (k >= 0), F.get("words", at) == F.get("passage", k)), F.lit(False))

    def found(_: Column, k: Column) -> Column:
        here = equal(k, 0)
        for shift in (x for n in range(1, MAX_SHIFT + 1) for x in (n, -n)):
            beside = (equal(k - 1, shift) & (equal(k - 2, shift) | equal(k + 1, shift))) | (equal(k + 1, shift) & equal(k + 2, shift))
            here = here | (equal(k, shift) & beside)
        return here

    return F.transform("passage", found)


def _has_stretch(gaps: Column, size: Column, min_overlap: float) -> Column:
    """Whether some stretch has enough words, and its share of words, in place.

    ``gaps`` are the positions of the words out of place, with -1 before them. A
    stretch with twice as many words in place has a half that will do as well, so
    few gaps need to be looked across.
    """
    across = range(int((1 - min_overlap) / min_overlap * 2 * MIN_STRETCH) + 1)
    length = lambda x, i, n: F.coalesce(F.get(gaps, i + n + 1), size) - x - 1
    # Counted in thousandths, so that a share that is just reached is not lost to rounding.
    enough = lambda x, i, n: (length(x, i, n) - n >= MIN_STRETCH) | (length(x, i, n) == size)
    good = lambda x, i, n: enough(x, i, n) & (1000 * n <= round(1000 * (1 - min_overlap)) * length(x, i, n))
    return F.size(F.filter(gaps, lambda x, i: reduce(or_, [good(x, i, n) for n in across]))) > 0


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP, max_broadcast: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Benchmark passages that documents contain: one row per document and item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are not read. ``start_word`` is where the passage begins in the document (its
    first words may be cut off, the position is then negative), ``overlap`` the
    share of the passage's words found in place. ``min_overlap`` is the least such
    share within a stretch that has ``MIN_STRETCH`` words in place. Null
    and empty texts match nothing. Passages shorter than the shortest mask match
    only documents that consist of them, as so few words also meet by chance
    within a text. Repeated rows give one result. A benchmark with more than
    ``max_broadcast`` seeds is joined by a shuffle.
    """
    passages = benchmark.select("item_id", _words(F.col("text")).alias("passage")).distinct()
    items = passages.where(F.size("passage") >= len(MASKS[0])).withColumn("item", F.xxhash64("item_id", "passage"))
    places = items.select("item", "passage", F.posexplode("passage").alias("item_at", "_"))
    places = places.where(F.col("item_at") <= F.size("passage") - len(MASKS[0]))
    seeds = places.select("item", "item_at", F.size("passage").alias("size"), F.explode(_seeds("passage", F.col("item_at"))).alias("seed"))

    texts = docs.select("doc_id", _words(F.col("text")).alias("words"))
    start = F.col("at") - F.col("item_at")

    def beside(start: Column) -> Column:
        """The words that the passage can be laid over; a long text with many hits would not fit in memory once for each."""
        return F.slice("words", F.greatest(start - MAX_SHIFT, F.lit(0)) + 1, F.col("size") + 2 * MAX_SHIFT).alias("words")

    if seeds.count() <= max_broadcast:
        spots = texts.select("doc_id", "words", F.posexplode("words").alias("at", "_"))
        spots = spots.select("doc_id", "words", "at", F.explode(_seeds("words", F.col("at"))).alias("seed"))
        hits = spots.join(F.broadcast(seeds), "seed").select("doc_id", beside(start), "item", start.alias("start_word"))
    else:  # positions are shuffled without their text, which only documents with a hit get back
        texts = texts.withColumn("text_hash", F.xxhash64("doc_id", "words"))
        spots = texts.select("text_hash", "words", F.posexplode("words").alias("at", "_"))
        spots = spots.select("text_hash", "at", F.explode(_seeds("words", F.col("at"))).alias("seed"))
        places_hit = spots.join(seeds, "seed").select("text_hash", "item", "size", start.alias("start_word")).distinct()
        hits = texts.join(places_hit, "text_hash").select("doc_id", beside(F.col("start_word")), "item", "start_word")
    hits = hits.join(broadcast_if_small(items), "item")
    apart = F.filter(F.transform(_in_place(F.least("start_word", F.lit(MAX_SHIFT))), lambda x, k: F.when(~x, k)), lambda k: k.isNotNull())
    # As the element of an array, the gaps are computed once for all that reads them.
    judged = F.transform(F.array(F.concat(F.array(F.lit(-1)), apart)), lambda gaps: F.struct(
        _has_stretch(gaps, F.size("passage"), min_overlap).alias("good"), (1 - (F.size(gaps) - 1) / F.size("passage")).alias("overlap")
    ))
    found = hits.select("doc_id", "item_id", "start_word", F.inline(F.filter(judged, lambda x: x["good"])))
    best = F.max(F.struct("overlap", (-F.col("start_word")).alias("before")))
    found = found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start_word"), F.col("best.overlap").alias("overlap")
    )
    brief = passages.where(F.size("passage").between(1, len(MASKS[0]) - 1))
    if brief.isEmpty():  # saves reading the documents once more
        return found
    whole = docs.where(F.col("text").rlike(BRIEF)).select("doc_id", _words(F.col("text")).alias("passage")).join(broadcast_if_small(brief), "passage")
    return found.unionByName(whole.select("doc_id", "item_id", F.lit(0).alias("start_word"), F.lit(1.0).alias("overlap")).distinct())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the stored ``benchmark`` in the stored ``documents``."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlaps(docs, benchmark)
