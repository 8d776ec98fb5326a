"""SimHash near-duplicates, found through tables of distances to reference fingerprints.

A text's fingerprint is the bitwise majority over the hashes of its word
shingles, so texts that share most shingles differ in few bits. Fingerprints
at most ``MAX_BITS`` bits apart are linked, and linked documents form a group.

Comparing all pairs would grow with the square of the corpus. Instead the 64
bits are cut into blocks, and a table holds, for every value of a block, its
Hamming distances to many reference fingerprints (the pivots). Fingerprints at
most ``MAX_BITS`` apart leave all but ``MAX_BITS`` blocks untouched, where all
their pivot distances agree; rows are joined on those distances. By the triangle
inequality two fingerprints are at least as far apart as their distances to any
pivot differ, so pairs with a larger difference are discarded. Survivors are
verified on their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm.components import connected_components
from railspark.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = 16
#: Fewest blocks; two untouched ones of 10 or 11 bits tell some four million fingerprints apart.
BLOCKS = 6
#: Rows of one join key that are compared in one task; more are split into slices.
SLICE_ROWS = 4096

# For each byte, its eight bits as eight one-byte counters.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64)[:, 0]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text: letters A-Z lower-cased, words split at ASCII white space.

    A bit is set if more than half of the shingles' hashes have it. Fewer words
    than a shingle make one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-shingle_words]]
    stops = ends[min(shingle_words, len(words)) - 1 :]
    hash_of = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_of(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, count=len(stops)
    )
    # Eight counters share a 64-bit word; up to 255 hashes are added before any can overflow.
    lanes = np.add.reduceat(_LANES[hashes.view(np.uint8).reshape(-1, 8)], np.arange(0, len(hashes), 255), axis=0)
    counts = lanes.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every document, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def blocks_for(count: int) -> int:
    """Blocks that keep chance meetings as rare for ``count`` fingerprints as for few.

    With more blocks more of them stay untouched, which makes longer keys, and
    each fingerprint has more keys.
    """
    return next(n for n in range(BLOCKS, 17) if count <= 2 << (64 * (n - MAX_BITS) // n) or n == 16)


@cache
def _blocks(count: int) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], int]:
    """Per block: its first bit, the pivot distances of each value, and a number for each distinct row of them."""
    pivots = np.random.default_rng(64).integers(0, 2**64, PIVOTS, dtype=np.uint64)
    edges = [64 * i // count for i in range(count + 1)]
    out = []
    for low, high in zip(edges, edges[1:]):
        values = np.arange(1 << (high - low), dtype=np.uint64)
        own = (pivots >> np.uint64(low)) & np.uint64(len(values) - 1)
        distances = np.bitwise_count(values[:, None] ^ own).astype(np.int8)
        out.append((low, distances, np.unique(distances, axis=0, return_inverse=True)[1].reshape(-1).astype(np.int64)))
    return out, max(high - low for low, high in zip(edges, edges[1:]))


def _values(prints: np.ndarray, count: int) -> list[np.ndarray]:
    return [(prints >> np.uint64(low)) & np.uint64(len(table) - 1) for low, table, _ in _blocks(count)[0]]


def _keyed(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """A row for each choice of blocks that may be untouched, keyed by the pivot distances there."""
    blocks, width = _blocks(count)
    for batch in batches:
        signed = batch.column(0).to_numpy(zero_copy_only=False)
        cells = [cell[v] for (_, _, cell), v in zip(blocks, _values(signed.view(np.uint64), count))]
        for number, chosen in enumerate(combinations(range(count), count - MAX_BITS)):
            key = np.full(len(signed), number, np.int64)
            for b in chosen:
                key = (key << width) | cells[b]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(signed)], ["key", "fingerprint"])


def _linked_runs(keys: np.ndarray, signed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each run of equal keys, without listing every pair."""
    prints = signed.view(np.uint64)
    distances = sum(table[v] for (_, table, _), v in zip(_blocks(BLOCKS)[0], _values(prints, BLOCKS)))
    end = np.searchsorted(keys, keys, side="right")
    root = np.arange(len(keys))

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    links, at, step = [], np.arange(len(keys)), 1
    while len(at := at[at + step < end[at]]):
        near = np.abs(distances[at] - distances[at + step]).max(axis=1) <= MAX_BITS
        a = at[near]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= MAX_BITS]
        a = a[root[a] != root[a + step]]
        for x in a.tolist():
            if (p := top(x)) != (q := top(x + step)):
                root[max(p, q)] = min(p, q)
                links.append((x, x + step))
        while len(a) and (root != (up := root[root])).any():
            root = up
        step += 1
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return signed[pairs[:, 0]], signed[pairs[:, 1]]


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition that is sorted by key; a run of equal keys may span batches."""
    keys = signed = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        signed = np.concatenate([signed, batch.column(1).to_numpy()])
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if whole >= 1 << 16:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _linked_runs(keys[:whole], signed[:whole]))), ["a", "b"])
            keys, signed = keys[whole:], signed[whole:]
    yield pa.RecordBatch.from_arrays(list(map(pa.array, _linked_runs(keys, signed))), ["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``MAX_BITS`` apart.

    Not every near pair is listed, but all that are near are connected. A key
    with more than ``SLICE_ROWS`` rows is cut into slices, and each pair of
    slices is compared in a task of its own.
    """
    keys = partial(_keyed, count=blocks_for(prints.count()))
    keyed = materialize(prints.select("fingerprint").mapInArrow(keys, "key bigint, fingerprint bigint"), "simhash-keys")
    crowded = keyed.groupBy("key").count().where(F.col("count") > 1)
    crowded = crowded.select("key", F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    dealt = keyed.join(crowded, "key").select("key", "fingerprint", "slices", own.alias("own"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    part = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return (
        dealt.select(part.alias("part"), "fingerprint")
        .repartition("part").sortWithinPartitions("part", "fingerprint")
        .mapInArrow(_matched, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``, which needs doc_id and text.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest
    doc_id that links of at most ``MAX_BITS`` bits reach, the document itself
    included. A null text counts as empty, and texts without words are linked
    to each other. A row without doc_id takes the smallest id of its group, null
    if there is none. Other columns are not read.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash-prints")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(near_links(firsts))
    members = groups.join(firsts, F.col("node") == F.col("fingerprint")).select("fingerprint", "root", "first_id")
    smallest = members.groupBy("root").agg(F.min("first_id").alias("smallest"))
    grouped = members.join(smallest, "root").select("fingerprint", "smallest")
    classes = firsts.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")
    )
    # Written first, so that the join shuffles both sides itself and can split a large group of equal texts.
    classes = materialize(classes, "simhash-classes")
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
