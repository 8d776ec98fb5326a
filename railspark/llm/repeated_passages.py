"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over each text and cuts it where the hash of the last sixteen
bytes meets a condition. Cuts depend on nearby content only, so text inserted
before a passage shifts its chunks without changing them. What is compared, by
digest, are stretches of neighbouring chunks just long enough to be a passage, one
from and one up to every chunk. Any longer passage is covered by such stretches,
while its short chunks, which other documents hold as common phrases, don't split
it. Of equal stretches the one in the document with the smallest id is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.session import materialize

#: One word start in so many begins a chunk.
WORDS_PER_CHUNK = 6
#: Shortest repeated passage. The chunks at its ends are cut off, so about 50 words are surely found.
MIN_CHARS = 100

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the chunks of a UTF-8 text begin, the first being 0."""
    rolling = _GEAR[data]
    for reach in (1, 2, 4, 8):  # doubles the window: each byte's gear value moves up two bits a step
        rolling[reach:] = rolling[reach:] + (rolling[:-reach] << np.uint32(2 * reach))
    white = data <= 32
    starts = np.flatnonzero(white[:-1] & ~white[1:])
    cut = (rolling[starts] >> np.uint32(8)) % np.uint32(WORDS_PER_CHUNK) == 0
    return np.concatenate([[0], starts[cut] + 1])


def stretches(edges: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last edge of the shortest runs of chunks with ``least`` characters, from and up to every chunk.

    ``edges`` are the chunks' bounds in characters. Runs found both ways are given once.
    """
    n = len(edges)
    to = np.searchsorted(edges, edges[:-1] + least)
    begin = np.flatnonzero(to < n)
    since = np.searchsorted(edges, edges[1:] - least, "right") - 1
    end = np.flatnonzero(since >= 0) + 1
    both = np.unique(np.concatenate([begin * n + to[begin], since[end - 1] * n + end]))
    return both // n, both % n


def _digests(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 512):
            ids, digests, begins, ends = [], [], [], []
            part = batch.slice(low, 512)
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                if doc_id is None or not text:
                    continue
                data = np.frombuffer(text, np.uint8)
                edges = np.append(chunk_starts(data), len(data))
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[edges]  # code points before each edge
                first, last = stretches(chars, max(1, min_chars))
                digests += [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(edges[first].tolist(), edges[last].tolist())]
                ids.append(np.full(len(first), doc_id))
                begins.append(chars[first])
                ends.append(chars[last])
            if ids:
                columns = [np.array(digests, np.uint64).view(np.int64), np.concatenate(ids)]
                columns += [np.concatenate(x).astype(np.int32) for x in (begins, ends)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["digest", "doc_id", "start", "end"])


def repeated_passages(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, start, end, kept_in)``: passages that a document with a smaller id holds too.

    Offsets are code points, the end exclusive; ``kept_in`` is the document that
    keeps the passage. Where passages of several documents overlap, the later one
    is given without the overlap. ``docs`` needs doc_id and text. Rows
    without either have no passages, and repeats within one document or among
    rows that share an id are left alone. Other columns are not read.
    """
    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    digests = found.mapInArrow(lambda batches: _digests(batches, min_chars), "digest bigint, doc_id bigint, start int, end int")
    digests = materialize(digests, "stretches")
    kept = digests.groupBy("digest").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"))
    # Written first, so that the join shuffles both sides itself and can split a very common stretch.
    kept = materialize(kept.where(F.col("kept_in") < F.col("last")).select("digest", "kept_in"), "repeated-stretches")
    repeated = digests.join(kept, "digest").where(F.col("doc_id") > F.col("kept_in"))
    along = Window.partitionBy("doc_id").orderBy("start", "end", "kept_in")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    follows = (F.col("reached") >= F.col("start")) & (F.lag("kept_in").over(along) == F.col("kept_in"))
    runs = repeated.withColumn("reached", reached).withColumn("begins", F.when(follows, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("begins").over(along)).withColumn("start", F.greatest("start", "reached"))
    passages = runs.groupBy("doc_id", "run", "kept_in").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return passages.where(F.col("start") < F.col("end")).select("doc_id", "start", "end", "kept_in")


def drop_repeated_passages(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``; all rows and columns stay."""
    spans = repeated_passages(docs, min_chars).groupBy(F.col("doc_id").alias("_id")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans")
    )
    rows = docs.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id") == F.col("_id"), "left")
    text, spans = F.col("row.text"), F.col("_spans")
    gap = lambda s, i: F.substring(text, s["end"] + 1, F.coalesce(F.get(spans, i + 1)["start"], F.length(text)) - s["end"])
    rest = F.concat(F.substring(text, F.lit(1), F.get(spans, F.lit(0))["start"]), F.array_join(F.transform(spans, gap), ""))
    return rows.select(*[
        F.when(spans.isNull(), text).otherwise(rest).alias(c) if c == "text" else F.col("row").getField(c).alias(c)
        for c in docs.columns
    ])


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the stored ``documents``."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
