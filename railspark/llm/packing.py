"""Packing tokenized documents into training sequences by best-two-fit.

Only documents longer than a sequence are cut. A sequence is filled greedily
with the longest piece that still fits. Then its smallest piece is taken out
again if two unpacked pieces fill the widened gap more tightly. Pieces are
dealt at random into groups of bounded size, each packed in a task of its own;
only the last sequences of a group may stay part empty.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railspark.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces packed in one task, on average.
GROUP_PIECES = 8192
#: Words whose ids a task remembers.
KNOWN_WORDS = 500_000
PUNCTUATION = string.punctuation.encode()


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return Tokenizer.from_str(definition), {}


def _plain(word: str) -> bool:
    return word.isascii() and word.isalpha() and word.islower()


def token_ids(texts: list[str], definition: str) -> list[bytes]:
    """Each text's ids as little-endian 32-bit numbers.

    The vocabulary ignores case, drops white space, never joins words across it
    and splits punctuation off. So each distinct word is tokenized once and
    remembered, apart from the punctuation behind it. Texts that may hold a
    special token, where case counts, are tokenized whole.
    """
    tokenizer, known = _tokenizer(definition)

    letters = tokenizer.model.tokenize  # plain lower-case letters need no normalizing or splitting, only the merges

    def encode(parts: list[str]) -> list[bytes]:
        whole = iter(tokenizer.encode_batch_fast([x for x in parts if not _plain(x)], add_special_tokens=False))
        ids = [[t.id for t in letters(x)] if _plain(x) else next(whole).ids for x in parts]
        joined = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [0, *accumulate(4 * len(x) for x in ids)]
        return [joined[a:b] for a, b in zip(ends, ends[1:])]

    if len(known) > KNOWN_WORDS:
        known.clear()
    split = [[] if "<|" in text else text.encode().lower().replace(b"\n", b" ").split(b" ") for text in texts]
    new = set().union(*split).difference(known)
    marked = {}
    for word in new:
        stem = word.rstrip(PUNCTUATION)
        if len(stem) < len(word) and stem.decode().lower()[-1:].isalpha():
            marked[word] = stem, word[len(stem) :]
    plain = list(new.difference(marked).union(*marked.values()).difference(known))
    known.update(zip(plain, encode([w.decode() for w in plain])))
    known.update((word, known[stem] + known[marks]) for word, (stem, marks) in marked.items())
    return [
        encode([text])[0] if "<|" in text else b"".join(map(known.__getitem__, words))
        for text, words in zip(texts, split)
    ]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: every document's ids and an end id, cut only where longer.

    ``docs`` needs doc_id and text. A null or empty text is its end id alone.
    ``ids`` (little-endian 32-bit numbers) comes with ``keep_ids``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(json.dumps(json.load(file), ensure_ascii=False))
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * capacity
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows, part = [], batch.slice(low, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), token_ids(texts, definition.value)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), width)):
                        cut = ids[at : at + width]
                        rows.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut), *([cut] if keep_ids else [])))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def best_two_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """For each length, the number of its sequence and its offset there."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = 0  # bit n is set while a piece of length n waits
    for i, n in enumerate(lengths):
        waiting[n].append(i)
        present |= 1 << n
    largest = lambda room: (present & ((1 << (room + 1)) - 1)).bit_length() - 1

    def take(n: int) -> int:
        nonlocal present
        i = waiting[n].pop()
        if not waiting[n]:
            present &= ~(1 << n)
        return i

    def two_for(room: int, least: int) -> tuple[int, int] | None:
        """The two waiting lengths that fill ``room`` best, if they fill more than ``least``."""
        best, pair, a = least, None, largest(room - 1)
        while a > 0 and 2 * a > best:
            b = largest(min(a, room - a))
            if b == a and len(waiting[a]) < 2:
                b = largest(a - 1)
            if b > 0 and a + b > best:
                best, pair = a + b, (a, b)
                if best == room:
                    break
            a = largest(a - 1)
        return pair

    sequence, offset, number = [0] * len(lengths), [0] * len(lengths), 0
    while present:
        held, room = [], capacity
        while room and (n := largest(room)) > 0:
            held.append((n, take(n)))
            room -= n
        while room and present and len(held) > 1:
            n, i = held[-1]  # greedy filling takes ever smaller pieces, so the last is the smallest
            if (pair := two_for(room + n, n)) is None:
                break
            held.pop()
            held += [(m, take(m)) for m in pair]
            waiting[n].append(i)
            present |= 1 << n
            room += n - sum(pair)
            held.sort(reverse=True)
        at = 0
        for n, i in held:
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and gapless ``offset`` there.

    Every row of ``docs`` is packed, rows without doc_id and repeated rows too;
    an empty table gives no pieces. Other columns than doc_id and text are not read.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, keep_ids), "token-pieces")
    groups = -(-pieces.count() // GROUP_PIECES)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(1, groups))))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(rows["length"].tolist(), capacity)
        return rows.assign(sequence_id=rows["part"] * 2**32 + sequence, offset=offset).drop(columns="part")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"
    return dealt.groupBy("part").applyInPandas(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``documents``, packed with the word vocabulary in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
