"""Web archives: WARC files of captured pages, and one index over all captures.

Each task writes the captures it holds to an archive file of its own. Pages with
equal payloads are stored once; the other captures only refer to it. Reading an
archive back gives a run of index lines, sorted where it was read. The runs are
dealt into ranges of the index order, and each range merges its parts of the runs
with a loser tree, which yields every page's capture history in global order.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta, timezone
from hashlib import sha1
from itertools import islice
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.session import materialize, new_output_dir

#: Capture time of page 0 where a table has no times: pages are numbered in capture order, one a second.
FIRST_CAPTURE = datetime(2026, 1, 1, tzinfo=timezone.utc)

#: Capture times repeat after so many pages, as dates end with the year 9999.
LAST_SECOND = 250 * 10**9

#: A task begins a new archive file when one has reached this size.
ARCHIVE_BYTES = 1 << 30
#: Index lines that a task merges at a time, some 250 bytes each.
LINES_PER_RANGE = 200_000

_INDEX = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url_key string, captured_at string, file string, offset bigint, length bigint"
)
_NAMES = [column.split()[0] for column in _INDEX.split(", ")]


def url_key(url: str | None) -> str:
    """A key that sorts a site's pages together: host labels reversed, then path and query, without scheme and fragment."""
    host, slash, rest = re.sub(r"^[^:/?#]*://", "", url or "").split("#")[0].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has no payload but names the capture that holds it."""
    digest = base64.b32encode(sha1(payload).digest()).decode()
    time = FIRST_CAPTURE + timedelta(seconds=(page_id or 0) % LAST_SECOND)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {time:%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) into gzipped WARC files; returns ``(file)``.

    Of equal payloads, the capture with the largest page_id holds it. A task that
    is run again writes a new file, and only files of finished tasks are returned.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    holders = rows.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "holder")
    rows = rows.join(materialize(holders, "payload-holders"), "digest", "left")
    refers_to = F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        names, out = [], None
        for batch in batches:
            for page_id, url, data, other in zip(*[batch.column(i) for i in range(4)]):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    store.create_dir(top, recursive=True)
                    out = store.open_output_stream(f"{top}/{names[-1]}", compression=None)
                member = zlib.compressobj(wbits=31, level=4)  # a gzip member for each record, so that any can be read alone
                out.write(member.compress(_record(page_id.as_py(), url.as_py(), data.as_py(), other.as_py())) + member.flush())
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])

    return rows.select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(write, "file string")


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, stored length, headers and block of each record of a gzipped WARC file."""
    at, rest = 0, b""
    while data := rest or stream.read(1 << 20):
        member, parts, used = zlib.decompressobj(wbits=31), [], 0
        while data:
            parts.append(member.decompress(data))
            used += len(data) - len(member.unused_data)
            if member.eof:
                break
            data = stream.read(1 << 20)
        rest = member.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield at, used, headers, block[: int(headers["Content-Length"])]
        at += used


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Index lines of all records in ``files``; those of one file are a sorted run."""

    def line(name: str, at: int, used: int, headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(sha1(payload).digest()).decode() != digest):
            raise ValueError(f"damaged record at {at} in {name}")
        ids = [int(headers[k]) if k in headers else None for k in ("X-Page-ID", "X-Refers-To-Page-ID")]
        return ids[0], size, digest, headers["WARC-Type"], ids[1], url_key(headers.get("WARC-Target-URI")), headers["WARC-Date"], name, at, used

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{top}/{name}", compression=None) as stream:
                    lines = [line(name, *record) for record in read_records(stream)]
                lines.sort(key=_order)
                for low in range(0, len(lines), 10_000):
                    yield _batch(lines[low : low + 10_000])

    return files.mapInArrow(read, _INDEX)


def _order(line: tuple) -> tuple:
    """URL key and time; a page without id comes first among captures of one second."""
    return line[5], line[6], line[0] is not None, line[0] or 0, line[7], line[8]


def _batch(lines: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lines), types)], _NAMES)


def _lines(batches: list[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for low in range(0, batch.num_rows, 1000):
            yield from zip(*[c.to_pylist() for c in batch.slice(low, 1000).columns])


def merge_runs(runs: Sequence[Iterable[Any]], key: Callable[[Any], Any] = lambda x: x) -> Iterator[Any]:
    """Merge sorted runs with a loser tree: each step replays only the winner's path to the root.

    Of each run only the next item is held.
    """
    k, sources = len(runs), [iter(run) for run in runs]

    def head(i: int) -> tuple:
        for item in sources[i]:
            return 0, key(item), i, item
        return 1, None, i, None  # the run has ended

    heads = [head(i) for i in range(k)]
    less = lambda a, b: a[0] < b[0] or a[0] == b[0] == 0 and a[1:3] < b[1:3]
    losers = [-1] * k  # losers[1:] are the inner nodes; leaf i hangs below node (i + k) // 2
    winners = [-1] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if less(heads[b], heads[a]) else (a, b)
    best = winners[1] if k > 1 else 0
    while k and heads[best][0] == 0:
        yield heads[best][3]
        heads[best] = head(best)
        node = (best + k) // 2
        while node:
            if less(heads[losers[node]], heads[best]):
                best, losers[node] = losers[node], best
            node //= 2


def merge_index(lines: DataFrame) -> DataFrame:
    """All index lines in global order of URL key and time; partitions follow each other.

    Within a range Spark sorts the lines by run, so that each run arrives whole and
    in order. They are kept as column batches and read again while they merge.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            names = batch.column("file").dictionary_encode()
            starts = [0, *(np.flatnonzero(np.diff(names.indices.to_numpy())) + 1).tolist(), batch.num_rows]
            for low, high in zip(starts, starts[1:]):
                if high > low:
                    runs.setdefault(batch.column("file")[low].as_py(), []).append(batch.slice(low, high - low))
        merged = merge_runs([_lines(run) for run in runs.values()], _order)
        while part := list(islice(merged, 10_000)):
            yield _batch(part)

    ranges = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines.count() // LINES_PER_RANGE + 1)
    order = ["url_key", "captured_at", F.col("page_id").asc_nulls_first(), "file", "offset"]
    return lines.repartitionByRange(ranges, *order).sortWithinPartitions("file", *order).mapInArrow(merge, _INDEX)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to WARC files under ``folder``, read them back and return the merged index.

    One row per row of ``pages``: payload size and digest, whether the record
    holds its payload (``response``) or refers to another page's (``revisit``),
    and where it lies. Of equal payloads the largest page_id holds it, in each row
    where rows share that id. A null html is an empty payload; pages without url sort
    first; an empty table writes nothing. Columns other than page_id, url and
    html are not read. ``folder`` is a path or URI that every executor reaches.
    """
    files = materialize(write_archives(pages, folder), "archive-files")
    spread = files.repartition(max(1, files.count()))
    return merge_index(materialize(read_archives(spread, folder), "archive-runs"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stored ``pages`` in the shared folder and list all captures in order."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), new_output_dir(spark, "archives"))
