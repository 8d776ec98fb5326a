"""URL rules, and block lists held in a cascade of Bloom filters.

A Bloom filter finds every listed key but also takes some others for listed.
Where all keys that will ever be asked for are known, those mistakes can be
listed in a second filter, the second's mistakes in a third, and so on until
none are left. The cascade then answers exactly for every key of the corpus and
is small enough to go to each task, so that no table of URLs is joined. Longer
lists are split by the keys' hashes, each part with a cascade of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.session import materialize

#: (verdict, host, start of path); the longest rule that fits decides.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Parts of host names that mark adult, gambling, drug, advertising and spam sites.
BLOCKED_TERMS = ("adult", "porn", "xxx", "casino", "poker", "bet", "bets", "pills", "viagra", "ads", "track", "spam")

#: Share of other keys that one level may take for listed.
FALSE_POSITIVES = 0.05
#: Most keys that the levels of one cascade hold together. At 6.2 bits a key they take 78 MB in every task.
MAX_KEYS = 100_000_000
#: Bits that one task sets; as many bytes divided by eight reach the driver in one piece.
BLOCK = 1 << 20


@dataclass(frozen=True)
class Level:
    bits: np.ndarray  # bytes, eight bits each
    size: int
    hashes: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for place in _places(keys, self.size, self.hashes):
            out &= (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        return out


def _places(keys: np.ndarray, size: int, hashes: int) -> list[np.ndarray]:
    """Bit numbers of 64-bit keys; each level has a size of its own, which makes its mistakes independent."""
    low, high = keys & np.uint64(0xFFFFFFFF), keys >> np.uint64(32)
    return [((low + np.uint64(i) * high + np.uint64(i * i)) % np.uint64(size)).astype(np.int64) for i in range(hashes)]


def _level(keys: DataFrame, count: int, number: int) -> Level:
    """A filter over the hashes in ``keys``. Tasks put its blocks of bits together, and the driver lines them up."""
    size = ceil(-count * log(FALSE_POSITIVES) / log(2) ** 2) + 64 + 2 * number + 1
    hashes = max(1, round(-log(FALSE_POSITIVES) / log(2)))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.unique(np.concatenate(_places(batch["key"].to_numpy(np.int64).view(np.uint64), size, hashes)))
            yield pd.DataFrame({"block": (found // BLOCK).astype(np.int32), "bit": (found % BLOCK).astype(np.int32)})

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BLOCK, np.uint8)
        bits[rows["bit"]] = 1
        return pd.DataFrame({"block": rows["block"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    blocks = keys.mapInPandas(places, "block int, bit int").groupBy("block").applyInPandas(block, "block int, bits binary")
    bits = np.zeros(ceil(size / BLOCK) * BLOCK // 8, np.uint8)
    for row in blocks.toLocalIterator():
        bits[row.block * BLOCK // 8 : (row.block + 1) * BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
    return Level(bits, size, hashes)


def in_cascade(key: Column, levels: Sequence[Level]) -> Column:
    """Whether a 64-bit key hash is listed: the first level that denies it decides."""

    @F.pandas_udf("boolean")
    def listed(keys: pd.Series) -> pd.Series:
        hashes = keys.to_numpy(np.int64).view(np.uint64)
        verdict, open_ = np.full(len(hashes), len(levels) % 2 == 1), np.ones(len(hashes), bool)
        for number, level in enumerate(levels):
            denied = open_ & ~level.holds(hashes)
            verdict[denied] = number % 2 == 1
            open_ &= ~denied
        return pd.Series(verdict)

    return listed(key)


def build_cascade(universe: DataFrame) -> list[Level]:
    """The levels for all keys that may be asked for: rows ``(key, listed)``, distinct 64-bit key hashes.

    Odd levels hold listed keys, even levels others. Each level after the first
    holds only what the one before it took wrongly. An empty list gives no levels.
    """
    levels: list[Level] = []
    inside, outside = universe.where("listed"), universe.where("NOT listed")
    while count := inside.count():
        levels.append(_level(inside.select("key"), count, len(levels)))
        mistaken = outside.where(in_cascade(F.col("key"), levels[-1:]))
        inside, outside = materialize(mistaken, "cascade"), inside
    return levels


def _parts(universe: DataFrame, max_keys: int) -> int:
    """How many cascades keep each below ``max_keys``, counting the mistakes that their further levels hold."""
    listed, others = universe.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    return max(1, ceil((listed + FALSE_POSITIVES * others) / (1 - FALSE_POSITIVES) / max_keys))


def judge_urls(
    pages: DataFrame, blocked_hosts: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, max_keys: int = MAX_KEYS
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every row of ``pages``, which needs page_id and url.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    A-Z lower-cased, the path from there to ``?`` or ``#``. A rule fits its host
    and all subdomains, if the path starts with the rule's. Where no rule fits,
    a host of ``blocked_hosts`` (column host) is blocked and any other allowed.
    A url that is null or has no ``://`` has an empty host and path. Nulls and
    repeats among blocked hosts don't matter. Other columns are not read.

    A list too long for one cascade of ``max_keys`` is split. The pages are then
    read once per part, and each part's verdicts are written before the next
    cascade is built, so that only one is held at a time.
    """
    url = F.coalesce("url", F.lit(""))
    after = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), upper, upper.lower())
    urls = pages.select("page_id", host.alias("host"), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1).alias("path"))

    listed = blocked_hosts.select(F.xxhash64("host").alias("key"), F.lit(True).alias("blocked")).where("host IS NOT NULL").distinct()
    asked = urls.select(F.xxhash64("host").alias("key")).distinct()
    universe = asked.join(listed, "key", "left").select("key", F.col("blocked").isNotNull().alias("listed"))
    universe = materialize(universe, "cascade")

    fits = lambda name, start: ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(start))
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    first = lambda given: F.coalesce(*[F.when(fits(r[1], r[2]), given(r)) for r in ordered], F.lit(None).cast("string"))

    def judged(urls: DataFrame, levels: list[Level]) -> DataFrame:
        blocked = in_cascade(F.xxhash64("host"), levels) if levels else F.lit(False)
        verdict = F.coalesce(first(lambda r: r[0]), F.when(blocked, "block").otherwise("allow"))
        return urls.select("page_id", "host", "path", first(lambda r: r[1] + r[2]).alias("rule"), verdict.alias("verdict"))

    parts = _parts(universe, max_keys)
    if parts == 1:
        return judged(urls, build_cascade(universe))
    # Hashed once more, as the filters use the bits of the key itself.
    within = lambda key, part: F.pmod(F.hash(key), F.lit(parts)) == part
    verdicts = [
        materialize(judged(urls.where(within(F.xxhash64("host"), part)), build_cascade(universe.where(within(F.col("key"), part)))), "url_verdicts")
        for part in range(parts)
    ]
    return reduce(DataFrame.unionByName, verdicts)


def hosts_with_terms(pages: DataFrame, terms: Sequence[str] = BLOCKED_TERMS) -> DataFrame:
    """Distinct hosts of ``pages`` in whose name one of ``terms`` stands between dots and hyphens."""
    host = F.lower(F.regexp_extract("url", "://([^/?#]*)", 1))
    return pages.select(host.alias("host")).distinct().where(F.col("host").rlike(rf"(?:^|[.-])(?:{'|'.join(terms)})(?:[.-]|$)"))


def judged_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the urls of the stored ``pages``; hosts named after blocked terms form the block list."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return judge_urls(pages, hosts_with_terms(pages))
