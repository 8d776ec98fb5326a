"""Column expressions whose meaning differs from Spark's defaults.

* search terms are LIKE patterns with backslash escapes of any character;
* form text is parsed strictly into ids and timestamps;
* random draws are seeded hashes of the row number, so a generated table does
  not depend on how Spark partitions the work;
* ``round`` halves to even, as the seed script's integer casts do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIKE_SPECIAL = "%_\\"


def like_pattern(term: str) -> str:
    """Turn a search term into a Spark LIKE pattern with the same meaning.

    The term is wrapped in ``%`` first, so a trailing backslash escapes the
    closing ``%``. A backslash makes the next character literal; Spark accepts
    an escape only before ``%``, ``_`` or ``\\``, so other escapes are dropped
    and leave the character itself.
    """
    p = "%" + term + "%"
    out = []
    i = 0
    while i < len(p):
        c = p[i]
        if c == "\\" and i + 1 < len(p):
            n = p[i + 1]
            out.append("\\" + n if n in _LIKE_SPECIAL else n)
            i += 2
            continue
        if c == "\\":
            out.append("\\\\")
        else:
            out.append(c)
        i += 1
    return "".join(out)


def matches_term(col: Column, term: str | None) -> Column | None:
    """Case-insensitive pattern match on the text form of ``col``.

    Returns None for an empty term: the caller skips the filter, which keeps
    rows whose value is NULL.
    """
    if term is None or term == "":
        return None
    return F.lower(col.cast("string")).like(like_pattern(term).lower())


def text_key(*cols: Column) -> Column:
    """A row key as text: ids in decimal, text as stored, parts joined by ':'."""
    parts = [c.cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    joined = [parts[0]]
    for p in parts[1:]:
        joined += [F.lit(":"), p]
    return F.concat(*joined)


def over_length(col: Column, limit: int) -> Column:
    """True when the text is longer than ``limit`` beyond trailing ordinary spaces."""
    return F.length(F.rtrim(col)) > F.lit(limit)


_TIME_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"
)


def parse_id(text: Column) -> Column:
    """Text to a 64-bit id: optional sign and ASCII digits, spaces around allowed.

    '' and unreadable text give NULL; use :func:`unreadable` to tell them apart.
    """
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def parse_time(text: Column) -> Column:
    """Text to a timestamp: ``YYYY-MM-DD`` with optional ``HH:MM[:SS[.f]]``.

    The regular expression admits only ISO shapes (Spark alone reads a bare
    year as a timestamp); ``try_cast`` then rejects impossible dates and times.
    """
    t = F.trim(text)
    return F.when(t.rlike(_TIME_RE), t.try_cast("timestamp_ntz"))


def unreadable(text: Column, parsed: Column) -> Column:
    """A non-blank field whose parse gave NULL."""
    return (text != F.lit("")) & parsed.isNull()


def uniform(seed: str, column: str, i: Column) -> Column:
    """A draw in [0, 1): the first 8 hex digits of md5('seed:column:i') / 2^32."""
    h = F.md5(F.concat(F.lit(f"{seed}:{column}:"), i.cast("string")))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def pick(u: Column, n: Column | int) -> Column:
    """``round(u * (n - 1) + 1)`` with halves to even, as an integer cast rounds."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.rint(u * (n - F.lit(1)) + F.lit(1)).cast("bigint")
