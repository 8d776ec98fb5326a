"""Personal data: fixed patterns, and secrets found by weak supervision.

E-mail and IP addresses, card and phone numbers are found by their patterns.
Passwords, tokens and keys have no common pattern. For them every run of letters,
digits and underscores that holds a digit is a candidate, and so is every whole
value set after a word like ``token =`` or ``password:``. On these, labelers vote:
patterns, a gazetteer of words that announce a secret, and the context. No labels
are given. Expectation-maximisation estimates how reliable each labeler is from
how the votes agree, and the resulting probabilities train a naive Bayes
classifier on the form of the candidates, which decides. Everything runs as
DataFrame functions; what reaches the driver are a few dozen sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.session import materialize

# The look-behinds and possessive quantifiers change no match; they keep long runs of letters or digits linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "secret")

#: Words that announce a secret right after them.
ANNOUNCING = ("password", "passwd", "pwd", "passphrase", "secret", "token", "key", "apikey", "credential", "credentials", "bearer", "auth")
#: Those after which even a value without digits is a secret; "the key: patience" is none.
PASSWORD_WORDS = ANNOUNCING[:4]


def _set_after(words: Sequence[str]) -> str:
    """Matches where a value begins that a colon or equals sign gives to one of ``words``. The first look is short, as it is taken everywhere."""
    return rf"(?<=[:=]\x20?[\"']?)(?<=(?<![A-Za-z])(?i:{'|'.join(words)})[\"']?\x20?[:=]\x20?[\"']?)(?![\x20\"'])"


_VALUE = r"[^\s\"'<>,;]{7,}[^\s\"'<>,;.:)\]]"
CANDIDATE = "|".join((
    rf"{_set_after(ANNOUNCING)}(?=[^\s\"'<>,;]*[0-9]){_VALUE}",
    _set_after(PASSWORD_WORDS) + _VALUE,
    r"(?<![A-Za-z0-9_])[A-Za-z_]*+[0-9][A-Za-z0-9_]*+",
))

EM_ROUNDS = 12
#: Lists are folded in parts of this length, and texts cut in such pieces: a fold copies its list at every step, and a substring is counted off from the start.
PART = 512
#: Fixed spans that are compared with a candidate together, or not at all.
STRETCH = 64
_SPAN = "struct<start:int,end:int,value:string,before:string>"


def _fold(items: Column, found_type: str, add: Callable[[Column, Column], Column]) -> Column:
    """Folds ``items`` from ``at`` 0 and no ``found``; returns the ``(at, found)`` of each part of the list."""

    def next_part(parts: Column, low: Column) -> Column:
        at = F.coalesce(F.get(parts, F.size(parts) - 1)["at"], F.lit(0))
        start = F.struct(at.alias("at"), F.array().cast(f"array<{found_type}>").alias("found"))
        return F.concat(parts, F.array(F.aggregate(F.slice(items, low + 1, PART), start, add)))

    none = F.array().cast(f"array<struct<at:int,found:array<{found_type}>>>")
    return F.aggregate(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(PART)), none, next_part)


def _with(so_far: Column, at: Column, new: Column, item: Column) -> Column:
    found = F.when(new, F.concat(so_far["found"], F.array(item))).otherwise(so_far["found"])
    return F.struct(at.alias("at"), found.alias("found"))


def _matches(text: Column, pattern: str, possible: Column) -> Column:
    """All leftmost matches of ``pattern``, each with the text between the one before and itself."""
    return F.when(possible, F.arrays_zip(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))))


def _spans(matches: str) -> Column:
    """The matches in a column with their code point offsets and up to 24 characters before each.

    The lengths of gaps and matches are added up.
    """

    def add(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.length(x["0"])
        end = start + F.length(x["1"])
        span = F.struct(start.alias("start"), end.alias("end"), x["1"].alias("value"), F.right(x["0"], F.lit(24)).alias("before"))
        return _with(so_far, F.coalesce(end, start), x["1"].isNotNull(), span)

    found = F.flatten(F.transform(_fold(F.col(matches), _SPAN, add), lambda part: part["found"]))
    return F.coalesce(found, F.array().cast(f"array<{_SPAN}>"))


def _is_ip(x: Column) -> Column:
    part = lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.lpad(F.right(p, F.lit(3)), 3, "0") <= "255")
    return F.forall(F.split(x["value"], r"\."), part)


def _is_card(x: Column) -> Column:
    digits = F.regexp_replace(x["value"], r"[^0-9]", "")
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(F.ascii(d) - 48, i))
    return F.when(F.length(digits).between(16, 19), F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0).otherwise(False)


def _is_phone(x: Column) -> Column:
    return F.length(F.regexp_replace(x["value"], r"[^0-9]", "")).between(8, 15)


def _search(docs: DataFrame, *kept: Column) -> DataFrame:
    """``kept`` columns of every document, and in ``found`` the spans of every fixed kind and the candidates.

    ``found.fixed`` lists the spans of fixed kinds in order, in stretches with their first and last place.
    Lists that a fold reads in parts are columns of their own, as a fold would compute them anew for each part.
    """
    text = F.coalesce("text", F.lit(""))
    digit = text.rlike("[0-9]")
    rows = docs.select(
        *kept, _matches(text, EMAIL, F.contains(text, F.lit("@"))).alias("_email"), _matches(text, IP, digit).alias("_ip"),
        _matches(text, CARD, digit).alias("_card"), _matches(text, PHONE, F.contains(text, F.lit("+"))).alias("_phone"),
        _matches(text, CANDIDATE, digit | text.rlike(f"(?i:{'|'.join(PASSWORD_WORDS)})")).alias("_candidates"),
    )
    kept_names = [c for c in rows.columns if not c.startswith("_")]
    rows = rows.select(
        *kept_names, _spans("_email").alias("_email"), F.filter(_spans("_ip"), _is_ip).alias("_ip"), F.filter(_spans("_card"), _is_card).alias("_card"),
        F.filter(_spans("_phone"), _is_phone).alias("_phone"), _spans("_candidates").alias("_candidates"),
    )
    places = lambda kind: F.transform(f"_{kind}", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    rows = rows.withColumn("_places", F.sort_array(F.concat(*[places(k) for k in KINDS[:4]])))
    lows = F.sequence(F.lit(0), F.greatest(F.size("_places") - 1, F.lit(0)), F.lit(STRETCH))
    stretch = lambda part: F.struct(F.get(part, F.lit(0))["start"].alias("start"), F.array_max(F.transform(part, lambda s: s["end"])).alias("end"), part.alias("spans"))
    fixed = F.transform(F.transform(lows, lambda low: F.slice("_places", low + 1, STRETCH)), stretch)
    return rows.select(*kept_names, F.struct(*[F.col(f"_{k}").alias(k) for k in (*KINDS[:4], "candidates")], fixed.alias("fixed")).alias("found"))


def _within_fixed(found: Column, x: Column) -> Column:
    overlaps = lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])
    return F.exists(found["fixed"], lambda part: F.coalesce(overlaps(part) & F.exists(part["spans"], overlaps), F.lit(False)))


def _votes(x: Column, fixed: Column) -> list[Column]:
    """One vote per labeler, 1 for personal or secret."""
    value, before = x["value"], x["before"]
    return [v.cast("int") for v in (
        fixed | value.rlike(r"^(?:AKIA[0-9A-Z]{16}|gh[a-z]_[0-9A-Za-z]{30,}|[0-9a-f]{16,}|[0-9]{16,19})$"),
        before.rlike(rf"(?i)(?:{'|'.join(ANNOUNCING)})[\s\"':=]{{1,6}}$"),
        before.rlike(r"[=:@+\"'][\s\"']{0,3}$"),
        F.length(value) >= 12,
        value.rlike(r"[0-9][A-Za-z]+[0-9]+[A-Za-z]"),
    )]


def _features(x: Column) -> list[Column]:
    """The classifier's categories: length, make-up and how often letters and digits alternate."""
    value = x["value"]
    made_of = F.when(value.rlike("^[0-9]+$"), "digits").when(value.rlike("^[0-9a-f]+$"), "hex").when(value.rlike("^[0-9A-Z]+$"), "upper")
    made_of = made_of.when(~value.rlike("[0-9]"), "no digits").otherwise("mixed")
    runs = F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), "[A-Za-z_]+", "a"))
    return [
        F.concat(F.lit("length "), F.least(F.length(value) / 4, F.lit(6)).cast("int").cast("string")),
        F.concat(F.lit("made of "), made_of),
        F.concat(F.lit("runs "), F.least(runs, F.lit(5)).cast("string")),
    ]


def train_secret_classifier(found: DataFrame) -> dict[str, float]:
    """Log odds of each feature category and of a secret as such (key ``""``), learned without labels.

    Votes are counted by pattern over all candidates, at most 32 patterns. Each
    round turns the labelers' hit and false alarm rates into a probability per
    pattern and sums these up to new rates. Without candidates, nothing is a secret.
    """
    judged = lambda x: F.struct(F.array(*_votes(x, _within_fixed(F.col("found"), x))).alias("votes"), F.array(*_features(x)).alias("features"))
    each = found.select(F.inline(F.transform("found.candidates", judged)))
    counts = materialize(each.groupBy("votes", "features").agg(F.count(F.lit(1)).alias("n")), "vote-patterns")
    labelers = range(5)
    prior, hits, alarms = 0.3, [0.8] * 5, [0.1] * 5
    chance = F.lit(0.0)
    for _ in range(EM_ROUNDS):
        odds = F.lit(log(prior / (1 - prior)))
        for i in labelers:
            yes, no = log(hits[i] / alarms[i]), log((1 - hits[i]) / (1 - alarms[i]))
            odds = odds + F.when(F.get("votes", F.lit(i)) == 1, yes).otherwise(no)
        chance = 1 / (1 + F.exp(-odds))
        sums = counts.select("n", "votes", (F.col("n") * chance).alias("p")).agg(
            F.sum("n"), F.sum("p"), *[F.sum(F.col("p") * F.get("votes", F.lit(i))) for i in labelers],
            *[F.sum((F.col("n") - F.col("p")) * F.get("votes", F.lit(i))) for i in labelers],
        ).first()
        if not sums[0]:
            return {"": -1.0}
        # One imagined vote each way keeps every rate off 0 and 1.
        prior = (sums[1] + 1) / (sums[0] + 2)
        hits = [(x + 1) / (sums[1] + 2) for x in sums[2:7]]
        alarms = [(x + 1) / (sums[0] - sums[1] + 2) for x in sums[7:]]
    weighed = counts.select(F.explode("features").alias("feature"), (F.col("n") * chance).alias("p"), "n")
    rows = weighed.groupBy("feature").agg(F.sum("p").alias("p"), F.sum("n").alias("n")).collect()  # one row per category
    secret, plain = prior * sums[0], (1 - prior) * sums[0]
    odds = {r.feature: log((r.p + 0.5) / (secret + 1)) - log((max(0.0, r.n - r.p) + 0.5) / (plain + 1)) for r in rows}
    return odds | {"": log(prior / (1 - prior))}


def _with_secrets(found: Column, odds: dict[str, float]) -> Column:
    """All spans by kind: ``kind, start, end``; secrets have letters and touch no fixed span."""
    known = F.create_map(*[F.lit(v) for item in odds.items() for v in item])

    def secret(x: Column) -> Column:
        score = sum((F.coalesce(known[f], F.lit(0.0)) for f in _features(x)), F.lit(odds[""]))
        return x["value"].rlike("[A-Za-z]") & (F.length(x["value"]) >= 8) & (score > 0) & ~_within_fixed(found, x)

    spans = {k: found[k] for k in KINDS[:4]} | {"secret": F.filter(found["candidates"], secret)}
    named = lambda kind: lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    return F.concat(*[F.transform(s, named(k)) for k, s in spans.items()])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and spans of personal data for every row of ``docs``, which needs doc_id and text.

    Spans are ``kind:start:end`` in code points, the end exclusive, joined by
    commas, ordered by kind and start. ``base_sha256`` covers the four fixed
    kinds, ``spans`` also secrets. A null text counts as empty and has none.
    Other columns are not read.
    """
    found = materialize(_search(docs, F.col("doc_id")), "personal-data")
    spans = found.select("doc_id", "found", _with_secrets(F.col("found"), train_secret_classifier(found)).alias("spans"))
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")
    return spans.select(
        "doc_id", *[F.size(f"found.{k}").cast("bigint").alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one replacement, named after the first. Null texts
    stay null, and so do all other columns, except that ``n_chars`` is set to the
    new length where the table has it.
    """
    odds = train_secret_classifier(materialize(_search(docs), "personal-data"))
    rows = _search(docs, F.struct("*").alias("row"))
    spans = F.transform(_with_secrets(F.col("found"), odds), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    rows = rows.select("row", F.sort_array(spans).alias("spans"))
    pieces = F.when(F.size("spans") > 0, F.regexp_extract_all("row.text", F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)))
    rows = rows.select("row", "spans", pieces.alias("pieces"))

    def between(start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, put together from its pieces."""
        own = lambda i: F.substring(F.get("pieces", i), F.greatest(start - i * PART, F.lit(0)) + 1, end - F.greatest(start, i * PART))
        numbers = F.sequence((start / PART).cast("int"), ((end - 1) / PART).cast("int"))
        return F.when(end > start, F.array_join(F.transform(numbers, own), "")).otherwise("")

    def cut(so_far: Column, s: Column) -> Column:
        kept = F.struct(so_far["at"].alias("start"), s["start"].alias("end"), s["kind"].alias("kind"))
        return _with(so_far, F.greatest(so_far["at"], s["end"]), s["start"] >= so_far["at"], kept)

    rows = rows.select("row", "pieces", _fold(F.col("spans"), "struct<start:int,end:int,kind:string>", cut).alias("parts"))
    shown = F.transform(F.flatten("parts.found"), lambda k: F.concat(between(k["start"], k["end"]), F.lit("["), F.upper(k["kind"]), F.lit("]")))
    rest = between(F.get("parts.at", F.size("parts") - 1), F.length("row.text"))
    rows = rows.select("row", F.when(F.col("pieces").isNull(), F.col("row.text")).otherwise(F.concat(F.array_join(shown, ""), rest)).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked")}
    return rows.select(*[
        new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col("row").getField(f.name).alias(f.name)
        for f in docs.schema
    ])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the stored ``documents``."""
    return find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
