"""Quality rules: fixed limits, then a robust test for texts unlike the rest of their source.

Each text is described by a few statistics. Within every language and source
the minimum-covariance-determinant estimate finds the centre and spread of the
most compact share of documents, so that junk cannot pull the estimate towards
itself. Documents whose Mahalanobis distance from that centre is too large are
rejected. Small sources are held against their whole language, small languages
against all documents. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.session import materialize

#: ASCII white space, between which words stand.
WHITE = "\t\n\x0b\f\r "
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Fewest documents from which a source's or a language's own estimate is made.
MIN_GROUP = 200
#: Share of a group's documents that the estimate rests on.
CORE = 0.7
#: Concentration steps; each can only shrink the determinant, and few are needed.
STEPS = 4
#: Rejected beyond this squared distance. Real texts have longer tails than a normal distribution, so the limit is wide.
MAX_DISTANCE = 60.0

#: The transformed statistics, each with the smallest standard deviation that counts as real.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / n_words)", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.1),
    "upper_case": ("sqrt(n_upper / word_chars)", 0.05),
}
#: Median of the chi-squared distribution with as many degrees of freedom as there are statistics.
CHI2_MEDIAN = 4.351


def words_of(text: Column) -> Column:
    """The words of a text: its longest runs without ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row of counts per document; a null text counts as empty.

    ``n_repeat_words`` counts the words covered by five-word windows that occur
    more than once in the text. Windows are told apart by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", "lang", "source", text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    df = df.select("doc_id", "lang", "source", words_of(F.col("text")).alias("words"), lines.alias("lines"))
    df = df.withColumn("solid", F.array_join("words", ""))
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    df = df.select(
        "doc_id", "lang", "source", "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length("solid").cast("bigint").alias("word_chars"),
        F.regexp_count("solid", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.length("solid") - F.length(F.regexp_replace("solid", r"\p{Lu}+", ""))).cast("bigint").alias("n_upper"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    df = df.withColumn(
        "windows",
        F.when(F.col("n_words") > WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), window)),
    ).drop("words")
    # Few texts repeat a window; only theirs are sorted, so that equal windows stand side by side.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    beside = lambda x, k: (x.h == F.get("sorted", k - 1).h) | (x.h == F.get("sorted", k + 1).h)
    found = F.sort_array(F.transform(F.filter("sorted", lambda x, k: F.coalesce(beside(x, k), F.lit(False))), lambda x: x.i))
    df = df.withColumn("found", found)
    covered = F.aggregate(
        F.transform("found", lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get("found", k + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("windows", "sorted", "found")


def _whitened(model: DataFrame, names: list[str]) -> DataFrame:
    """Inverse of the covariance's Cholesky factor, as columns ``w_i_j``."""
    n = len(names)
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c_{j}_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}")
            model = model.withColumn(f"l_{i}_{j}", value)
    for j in range(n):
        for i in range(j, n):
            total = sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            model = model.withColumn(f"w_{i}_{j}", (F.lit(1.0 if i == j else 0.0) - total) / F.col(f"l_{i}_{i}"))
    return model.select("cell", *[f"m_{i}" for i in range(n)], *[f"w_{i}_{j}" for i in range(n) for j in range(i + 1)])


def _distances(points: DataFrame, model: DataFrame, names: list[str]) -> DataFrame:
    """``points`` with the squared distance ``d2`` under their group's model."""
    n = len(names)
    joined = points.join(model.withColumnRenamed("cell", "_cell"), F.col("cell") == F.col("_cell"))
    gap = [F.col(x) - F.col(f"m_{i}") for i, x in enumerate(names)]
    parts = [sum((F.col(f"w_{i}_{j}") * gap[j] for j in range(i + 1)), F.lit(0.0)) for i in range(n)]
    return joined.select(*points.columns, sum((F.pow(p, F.lit(2)) for p in parts), F.lit(0.0)).alias("d2"))


def _core_model(points: DataFrame, names: list[str]) -> DataFrame:
    """Mean and covariance per group of the share of points with the smallest ``d2``."""
    cuts = points.groupBy(F.col("cell").alias("_cell")).agg(F.percentile_approx("d2", CORE).alias("cut"))
    core = points.join(materialize(cuts, "quality-cuts"), F.col("cell") == F.col("_cell")).where("d2 <= cut")
    floor = [FEATURES[x][1] ** 2 for x in names]
    return core.groupBy("cell").agg(
        *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)],
        *[
            (F.covar_pop(x, y) + F.lit(floor[i] if i == j else 0.0)).alias(f"c_{i}_{j}")
            for i, x in enumerate(names) for j, y in enumerate(names) if i <= j
        ],
    )


def _groups(stats: DataFrame) -> DataFrame:
    """``(_lang, _source, cells)``: the groups whose estimates rest on a source's documents.

    A cell names its language and source, or only its language, or neither. The
    one marked ``judges`` is the smallest with ``MIN_GROUP`` documents, or that of
    all documents. Wider cells are listed only where they judge some other source.
    """
    sizes = materialize(stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")), "quality-sizes")
    langs = sizes.groupBy(F.col("lang").alias("_lang")).agg((F.sum("n") >= MIN_GROUP).alias("large"), (F.min("n") < MIN_GROUP).alias("mixed"))
    # Tables with a row per group are written before a join: Spark then knows their size and broadcasts only small ones.
    langs = materialize(langs, "quality-languages")
    any_small = not langs.where("NOT large").isEmpty()
    own = F.col("n") >= MIN_GROUP
    cell = lambda level, lang, source, judges: F.struct(
        F.struct(F.lit(level).alias("level"), lang.cast("string").alias("lang"), source.cast("string").alias("source")).alias("cell"), judges.alias("judges")
    )
    none = F.lit(None)
    cells = F.array(
        F.when(own, cell(0, F.col("lang"), F.col("source"), F.lit(True))),
        F.when(F.col("large") & F.col("mixed"), cell(1, F.col("lang"), none, ~own)),
        F.when(F.lit(any_small), cell(2, none, none, ~own & ~F.col("large"))),
    )
    groups = sizes.join(langs, F.col("lang").eqNullSafe(F.col("_lang")))
    return materialize(groups.select("_lang", F.col("source").alias("_source"), F.array_compact(cells).alias("cells")), "quality-groups")


def outlier_distances(stats: DataFrame) -> DataFrame:
    """``(doc_id, distance)``: squared robust distance of each row of statistics from its group's centre.

    The first core is nearest to the group's medians; every step then refits
    mean and covariance and takes the nearest share anew. Distances are scaled
    so that their median is that of normally distributed data. Sources of fewer
    than ``MIN_GROUP`` documents are measured by the estimate over their whole
    language, and languages as small by that over all documents.
    """
    names = list(FEATURES)
    points = stats.join(_groups(stats), F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    points = points.select("doc_id", F.inline("cells"), *[F.expr(f).alias(x) for x, (f, _) in FEATURES.items()])
    points = materialize(points, "quality-points")
    start = points.groupBy("cell").agg(*[F.percentile_approx(x, 0.5).alias(f"m_{i}") for i, x in enumerate(names)])
    spread = [F.lit(FEATURES[x][1] ** 2 if i == j else 0.0).alias(f"c_{i}_{j}") for i, x in enumerate(names) for j in range(i, len(names))]
    model = materialize(_whitened(start.select("*", *spread), names), "quality-model")
    for _ in range(STEPS):
        model = materialize(_whitened(_core_model(_distances(points, model, names), names), names), "quality-model")
    far = _distances(points, model, names)
    scale = materialize(far.groupBy(F.col("cell").alias("_cell")).agg(F.percentile_approx("d2", 0.5).alias("middle")), "quality-scale")
    far = far.where("judges").join(scale, F.col("cell") == F.col("_cell"))
    return far.select("doc_id", (F.col("d2") * CHI2_MEDIAN / F.greatest("middle", F.lit(CHI2_MEDIAN))).alias("distance"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs``, which needs doc_id, text, lang and source.

    ``base_failed``: fewer than ten words, or more than a fifth of the words lie
    in repeated windows. ``kept`` is false for those and for outliers of their
    source, or of their language or all documents where that is small. Null and empty texts fail; null languages and sources
    form groups of their own. Rows that share a doc_id are judged one by one,
    and where one of them is an outlier, all with that id are dropped. Other
    columns are not read.
    """
    stats = materialize(text_statistics(docs), "quality-statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed)
    far = outlier_distances(stats.where(~F.col("base_failed"))).where(F.col("distance") > MAX_DISTANCE)
    far = far.groupBy(F.col("doc_id").alias("_id")).agg(F.max("distance").alias("distance"))
    return stats.join(far, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("distance").isNull()).alias("kept"), "n_upper", "distance",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts of the stored ``documents``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
