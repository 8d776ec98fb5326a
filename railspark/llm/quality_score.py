"""A quality score from few readable rules, learned from labelled documents.

A random forest over text statistics proposes rules: each path from a root to a
node is a conjunction of limits. A logistic regression with an L1 penalty weighs
them and drops most. The rules that stay are compiled into column expressions,
so that scoring a corpus is one pass of built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import exp, log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm.quality import SYMBOLS, words_of
from railspark.session import materialize

#: Statistics that rules may limit, as expressions over the counts of a text. Shares of nothing count as 0.
STATISTICS = {
    "words": "double(n_words)",
    "word_length": "try_divide(n_chars, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
    "upper_case": "try_divide(n_upper, n_chars)",
    "digits": "try_divide(n_digits, n_chars)",
    "repeated_lines": "try_divide(n_lines - n_new_lines, n_lines)",
    "stuttered_words": "try_divide(n_stuttered, n_words)",
    "repeated_triples": "try_divide(n_triples - n_new_triples, n_triples)",
}

TREES, DEPTH = 40, 3
#: Weight of the L1 penalty; the larger, the fewer rules stay.
PENALTY = 0.003
SEED = 11


@dataclass(frozen=True)
class Rules:
    """Conjunctive rules as SQL conditions on the statistics, each with its weight in log odds."""

    weights: dict[str, float]
    base: float

    def score(self) -> Column:
        """Probability of a good text, as an expression over the statistics."""
        odds = sum((F.when(F.expr(rule), F.lit(w)).otherwise(0.0) for rule, w in self.weights.items()), F.lit(self.base))
        return 1 / (1 + F.exp(-odds))


def rule_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", words_of(text).alias("words"), F.filter(F.split(text, "\n"), lambda x: F.btrim(x) != "").alias("lines"))
    df = df.select("*", F.array_join("words", "").alias("solid"))
    count = lambda pattern: F.length("solid") - F.length(F.regexp_replace("solid", pattern, ""))
    word = lambda i: F.get("words", i)
    triples = F.transform("words", lambda w, i: F.when(word(i + 2).isNotNull(), F.xxhash64(w, word(i + 1), word(i + 2))))
    df = df.select(
        "doc_id", F.size("words").alias("n_words"), F.length("solid").alias("n_chars"), count(f"{SYMBOLS}+").alias("n_symbols"),
        count(r"\p{Lu}+").alias("n_upper"), count("[0-9]+").alias("n_digits"),
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("lines")).alias("n_new_lines"),
        F.size(F.filter("words", lambda w, i: F.coalesce(w == word(i - 1), F.lit(False)))).alias("n_stuttered"),
        F.greatest(F.size("words") - 2, F.lit(0)).alias("n_triples"), F.size(F.array_distinct(F.array_compact(triples))).alias("n_new_triples"),
    )
    return df.select("doc_id", *[F.expr(f"coalesce({e}, 0D)").alias(x) for x, e in STATISTICS.items()])


def tree_rules(tree: str) -> set[str]:
    """All paths of a printed decision tree as conditions; of several limits on one side of a statistic the tightest stays."""
    names, found, path = list(STATISTICS), set(), []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)$", tree, re.MULTILINE):
        depth = len(indent)
        path = [step for step in path if step[0] < depth] + [(depth, int(feature), sign, float(limit))]
        limits: dict[tuple[int, str], float] = {}
        for _, feature_, sign_, limit_ in path:
            tighter = min if sign_ == "<=" else max
            limits[feature_, sign_] = tighter(limit_, limits.get((feature_, sign_), limit_))
        found.add(" AND ".join(f"{names[f]} {s} {x!r}D" for (f, s), x in sorted(limits.items())))
    return found


def learn_rules(examples: DataFrame) -> Rules:
    """Rules that tell good from bad ``examples``, which have the statistics and ``label``, 0 or 1.

    Without examples of both labels there are no rules, only the labels' share
    (one imagined example of each counts in).
    """
    examples = materialize(examples.select(*STATISTICS, F.col("label").cast("double").alias("label")), "quality-examples")
    n, good = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        return Rules({}, log((good + 1) / (n - good + 1)))
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=SEED).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return Rules({}, log(good / (n - good)))
    table = materialize(examples.select("label", F.array(*[F.expr(r).cast("double") for r in rules]).alias("holds")), "quality-rules")
    fit = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(table.select("label", array_to_vector("holds").alias("features")))
    return Rules({rule: float(w) for rule, w in zip(rules, fit.coefficients) if w}, float(fit.intercept))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every row of ``docs``, which needs doc_id and text.

    ``labels`` (doc_id, quality) marks good documents by 1 and bad ones by 0. Only documents
    that aren't held out teach the rules; a third is held out, by the checksum
    of doc_id. ``score`` is the probability of a good text. Null texts count as
    empty and have a score too. Null labels don't count, and neither do ids with
    different labels. Repeated rows are scored, and learned from, one by one.
    Other columns are not read.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    stats = materialize(rule_statistics(docs).withColumn("held_out", held_out), "quality-statistics")
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most")
    score = learn_rules(stats.where("NOT held_out").join(known.select("doc_id", "label"), "doc_id")).score()
    return stats.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the stored ``documents``, learned from the stored ``labels``."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
