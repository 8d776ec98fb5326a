"""The quality score on held-out documents and odd rows. All texts are made up for the tests."""

import random
import zlib

import pytest

from railspark.llm import quality_score


def text(rng: random.Random, good: bool) -> str:
    words = [rng.choice(["river", "stone", "walks", "under", "light", "seven", "trees"]) + rng.choice(["", "s", "y"]) for _ in range(rng.randrange(20, 90))]
    if good:
        return " ".join(words)
    return rng.choice([" ".join(w + "$$" for w in words), " ".join(words).upper(), " ".join(w for w in words[:12] for _ in range(6))])


def test_score_separates_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, i % 4 > 0), "clash", 0) for i in range(900)]
    odd = [(900, None, None, None), (901, "", None, None), (None, "no id", None, None), (5, rows[5][1], None, None), (902, "x" * 100_000, None, None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, words string, label int").repartition(3)
    labels = [(i, int(i % 4 > 0)) for i in range(900)] + [(7, 0), (900, None), (None, 1), (8, 0), (5, 1)]
    found = quality_score.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(found) == 905 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(held) > 250 and sum(r.predicted == (r.doc_id % 4 > 0) for r in held) >= 0.98 * len(held)


@pytest.mark.parametrize("labels,score", [([], 0.5), ([(1, 1), (2, 1), (3, 1), (4, 1)], None)])
def test_labels_of_one_kind(spark, labels, score):
    docs = spark.createDataFrame([(i, "a text") for i in range(6)], "doc_id long, text string")
    found = {r.score for r in quality_score.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert len(found) == 1 and (found == {score} if score else min(found) > 0.5)


def test_rules_of_a_tree():
    tree = """DecisionTreeClassificationModel: depth=2, numNodes=5, numClasses=2, numFeatures=8
  If (feature 2 <= 0.5)
   If (feature 2 <= 1.0E-4)
    Predict: 1.0
   Else (feature 2 > 1.0E-4)
    Predict: 0.0
  Else (feature 2 > 0.5)
   Predict: 0.0
"""
    assert quality_score.tree_rules(tree) == {"symbols <= 0.5D", "symbols <= 0.0001D", "symbols <= 0.5D AND symbols > 0.0001D", "symbols > 0.5D"}
    assert quality_score.tree_rules("no branches\n  Predict: 1.0\n") == set()
