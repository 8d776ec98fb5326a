"""Phrases against a count of all word sequences in plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from railspark.llm import collocations


def all_phrases(rows, top, longest):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= 30 and len(p) > 1}
        covered = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        best = []
        for p in found.keys() - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["New", "york", "état", "the", "of", " x", "a-b", "ﬁn", "Zz", "one", "two"]
    phrases = ["New York City", "new york", "the state of the art", "one\ttwo", "of, the", "two\nthe"]
    text = lambda: " ".join(rng.choice(phrases) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randrange(60))) + rng.choice(" .!?\r")
    rows = [(text(), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(500)]
    return rows + [(None, "en"), ("", "en"), (" . ,", "xx"), ("same " * 3000, "fr"), rows[0], rows[0]]


@pytest.mark.parametrize("max_broadcast,longest", [(1_000_000, 4), (0, 4), (20, 3)])
def test_phrases_match_a_full_count(spark, rows, max_broadcast, longest):
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, id long, phrase string").repartition(3)
    found = collocations.collocations(docs, longest, 25, max_broadcast)
    assert sorted(map(tuple, found.collect())) == all_phrases(rows, 25, longest)


def test_no_documents_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_pairs_of_crowded_and_sparse_tiles():
    rng = np.random.default_rng(1)
    a = np.concatenate([rng.zipf(1.2, 300_000) % 20_000, rng.integers(0, 2**40, 1000), [5, 5]])
    b = np.concatenate([rng.zipf(1.3, 300_000) % 20_000, rng.integers(0, 2**40, 1000), [2**40, 2**40]])
    found = list(zip(*[x.tolist() for x in collocations.count_pairs(a, b)]))
    assert len(found) == len({x[:2] for x in found}) and {x[:2]: x[2] for x in found} == Counter(zip(a.tolist(), b.tolist()))


@pytest.mark.parametrize("bits", [128, 1 << 20])
def test_long_phrases_are_counted_without_numbering_short_ones(spark, monkeypatch, bits):
    """Also where the filter is so full that it lets most phrases through."""
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    rng = random.Random(3)
    texts = [[rng.choice([0, 1, 2, 3, 4, 5, 2**31 - 1, collocations.GAP]) for _ in range(50)] for _ in range(300)]
    count = lambda k: Counter(p for t in texts for p in zip(*[t[i:] for i in range(k)]) if collocations.GAP not in p)
    pairs = {p: i for i, p in enumerate(sorted(p for p, n in count(2).items() if n >= 200))}
    sequences = spark.createDataFrame([(i, [collocations.GAP, *t]) for i, t in enumerate(texts)], "row long, ids array<long>")
    phrases = spark.createDataFrame([(i, list(p)) for p, i in pairs.items()], "id long, words array<long>")
    found = {(r.a, r.b): r.n for r in collocations._counts_by_words(sequences, phrases, 3).collect()}
    assert found and found == {(pairs[p[:2]], pairs[p[1:]]): n for p, n in count(3).items() if n >= 30 and p[:2] in pairs and p[1:] in pairs}
