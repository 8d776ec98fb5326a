"""Corpus operators against plain Python on small tables with odd rows. All texts are made up for the tests."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from railspark.llm import (
    decontamination, main_text, packing, personal_data, quality, repeated_passages, sharding, simhash, url_filter, web_archive,
)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "se") for b in ("ran", "vel", "dos", "pi") for c in ("", "ta", "ne", "ço")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, n_words string, host string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 5, 12, 40, 80, 80, 120)]
    near = base[6].split(" ")
    near[60] = "changed"
    return [None, "", " \n\t ", "a", "a b c d", "same same same same same same same", base[4], base[4], " ".join(near), *base,
            "x\n" * 40, "e" * 5000, prose(rng, 6000), "1.1.1.1 " * 300, "é́ 中文   😀 " * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", 1, "clash", "clash", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(odd_texts())) | {None: "no id"}


def test_quality_counts(docs, texts):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    found = quality.judge_quality(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        words = split(text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if split(x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_quality_rejects_what_differs_from_its_source(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 60), "en", "s") for i in range(400)] + [(i, prose(rng, 60).replace(" ", "## ").upper(), "en", "s") for i in range(400, 440)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(400))


def test_quality_judges_small_sources_and_languages(spark):
    rng = random.Random(4)
    junk = lambda: prose(rng, 60).replace(" ", "## ").upper()
    rows = [(i, prose(rng, 60), "en", "large") for i in range(300)]
    rows += [(i, prose(rng, 60) if i % 10 else junk(), lang, None) for i, lang in enumerate(["en"] * 30 + ["fr"] * 30 + [None] * 10, 300)]
    stats = quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    far = {r.doc_id: r.distance for r in quality.outlier_distances(stats).collect()}
    assert set(far) == set(range(370)) and {i for i, d in far.items() if d > quality.MAX_DISTANCE} == set(range(300, 370, 10))


def test_simhash_matches_all_pairs(docs, texts):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:  # smallest id within reach, one link further each time
        group = {i: min((group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4 and group[j] is not None), default=None) for i in texts}
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in texts}


def test_keys_grow_with_the_corpus():
    sizes = [10**n for n in range(3, 13)]
    blocks = [simhash.blocks_for(n) for n in sizes]
    assert blocks[0] == simhash.BLOCKS and blocks == sorted(blocks)
    # Chance meetings of a fingerprint under one key.
    assert all(n / 2 ** (64 * (b - simhash.MAX_BITS) // b) <= 2 for n, b in zip(sizes, blocks))


@pytest.mark.parametrize("blocks", [6, 8, 11])
def test_near_links_of_a_crowded_key(spark, monkeypatch, blocks):
    monkeypatch.setattr(simhash, "blocks_for", lambda count: blocks)
    rng = np.random.default_rng(3)
    flips = [0, *(1 << int(a) | 1 << int(b) for a, b in rng.integers(0, 64, (300, 2)))]
    prints = np.array([f ^ 0x123456789ABCDEF for f in set(flips)] + [int(x) for x in rng.integers(0, 2**63, 300)], np.uint64)
    monkeypatch.setattr(simhash, "SLICE_ROWS", 20)
    df = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    groups = {r.node: r.root for r in simhash.connected_components(simhash.near_links(df)).collect()}
    near = [(int(a), int(b)) for i, a in enumerate(prints.view(np.int64)) for b in prints.view(np.int64)[i + 1 :] if int(a ^ b).__and__(2**64 - 1).bit_count() <= 4]
    assert near and all(groups[a] == groups[b] for a, b in near)


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_benchmark_passages_with_changed_words(spark, max_broadcast):
    rng = random.Random(9)
    items = [prose(rng, 25) for _ in range(4)]
    changed = items[1].split(" ")
    changed[4], changed[12], changed[20] = "X", "Y", "Z"
    rows = [(0, prose(rng, 60)), (1, prose(rng, 30) + " " + items[0] + "! " + prose(rng, 9)), (2, " ".join(changed).upper()), (3, None), (4, " ".join(items[2].split(" ")[:12])),
            (5, " Two, words!\n"), (6, prose(rng, 20) + " two words")]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items), (8, "two Words"), (9, None), (None, "short")], "item_id long, text string"), max_broadcast=max_broadcast)
    assert {(r.doc_id, r.item_id, r.start_word, round(r.overlap, 2)) for r in found.collect()} == {(1, 0, 30, 1.0), (2, 1, 0, 0.88), (5, 8, 0, 1.0)}


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_parts_of_benchmark_passages(spark, max_broadcast):
    rng = random.Random(12)
    items = [prose(rng, 60), prose(rng, 20), prose(rng, 300)]
    part = lambda i, a, b: " ".join(items[i].split(" ")[a:b])
    rows = [(0, prose(rng, 30) + " " + part(0, 10, 50) + " " + prose(rng, 30)), (1, part(1, 0, 10) + " inserted " + part(1, 10, 20)),
            (2, prose(rng, 9) + " " + part(2, 280, 300)), (3, prose(rng, 30) + " " + part(0, 10, 18) + " " + prose(rng, 30))]
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string"), max_broadcast=max_broadcast)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (2, 2)}


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_long_text_with_many_benchmark_passages(spark, max_broadcast):
    """Every passage hits at over a hundred places, each of which may only hold words of its own."""
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [words(50) for _ in range(100)]
    text = " ".join(" ".join(words(400) + item) for item in items)
    found = decontamination.benchmark_overlaps(
        spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"), max_broadcast=max_broadcast)
    assert sorted((r.item_id, r.start_word, r.overlap) for r in found.collect()) == [(i, 450 * i + 400, 1.0) for i in range(100)]


def test_personal_data_spans(spark):
    key = "AKIA" + "Q3M7ZX2K9LP4RT8W"  # made up, as are the secrets and addresses below
    rows = ["mail a.b+c@x-y.example.com, or _d@e.f", "10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8", "4111 1111 1111 1111 4111111111111112", "+1 (555) 010-9999 +12", None, "",
            f"the key {key} and", 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"', "password=5e884898da28047151", "version 4.0 of 1999, é 12"]
    df = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(df).collect()}
    shown = lambda i: [(s.split(":")[0], rows[i][int(s.split(":")[1]) : int(s.split(":")[2])]) for s in found[i].spans.split(",") if s]
    assert shown(0) == [("email", "a.b+c@x-y.example.com"), ("email", "_d@e.f")]
    assert shown(1) == [("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    # A run of digits and single blanks is one match; this one is too long for a card.
    assert (found[2].n_card, found[3].n_phone, found[4].spans, found[9].spans) == (0, 1, "", "")
    assert found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[0] == "mail [EMAIL], or [EMAIL]" and masked[4] is None and masked[9] == rows[9]


def test_values_set_after_announcing_words_are_secrets(spark):
    """Made-up passwords and keys among ordinary numbers."""
    secrets = ["correct-horse-battery", "Tr/0ub4dor+and-3xyz", "wJalr/K7MDENG+bPx2fiCY-ab", "openSesameNow"]
    rows = [f"password: {secrets[0]}.", f"PWD={secrets[1]}, then", f'api_key = "{secrets[2]}"', f"'passphrase': '{secrets[3]}'",
            "the key: patience matters", "monkey: wonderful animals", "password:  ", *[f"In {1900 + i} there were {i} of {3 * i} left" for i in range(60)]]
    found = personal_data.find_personal_data(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")).collect()
    spans = {r.doc_id: [rows[r.doc_id][int(s.split(":")[1]) : int(s.split(":")[2])] for s in r.spans.split(",") if s] for r in found}
    assert spans == {i: secrets[i : i + 1] for i in range(len(rows))}


def test_personal_data_matches_python_patterns(spark):
    """Made-up characters that form many matches, in texts of up to some thousand matches."""
    luhn = lambda d: sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(map(int, reversed(d)))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
    }
    rng = random.Random(11)
    parts = ["4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-99", "10.0.0.1", "1.2.3.4.5", "a.b@c-d.ef", "@x.y", "é", "😀", ", ", "\n", " ", ";", "12", "+", ".", "-", "x_9"]
    rows = ["".join(rng.choice(parts) for _ in range(n)) for n in [*range(60), 2000]]
    df = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    for r in personal_data.find_personal_data(df).collect():
        text = rows[r.doc_id]
        want = [f"{k}:{m.start()}:{m.end()}" for k, (p, holds) in kinds.items() for m in re.finditer(p, text) if holds(m[0])]
        assert [x for x in r.spans.split(",") if x and not x.startswith("secret")] == want
        out, at = [], 0
        for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (x.split(":") for x in r.spans.split(",") if x)):
            if start >= at:
                out += [text[at:start], f"[{kind.upper()}]"]
            at = max(at, end)
        assert masked[r.doc_id] == "".join(out) + text[at:]


def test_packing_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 512, keep_ids=True).collect()
    for doc_id, text in texts.items():
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == ids and all(zlib.crc32(r.ids) == r.ids_crc32 for r in own)
        assert [r.length for r in own[:-1]] == [512] * (len(own) - 1) and [r.start for r in own] == [512 * i for i in range(len(own))]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 512 and len(filled) <= -(-sum(filled.values()) // 512) + 1


def test_repeated_passages_survive_insertions(spark):
    rng = random.Random(2)
    passage, phrase = prose(rng, 60), prose(rng, 8)
    rows = [(1, prose(rng, 30) + " " + passage), (2, "é " + passage + " " + prose(rng, 41)), (3, phrase + " " + prose(rng, 30)), (4, prose(rng, 50) + " " + phrase), (5, None), (None, passage), (6, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.repeated_passages(df).collect()
    assert {(r.doc_id, r.kept_in) for r in found} == {(2, 1)}
    assert all(rows[1][1][r.start : r.end] in passage + " " for r in found) and sum(r.end - r.start for r in found) > len(passage) / 2
    left = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(df).collect()}
    cut = rows[1][1]
    for r in sorted(found, key=lambda r: -r.start):
        cut = cut[: r.start] + cut[r.end :]
    assert left == dict(rows) | {2: cut}


def test_repeated_passages_hold_phrases_of_other_documents(spark):
    rng = random.Random(6)
    passage = prose(rng, 70)
    data = np.frombuffer(passage.encode(), np.uint8)
    edges = [*repeated_passages.chunk_starts(data).tolist(), len(data)]
    chunks = [passage.encode()[a:b].decode() for a, b in zip(edges, edges[1:])]
    # Every other chunk of the passage occurs in an earlier document, behind the few words that decide where it begins.
    alone = [" ".join(passage[: passage.index(c)].split(" ")[-5:]) + c for c in chunks[2:-1:2]]
    rows = [(i, prose(rng, 20) + " " + c + prose(rng, 20)) for i, c in enumerate(alone)]
    rows += [(100, prose(rng, 30) + " " + passage), (101, passage + " " + prose(rng, 30))]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.kept_in) for r in found] == [(101, 100)]
    assert found[0].start <= len(chunks[0]) + len(chunks[1]) and found[0].end >= len(passage) - len(chunks[-1])


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"group {i % 40}" if i < 120 else f"alone {i}") for i in range(600)] + [(i, "hot") for i in range(600, 900)] + [(None, None), (900, "")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 8).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in slots.values()) and {len(x) for x in slots.values()} <= {112, 113} and len(found) == 902
    text, homes = dict(rows), {}
    for r in found:
        assert r.size == len((text[r.doc_id] or "").encode()) + 1 and r.text_crc32 == zlib.crc32((text[r.doc_id] or "").encode())
        homes.setdefault(text[r.doc_id], set()).add(r.shard)
    assert sum(len(homes[f"group {g}"]) > 1 for g in range(40)) <= 4 and len(homes["hot"]) <= 5


def test_copies_meet_where_no_document_is_free(spark):
    rows = [(i, f"pair {i % 1000}") for i in range(2000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 8).collect()
    assert set(Counter(r.shard for r in found).values()) == {250}
    homes = {}
    for r in found:
        homes.setdefault(r.doc_id % 1000, set()).add(r.shard)
    assert sum(len(x) > 1 for x in homes.values()) <= 20


def test_moves_between_full_shards():
    assert sharding.possible_moves([[0, 5, 0], [3, 0, 0], [0, 0, 0]], [0, 0, 0]) == [[0, 3, 0], [3, 0, 0], [0, 0, 0]]
    assert sharding.possible_moves([[0, 5, 0], [0, 0, 4], [2, 0, 0]], [0, 0, 1]) == [[0, 3, 0], [0, 0, 3], [2, 0, 0]]


def test_url_verdicts(spark):
    urls = [None, "no scheme", "http://A.Example.com/en/x?y", "http://www.example.com/en/", "https://x.net/es/1#a", "http://bad.org/p", "http://good.org/p", "http://z.com", "ftp://bad.org?q/en/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, key string")
    blocked = spark.createDataFrame([("bad.org",), ("bad.org",), (None,), ("unseen.org",)], "host string")
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, blocked).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.com", "/en/x", "example.com/en/", "block"),
        3: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 4: ("x.net", "/es/1", "net/es/", "block"), 5: ("bad.org", "/p", None, "block"),
        6: ("good.org", "/p", None, "allow"), 7: ("z.com", "", None, "allow"), 8: ("bad.org", "", None, "block")}


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).selectExpr("xxhash64(id) AS key", "id % 10 = 0 AS listed")
    levels = url_filter.build_cascade(universe)
    assert len(levels) > 2
    assert universe.where(url_filter.in_cascade(universe["key"], levels) != universe["listed"]).count() == 0
    assert url_filter.build_cascade(universe.where("NOT listed")) == []


def test_long_block_lists_are_split(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BLOCK", 1 << 10)  # several blocks a level
    pages = spark.range(6_000).selectExpr("id AS page_id", "concat('http://h', id % 3000, '.org/') AS url")
    blocked = spark.range(0, 4_000, 2).selectExpr("concat('h', id, '.org') AS host")
    found = url_filter.judge_urls(pages, blocked, max_keys=500)
    assert len(found.inputFiles()) > 3  # written part by part
    assert sorted((r.page_id, r.verdict) for r in found.collect()) == [(i, "allow" if i % 2 else "block") for i in range(6_000)]


def test_main_text_without_article_markup():
    story = "This is the story of a man who was on the road to the sea and of what he had with him in his bag that day."
    html = f"""<body><header>The Daily</header><div class="cookie-notice">We use cookies and this is what they are for, as you will see in the text.</div>
      <ul><li><a href=/>Home</a></li></ul><h2>Short &amp; new</h2><p>{story}</p><p>He left.</p><p>{story}
      again&hellip;</p><form>Sign up</form><div id="comments"><p>{story}</p></div><script>a("<p>")</script><footer>Imprint</footer>"""
    assert main_text.main_text(html) == f"Short & new\n\n{story}\n\nHe left.\n\n{story} again…"
    assert main_text.main_text("") == "" and main_text.main_text("<article><p>Ok.</article>") == "Ok."


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>one</p>", "two\r\n\r\n", None, "<p>one</p>", "", "é" * 70_000, "<p>one</p>"]
    urls = ["http://b.org/x", "http://a.org/\r\ny", None, "http://b.org/x", "http://a.org", "https://www.a.org/?q", ""]
    pages = spark.createDataFrame([*zip(range(7), urls, html)], "page_id long, url string, html string").repartition(3)
    found = web_archive.archive_pages(pages, str(tmp_path)).collect()
    assert list(found[0].asDict())[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    holder = {}
    for i, h in enumerate(html):
        holder[h or ""] = i
    assert len(found) == 7
    for r in found:
        payload = html[r.page_id] or ""
        main = holder[payload]
        assert (r.payload_bytes, r.payload_digest) == (len(payload.encode()), base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if main == r.page_id else ("revisit", main))
    keys = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert keys == sorted(keys)


def test_archives_of_odd_ids_in_many_files_and_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "LINES_PER_RANGE", 7)
    ids = [2**63 - 1, -(2**63), None, 10**12, 5, 5, -1, *range(100, 160)]
    rows = [(i, f"http://x.org/{n % 7}", f"page {n % 20}", "clash", 1) for n, i in enumerate(ids)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, file string, offset int").repartition(4)
    found = web_archive.archive_pages(pages, str(tmp_path)).collect()
    assert Counter(r.page_id for r in found) == Counter(ids)
    keys = [(r.url_key, r.captured_at, r.page_id is not None, r.page_id or 0) for r in found]
    assert keys == sorted(keys)
    largest = {h: max(i for i, _, g, *_ in rows if g == h and i is not None) for _, _, h, *_ in rows}
    text = {(i, hashlib.sha1(h.encode()).digest()): h for i, _, h, *_ in rows}
    for r in found:
        main = largest[text[r.page_id, base64.b32decode(r.payload_digest)]]
        assert (r.record_type, r.refers_to) == (("response", None) if main == r.page_id else ("revisit", main))


@pytest.mark.parametrize("runs", [[], [[]], [[1, 4], [], [2, 2, 9], [0], [3]], [[5], [5], [5]]])
def test_loser_tree_merges(runs):
    assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_one_row_of_near_duplicates_stays(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(5, a), (2, a), (2, a), (None, a), (None, b), (None, b), (7, c)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, df, "")
    assert left.columns == df.columns and Counter(map(tuple, left.collect())) == Counter([(2, a), (None, b), (7, c)])


def test_rows_without_an_id_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(13)
    good, leaked = [prose(rng, 60) for _ in range(3)], prose(rng, 40)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "short", "en", "s"), (None, good[0], "en", "s"), (4, "short", "en", "s"), (4, good[1], "en", "s"), (None, good[2] + " " + leaked, "en", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    left = {tuple(r) for r in corpus_pipeline.keep_good_quality(spark, df, "").collect()}
    assert left == {rows[1], rows[3], rows[4]}
    clean = {tuple(r) for r in corpus_pipeline.drop_benchmark_passages(spark, df, str(tmp_path)).collect()}
    assert clean == set(rows[:4])


def test_stages_keep_columns_and_take_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([(1, "short")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for table in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, str(tmp_path)).columns == docs.columns
            stage(spark, table, str(tmp_path)).collect()
        corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path)).collect()
    empty = docs.where("false")
    for run in (repeated_passages.repeated_passages, sharding.shard_documents, simhash.near_duplicates, personal_data.find_personal_data):
        assert run(empty).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).count() == url_filter.judge_urls(pages, pages.selectExpr("url AS host")).count() == 0
    assert web_archive.archive_pages(pages, str(tmp_path)).count() == 0
