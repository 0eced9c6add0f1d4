"""Resampling, source divergence and SimHash groups against plain Python, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from estatelake.llm import simhash, source_divergence
from estatelake.llm.importance_sampling import crc32_of_spans, importance_sample

DOCS = "doc_id long, text string, lang string, source string, rank string, fp string"


def made_up_rows(n: int = 260) -> list:
    """Random texts of three sources a language, with copies, near copies and odd rows."""
    r = random.Random(11)
    words = ["river", "Lake", "stone", "écluse", "über", "don't", "x1", "42", "東京都", "z" * 70, "q" * 700]
    text = lambda k: r.choice([" ", "  ", "\n", " - "]).join(r.choice(words[:r.randint(3, 9)]) for _ in range(k))
    texts = [None, "", " \t", "---", "one", "ONE", "two words", " ".join(words * 3)] + [text(r.randint(1, 60)) for _ in range(n)]
    near = [texts[20] + f" {w}" for w in words] + texts[30:60] + [texts[20]] * 5
    langs = ["en", "de", None]
    return [(i, t, langs[i % 7 % 3], f"s{i % 4}" if i % 9 else None, "clash", "clash") for i, t in enumerate(texts + near)] + [
        (500, "alone", "xx", "s0", None, None), (501, "alone too", "xx", "s1", None, None), (500, "alone", "xx", "s0", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(5)


def test_checksums_of_spans_of_any_length():
    r = np.random.default_rng(2)
    data = r.integers(0, 256, 70_000).astype(np.uint8)
    size = np.append(np.arange(1, 300), [4096, 4097, 50_000, 69_999])
    begin = r.integers(0, len(data) - size + 1)
    want = [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(begin, size)]
    assert crc32_of_spans(data, begin, begin + size).tolist() == want


@pytest.mark.parametrize("max_words", [1, 2])
def test_importance_sample_equals_plain_python(spark, docs, max_words):
    rows = made_up_rows()
    items = ["River lake écluse", None, "東京都 x1"]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % 500 for n in range(1, max_words + 1) for i in range(len(w) - n + 1)]

    s = Counter(b for row in rows for b in features(row[1])[1])
    t = Counter(b for item in items for b in features(item)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
    scored = []
    for i, text, *_ in rows:
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored.append((n < 20, -weight - math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), i, len(found), weight))
    drawn = 10 * sum(not x[0] for x in scored) // 100
    want = [(i, n, w, -score, k + 1 if k < drawn else None) for k, (_, score, i, n, w) in enumerate(sorted(scored))]
    target = spark.createDataFrame([(t,) for t in items], "text string")
    got = [tuple(r) for r in importance_sample(docs, target, max_words=max_words, buckets=500).collect()]
    order = lambda r: (r[0], r[4] or 0)
    assert drawn > 3 and sorted(got, key=order) == sorted(want, key=order)


def test_odd_ids_and_empty_tables_are_sampled(spark, docs):
    words = " ".join(["word"] * 30)
    rows = spark.createDataFrame([(None, words), (None, words), (3, words), (3, None)], "doc_id long, text string")
    got = importance_sample(rows, docs.limit(0), percent=100).collect()
    assert sorted((r.doc_id is None, r.n_features, r.rank or 0) for r in got)[0] == (False, 0, 0)
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert importance_sample(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("tile, block", [(16, 1 << 14), (2, 3)])
def test_source_divergence_equals_plain_python(docs, monkeypatch, tile, block):
    monkeypatch.setattr(source_divergence, "TILE", tile)
    monkeypatch.setattr(source_divergence, "TERMS_PER_BLOCK", block)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, n_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in made_up_rows():
        found = [w.translate(lower) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        n_docs[lang or ""].update(set(found))
    want = set()
    for lang in n_docs:
        kept = [w for w, n in n_docs[lang].items() if n >= 12]
        groups = {s: {w: c[w] for w in kept} for (l, s), c in counts.items() if l == lang}
        share = lambda c: {w: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for w, n in c.items()}
        q = share({w: sum(c[w] for c in groups.values()) for w in kept})
        for s, c in groups.items():
            p = share(c)
            pairs = [(-sum(abs(p[w] - o[w]) for w in kept), other) for other, o in ((x, share(groups[x])) for x in groups) if other != s]
            terms = sorted((q[w] - p[w], w.encode()) for w in kept if c[w] and p[w] > q[w])[:5]
            want |= {(lang, s, "pair", item, -v, k + 1) for k, (v, item) in enumerate(sorted(pairs))}
            want |= {(lang, s, "term", item.decode(), -v, k + 1) for k, (v, item) in enumerate(terms)}
    got = [tuple(r) for r in source_divergence.source_divergence(docs, min_docs=12, top=5).collect()]
    assert len(got) == len(want) and set(got) == want
    assert any(r[2] == "term" for r in want) and ("xx", "s0", "pair", "s1", 0, 1) in want


def test_shares_stay_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**14, 8 * 10**15]), np.full(4, 8 * 10**15)
    assert source_divergence.shares(counts, total, 3).tolist() == [1 + 10**9 * (int(c) + 5) // (8 * 10**15 + 15) for c in counts]


def test_values_two_bits_apart_share_a_codeword():
    r = random.Random(3)
    for _ in range(3000):
        value = r.getrandbits(23)
        other = value ^ 1 << r.randrange(23) ^ 1 << r.randrange(23)
        a, b = simhash.codewords_near(np.array([value, other])).tolist()
        assert set(a) & set(b) - {-1}


def test_fingerprints_two_bits_apart_share_a_key():
    r = random.Random(4)
    for _ in range(2000):
        value = r.getrandbits(64)
        rows, keys = simhash.fingerprint_keys(np.array([value, value ^ 1 << r.randrange(64) ^ 1 << r.randrange(64)], dtype=np.uint64).view(np.int64))
        assert set(keys[rows == 0].tolist()) & set(keys[rows == 1].tolist())


def test_majority_over_long_texts():
    h = np.random.default_rng(5).integers(0, 1 << 63, 3000).astype(np.uint64) | np.uint64(1 << 5)
    text = np.repeat([0, 2, 3], [1, 2300, 699])
    got = simhash._majority_bits(h, text, 5).tolist()
    assert got == [sum((2 * int((h[text == i] >> np.uint64(b) & np.uint64(1)).sum()) > (text == i).sum()) << b for b in range(64)) for i in range(5)]


def plain_groups(prints: dict) -> dict:
    """The smallest id reachable by links of at most two differing bits, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    return group


@pytest.mark.parametrize("crowd", [16, 1])
def test_simhash_groups_equal_plain_python(docs, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    prints = {}
    for i, text, *_ in made_up_rows():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        h = [xxhash.xxh64_intdigest(" ".join(w[j:j + 3]).encode(), 42) for j in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64))
    group = plain_groups(prints)
    got = simhash.simhash_groups(docs).collect()
    assert len(got) == len(made_up_rows())
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(set(prints.values()))


def test_crowded_and_paired_links_join_the_same(spark):
    r = random.Random(6)
    base = [r.getrandbits(64) for _ in range(4)]
    values = {b ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for b in base for _ in range(60)}
    group = plain_groups({v - (1 << 64) if v >> 63 else v: v for v in values})
    fps = spark.createDataFrame([(v,) for v in group], "fp long")
    for links in (simhash.fingerprint_links(fps), simhash.crowded_links(fps)):
        found = dict(simhash.connected_components(links).collect())
        assert {v: found.get(v, v) for v in group} == group


def test_null_ids_and_empty_tables_are_grouped(spark, docs):
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "other words here")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.simhash_groups(rows).collect()}
    assert got == {(None, 7), (7, 7), (None, None)}
    assert simhash.simhash_groups(docs.limit(0)).count() == 0
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
