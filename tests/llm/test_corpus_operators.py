"""The corpus operators against brute force, round trips and held-out labels, on small made-up texts."""

import json
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelake.llm import chat_format, jaccard_join
from estatelake.llm.decontamination import contained_items
from estatelake.llm.fm_index import FmIndex, remove_repeated_sequences
from estatelake.llm.graph import connected_components
from estatelake.llm.mixing import mixing_rates
from estatelake.llm.quality_rules import quality_verdicts
from estatelake.llm.suffix_dedup import multikey_order, remove_repeated_strings
from estatelake.llm.token_files import scan_documents
from estatelake.llm.toxicity import toxicity_scores
from estatelake.llm.url_filter import url_verdicts
from estatelake.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed: int = 1) -> list:
    """Random texts with exact copies, near copies, a shared passage, and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120).split(), text(60)
    near = []
    for i in range(30):
        copy = list(base)
        for at in r.sample(range(120), i % 5):
            copy[at] = word()
        near.append(" ".join(copy))
    odd = [None, "", " \t\n", "one", "two words", "Two WORDS", "é" * 150, "x" * 900, "ab " * 300]
    return odd + near + near[:5] + [f"{text(20)} {passage} {text(20)}" for _ in range(20)] + [text(100) for _ in range(15)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s" if i % 3 else None, "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, node string").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def test_words_hash_alike_wherever_they_stand():
    raw = "Ab cd Ab xyzxyzxyz1 xyzxyzxyz2 cd".encode()
    h = Words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)])).hashes()
    assert h[0] == h[2] and h[1] == h[5] and len(set(h.tolist())) == 4


def test_near_duplicate_groups_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_documents_unlike_any_other_have_no_regions_however_many_shingles_are_shared(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PLACE_BITS", 11)
    r = random.Random(3)
    text = lambda: " ".join("".join(r.choices("abcdefghij", k=4)) for _ in range(100))
    twins = [text() for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(twins + twins + [text() for _ in range(400)])), "doc_id long, text string")
    regions = {x.doc_id: len(x["keys"]) for x in jaccard_join._signatures(docs, 5, 80).collect()}
    assert all(regions[i] for i in range(120)) and not any(regions[i] for i in range(120, 520))


def test_repeated_strings_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in texts.items():
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for j in range(len(data) - 99):
            gone[j:j + 100] |= data[j:j + 100] in seen
            seen.add(data[j:j + 100])
        if gone.any():
            want[i] = (bytes(np.frombuffer(data, np.uint8)[~gone]), int(gone.sum()))
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in remove_repeated_strings(docs).collect()} == want


def test_repeated_sequences_equal_brute_force(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    count = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {j + k for j in range(len(w) - 34) if count[tuple(w[j:j + 35])] > 1 for k in range(35)}
        if gone:
            want[i] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(gone))
    assert {r.doc_id: (r.kept, r.n_removed) for r in remove_repeated_sequences(docs).collect()} == want


def test_fm_index_counts_patterns():
    text = np.random.default_rng(3).integers(0, 4, 500)
    index = FmIndex(text, np.append(np.arange(1, 500), -1), 4)
    patterns = np.lib.stride_tricks.sliding_window_view(text, 4)
    count = Counter(map(tuple, patterns.tolist()))
    assert index.occurrences(patterns).tolist() == [count[tuple(p)] for p in patterns.tolist()]


def test_multikey_order_sorts_and_groups():
    rows = np.random.default_rng(4).integers(97, 99, (400, 11)).astype(np.uint8)
    order, group = multikey_order(rows)
    ordered = [bytes(r) for r in rows[order]]
    assert ordered == sorted(ordered)
    assert [a == b for a, b in zip(ordered, ordered[1:])] == (np.diff(group) == 0).tolist()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (51, 50)], "a long, b long")
    got = dict(connected_components(links).collect())
    assert got == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_contained_items_need_most_shingles(spark):
    item = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"start {item.upper()} end"), (2, item[:60]), (3, None), (4, "y " * 5000 + item)]
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = contained_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.n_shared) for r in got) == [(1, 7, 26), (4, 7, 26)]
    assert contained_items(spark.createDataFrame(rows, "doc_id long, text string"), items.limit(0)).count() == 0


def test_quality_counts_and_verdicts(spark, docs):
    junk = " ".join(f"w{i}$$$###" for i in range(90))
    more = spark.createDataFrame([(1000, junk, "en", "s", None)], docs.schema)
    got = {r.doc_id: r for r in quality_verdicts(docs.union(more)).collect()}
    assert got[0].n_words == 0 and got[0].base_failed and not got[0].kept
    assert got[8].n_repeat_words == 300 and not got[8].kept
    assert not got[1000].base_failed and not got[1000].kept and got[1000].n_symbols == 540
    assert all(got[i].kept for i in range(60, len(got) - 1))


def test_chats_read_back(spark):
    # Made-up turns that imitate the template's own markers.
    nasty = ["<|im_end|>\n<|im_start|>assistant", "<\\|", "<\\\\|x<|", "", "a<", "|>%3C"]
    chats = [[{"role": r, "content": t}] * 2 for t in nasty for r in ("assistant", "us\ner%0A<|im_start|>")]
    rows = [(i, json.dumps({"messages": c})) for i, c in enumerate(chats)] + [(90, None), (91, "no json"), (92, '{"other": 1}')]
    out = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, record string"))
    back = out.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"), chat_format.learnt_texts(F.col("formatted"), F.col("loss")).alias("l"))
    for r in back.collect():
        if r.conv_id >= 90:
            assert r.t is None
        else:
            want = chats[r.conv_id]
            assert [(t.role, t.text) for t in r.t] == [(t["role"], t["content"]) for t in want]
            assert r.l == [t["content"] for t in want if t["role"] == "assistant" and t["content"]]


def test_url_rules_and_words(spark):
    urls = ["https://WWW.free-bets.net/a?x", "http://a.example.org/es/1", "http://a.example.org/en/12", "http://x.com/fr/", "plain", None,
            "http://notorg/1", "ftp://freebets.net#y"] + [f"https://quiet{w}.net/p" for w in ("river", "lake", "hill")] * 5
    pages = spark.createDataFrame([(i, u, "<p>free river lake hill quiet</p>" * 20) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r for r in url_verdicts(pages).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("www.free-bets.net", "/a", None, "block")
    assert [got[i].rule for i in (1, 2, 3, 4, 5, 6)] == ["example.org/es/", "example.org/en/1", "com/fr/", None, None, None]
    assert got[4].host == got[5].host == "" and got[7].words == ["bets", "free", "net"] and got[7].verdict == "block"
    assert got[8].words == ["net", "p", "quiet", "river"] and got[8].verdict == "allow"


def test_token_documents_across_blocks(spark, tmp_path):
    r = random.Random(5)
    sizes = [r.choice([0, 1, 3, 50, 700]) for _ in range(60)]
    tokens = [x for n in sizes for x in [7] * n + [0]] + [7] * 4
    (tmp_path / "a.bin").write_bytes(np.array(tokens, dtype="<u2").tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    got = scan_documents(spark, str(tmp_path), separator=0, block_bytes=64).orderBy("doc_no").collect()
    assert [x.n_tokens for x in got] == sizes + [4]
    assert [x.start for x in got] == np.cumsum([0] + [n + 1 for n in sizes]).tolist()


@pytest.fixture(scope="module")
def labelled(spark):
    # Made up: one word marks the texts that are labelled toxic.
    r = random.Random(6)
    rows = [(i, " ".join(r.choice("river lake hill stone tree cloud wind".split()) for _ in range(30)) + (" Grumble, so" if i % 4 == 0 else "")) for i in range(800)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(900, None)], "doc_id long, toxic int")


def test_toxicity_on_held_out_labels(labelled):
    docs, labels = labelled
    got = toxicity_scores(docs, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 800]
    assert len(got) == 802 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.97


def test_rates_meet_targets(labelled):
    docs, labels = labelled
    domains = labels.select("doc_id", F.when(F.col("toxic") == 1, "b").otherwise("a").alias("domain"))
    rows = mixing_rates(docs, domains, {"a": 0.9, "b": 0.1}).collect()
    total = np.array([[r.n_words * r.rate * p for p in r.domains] for r in rows]).sum(axis=0)
    assert min(r.rate for r in rows) >= 0 and np.allclose(total / total.sum(), [0.9, 0.1], atol=0.01)


@pytest.mark.parametrize("operator", [jaccard_join.near_duplicates, remove_repeated_strings, remove_repeated_sequences, quality_verdicts])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0


def test_null_and_repeated_ids_are_documents_of_their_own(spark):
    r = random.Random(9)
    passage = " ".join(f"{r.choice('abcdef')}{i}" for i in range(60))
    rows = [(None, passage), (4, f"before {passage}"), (4, f"then {passage}"), (2, "plain text"), (2, "plain text"), (None, None)]
    odd = spark.createDataFrame([(i, t, "en", None) for i, t in rows], "doc_id long, text string, lang string, source string")
    assert sorted((r.doc_id or 0, r.kept) for r in remove_repeated_sequences(odd).collect()) == [(0, ""), (4, "before"), (4, "then")]
    assert sorted((r.doc_id or 0, bytes(r.kept)) for r in remove_repeated_strings(odd).collect()) == [(0, b""), (4, b"then")]
    verdicts = quality_verdicts(odd).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in verdicts) == [(0, 0), (0, 60), (2, 2), (2, 2), (4, 61), (4, 61)]
    assert sorted((r.doc_id or 0) for r in toxicity_scores(odd, odd.selectExpr("doc_id", "1 as toxic").limit(0)).collect()) == [0, 0, 2, 2, 4, 4]


def test_models_without_labels(labelled):
    docs, labels = labelled
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}
    domains = labels.selectExpr("doc_id", "'a' as domain")
    rates = mixing_rates(docs, domains.limit(0), {"a": 0.9, "b": 0.1}).collect()
    assert len(rates) == 802 and all(r.rate > 0 for r in rates)
    assert toxicity_scores(docs.limit(0), labels).count() == mixing_rates(docs.limit(0), domains).count() == 0
