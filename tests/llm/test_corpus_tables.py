"""Operators that relate rows to each other, against brute force on small
tables that the tests make up."""

import base64
import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from sparkwright.llm import (components, digests, lm_scores, main_text, near_dup, neighbours,
                             page_examples, page_tree, ppm, token_rollups, warc)
from sparkwright.session import fresh_location, shared_dir


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(40):
        text = _text(rng, rng.randint(40, 200))
        rows.append(text)
        for _ in range(rng.randint(0, 4)):  # copies with some words changed
            words = text.split()
            for _ in range(rng.randint(0, 8)):
                words[rng.randrange(len(words))] = "changed"
            rows.append(" ".join(words))
    rows += [None, "", "three words only", "Three words only"] + ["hot " + rows[0]] * 300
    made = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dup.near_duplicates(made).collect()}
    sets = [set(near_dup.shingles(t or "").tolist()) for t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            same = both >= 0.8 * len(sets[i] | sets[j])
            if same and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert found == dict(enumerate(root))
    left = near_dup.drop_near_duplicates(made.withColumnRenamed("doc_id", "node"), "node")
    assert sorted(r.node for r in left.collect()) == sorted(set(root))
    assert near_dup.near_duplicates(made.limit(0)).count() == 0


def test_near_duplicates_within_a_template(spark):
    # 400 texts from one template, about 0.74 alike; two by two they share two
    # of their six changes and are over 0.8 alike.
    rng = random.Random(12)
    template, rows = _text(rng, 400).split(), []
    for pair in range(200):
        places = rng.sample(range(5, 395, 6), 10)
        for own in (places[2:6], places[6:]):
            words = list(template)
            for k in places[:2]:
                words[k] = f"pair{pair}"
            for k in own:
                words[k] = f"own{len(rows)}"
            rows.append(" ".join(words))
    sets = [set(near_dup.shingles(t).tolist()) for t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) > 100
    made = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dup.near_duplicates(made).collect()}
    wrong = sum(found[i] != r for i, r in enumerate(root))
    assert not wrong


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == \
        {**{i: 0 for i in range(1, 41)}, **{k: 100 for k in range(101, 140)}}


def test_scores_use_exact_counts_and_stay_probabilities(spark):
    rng = random.Random(5)
    words = [_text(rng, 1) for _ in range(50)]
    rows = [(i, " ".join(rng.choices(words, k=30)) + f" Rare{i}") for i in range(60)]
    rows += [(60, None), (61, ""), (61, "twice twice")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = lm_scores.score_documents(made, made["doc_id"] % 5 != 1).collect()
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in [*(t or "").lower().split(), "\n"])
    total, floor = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id != 61:
            own = [*(rows[r.doc_id][1] or "").lower().split(), "\n"]
            assert (r.n_tokens, r.n_known, r.train_tokens) == \
                (len(own), sum(w in counts for w in own), total)
            assert r.base_score == pytest.approx(
                sum(math.log10((counts[w] + 0.5) / floor) for w in own))
            assert r.held_out == (r.doc_id % 5 == 1) and r.score < 0


def test_symbols_after_a_context_share_one_probability():
    texts = [b"the cat sat on the mat \n", b"the hat \n", "d\u00e9j\u00e0 vu \n".encode(), b"\n"]
    size = np.array([len(t) for t in texts])
    _, seen = ppm.text_grams(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(size) - size,
                             0, size.sum())
    for context in {*(seen >> 8).tolist(), 0x7A7A7A7A7A7A, seen[3] >> 8 & ~255}:
        every = (context << 8) | np.arange(256)
        grams = np.union1d(seen, every)
        counts = np.array([(seen == g).sum() for g in grams])
        low = ppm.low_levels(ppm.shorten(grams, ppm.LOW_ORDER), counts)
        log_p = ppm.log_probabilities(grams, counts, low)
        assert (10 ** log_p[np.isin(grams, every)]).sum() == pytest.approx(1)


def test_a_passage_that_the_corpus_repeats_is_cheap(spark):
    rng = random.Random(8)
    words = [_text(rng, 1) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    rows = [(i, passage if i % 2 else " ".join(rng.choices(words, k=60))) for i in range(40)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in lm_scores.score_documents(made, made["doc_id"] < 36).collect()}
    assert got[37].score > 0.2 * got[37].base_score and got[37].score > got[38].score


def test_scores_are_those_of_one_model_of_all_texts(spark):
    rng = random.Random(11)
    words = [_text(rng, 1) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 3, 40])))) for i in range(700)]
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in lm_scores.score_documents(made, made["doc_id"] % 4 != 1).collect()}
    texts = [b" ".join([*t.encode().lower().split(), ppm.TEXT_END]) for _, t in rows]
    size = np.array([len(t) for t in texts])
    text, grams = ppm.text_grams(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(size) - size,
                                 0, size.sum())
    distinct, at = np.unique(grams, return_inverse=True)
    counts = np.bincount(at, text % 4 != 1)
    low = ppm.low_levels(ppm.shorten(distinct, ppm.LOW_ORDER), counts)
    expected = np.bincount(text, ppm.log_probabilities(distinct, counts, low)[at])
    assert [got[i] for i in range(700)] == pytest.approx(expected.tolist(), rel=1e-5)


def test_scoring_stores_less_than_the_texts(spark):
    rng = random.Random(12)
    words = [_text(rng, 1) for _ in range(20_000)]
    rows = [(i, " ".join(rng.choices(words, k=400))) for i in range(400)]
    folder = Path(shared_dir(spark).removeprefix("file:"), "sparkwright")
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = stored()
    made = spark.createDataFrame(rows, "doc_id long, text string")
    assert lm_scores.score_documents(made, made["doc_id"] % 5 != 1).count() == len(rows)
    assert stored() - before < sum(len(t.encode()) for _, t in rows)


def test_each_row_meets_the_next_one(spark):
    rows = [(i * 7 % 101, f"text {i * 7 % 101}") for i in range(101)]
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    run = lambda df: neighbours.map_with_next(
        df, len, lambda text, own, after, size: (text, own, after, size),
        "text string, n int, after string, n_after int").collect()
    got = {r.doc_id: r.after for r in run(made)}
    assert got == {i: f"text {(i + 1) % 101}" for i in range(101)}
    assert [r.after for r in run(made.where("doc_id = 3"))] == ["text 3"]
    assert run(made.limit(0)) == []
    odd = spark.createDataFrame([(None, "x"), (2, None), (2, "b"), (5, "")],
                                "doc_id long, text string")
    assert sorted((r.text, r.after) for r in run(odd)) == \
        [("", "b"), ("", "x"), ("b", ""), ("x", "")]


def test_rollup_counts_each_batch_once(spark):
    table, tokens = fresh_location(spark, "rollup-test"), [bytes([b]) for b in range(256)]
    def batch(name, rows):
        changes = spark.createDataFrame(rows, "source string, lang string, text string, sign int")
        token_rollups.commit(token_rollups.measure(changes, tokens, "bytes"), table, name)
    totals = lambda: {(r.source, r.lang): (r.documents, r.characters, r.tokens)
                      for r in token_rollups.totals(spark, table).collect()}
    batch("one", [("a", "en", "four", 1), ("a", "en", "é", 1), (None, None, None, 1)])
    assert totals() == {("a", "en"): (2, 5, 6), (None, None): (1, 0, 0)}
    revised = [("a", "en", "four", -1), ("a", "en", "fourteen", 1), (None, None, None, -1)]
    batch("two", revised)
    batch("two", revised)
    assert totals() == {("a", "en"): (2, 9, 10)}
    batch("two", [])  # a batch that has no rows any more
    assert totals() == {("a", "en"): (2, 5, 6), (None, None): (1, 0, 0)}
    with pytest.raises(ValueError):
        batch("a/b", revised)


def test_archive_round_trip(spark):
    # Made-up payloads; one contains what looks like the start of a record.
    rows = [(1, "u", "same é"), (2, "u", "same é"), (3, None, None), (4, "v", ""),
            (5, "w", "x" * 2500), (6, "w\nw", "x" * 2500), (8, "z", "q" * 3000), (8, "z", "q" * 3000),
            (9, "t", "t\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n" * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    chunks, path = warc.payload_chunks(pages, size=1000), fresh_location(spark, "warc-test")
    warc.write_archive(chunks, warc.revisits(chunks), path, "2026-01-01T00:00:00Z")
    got = warc.summarise(warc.read_archive(spark, path)).collect()
    refers = {1: 2, 3: 4, 5: 6}
    want = sorted((i, len((h or "").encode()),
                   base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                   "revisit" if i in refers else "response", refers.get(i, 0)) for i, _, h in rows)
    assert want == sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type,
                           r.refers_to or 0) for r in got)
    assert all(r.intact for r in got)
    parts = warc.read_archive(spark, path).where("page_id = 6").orderBy("chunk").collect()
    assert b"".join(bytes(p.data) for p in parts) == b"x" * 2500 and len(parts) == 3


def test_archive_keeps_records_wherever_the_read_buffer_ends(spark):
    # Made-up pages; addresses and payloads that look like the start of a record, too.
    rows = [(i, f"u{'x' * (i % 61)}", "same\r\n") for i in range(300)]
    rows += [(300, "http://a/WARC/1.1", "about WARC/1.1"), (301, "WARC/1.1 ", "WARC/1.1\r\n" * 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    chunks, path = warc.payload_chunks(pages), fresh_location(spark, "warc-buffer-test")
    warc.write_archive(chunks, warc.revisits(chunks), path, "2026-01-01T00:00:00Z")
    spark.conf.set("io.file.buffer.size", "61")
    try:
        got = warc.summarise(warc.read_archive(spark, path)).collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert sorted((r.page_id, r.url) for r in got) == [(i, u) for i, u, _ in rows]
    assert all(r.intact for r in got)


@pytest.mark.parametrize("html", [
    "<body><svg width=1 /><p>One</p><math/><p>Two</p></body>",
    "<head><title>T <b>t</b></title><noscript><img src=x></noscript><meta name=a><p>One</p><p>Two",
    "<html><head><title>T</title><svg/>One<p>Two",
    "<head><title>T</title>\nOne<p>Two",
    "<head><title>T</head><body><svg><svg/><g/>no</svg><p>One<p>Two"])
def test_text_after_self_closed_elements_and_open_heads(html):
    assert [n.text for n in page_tree.read_tree(html) if n.tag == "#text"] == ["One", "Two"]


def test_main_text_of_unseen_pages(spark):
    model, right, blocks = main_text.default_model(), 0, 0
    for page in page_examples.labelled_pages(100, seed=9):
        nodes = page_tree.read_tree(page)
        belief, _ = model.beliefs(nodes)
        for node, p, side in zip(nodes, belief, main_text.sides(nodes)):
            if node.tag == "#text":
                blocks, right = blocks + 1, right + ((p > 0.5) == side)
    assert right >= 0.99 * blocks
    html = ("<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><p>One\n"
            " <b>two</b>.<p>Er.</article><footer>&copy; me</footer><script>var p = '<p>';</script>")
    pages = spark.createDataFrame([(1, html, "x"), (2, None, "x"), (3, "", "x"), (4, "<<>", "x")],
                                  "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert got[1] == "A & B\nOne two.\nEr." and got[2] == got[3] == ""


def test_fingerprints_are_stable():
    assert digests.digest("the same text") == digests.digest("the same text")
