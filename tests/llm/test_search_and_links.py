"""Fingerprint links, ranked search and infilling texts, against brute force on
small rows that the tests make up."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash

from sparkwright.llm import fill_in_middle, ranked_search, simhash

ODD = [None, "", " \n\t", "one", "One two three", "one two three four", "naïve 漢字 😀 Ünï",
       "a\x0bb\x0cc\x1cd e", "word " * 3000]


def _texts(rng, n):
    words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 5))) for _ in range(400)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(n)]


def _plain_print(text):
    low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, distance):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprints_and_components_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [*ODD, *_texts(rng, 60)]
    for text in _texts(rng, 8):  # long texts with one word changed
        words = (text + " " + text[::-1]).split() * 3
        for _ in range(40):
            words[rng.randrange(len(words))] = "other"
            rows.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)],
                                 "doc_id long, text string, print string")
    got = {r.doc_id: r for r in simhash.linked_documents(docs).collect()}
    prints = [_plain_print(t) for t in rows]
    assert [got[i].fingerprint for i in range(len(rows))] == [f"{p:016x}" for p in prints]
    want = _components(prints, 4)
    assert len(set(want)) < len(set(prints))
    assert [got[i].component_id for i in range(len(rows))] == want


def test_long_texts_are_hashed_alike_in_stretches(monkeypatch):
    text = " ".join(_texts(random.Random(4), 20)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "text_windows",
                        lambda t: (m[0] for m in re.finditer(rb"\s*\S+", t)))
    assert simhash.fingerprint(text) == whole == _plain_print(text.decode())


@pytest.mark.parametrize("crowd", [2, 40, 4096])
def test_crowds_of_fingerprints_keep_their_components(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(crowd)
    prints = {0, (1 << 64) - 1, 0b11111}
    for spread in (3, 8, 14, 30):
        centre, places = rng.getrandbits(64), rng.sample(range(64), spread)
        prints |= {centre ^ sum(1 << b for b in rng.sample(places, min(spread, 3 + n % 7)))
                   for n in range(120)}
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    # The links are made in this process, so that the smaller crowd takes effect.
    import numpy as np
    import pyarrow as pa
    placed = [b for b in simhash._place([pa.record_batch({"print": pa.array(signed, pa.int64())})])]
    table = pa.Table.from_batches(placed).sort_by("point")
    met = pa.Table.from_batches(simhash._meet(table.to_batches(max_chunksize=97))).to_pylist()
    links = [(r["a"], r["b"]) for r in met if r["b"] is not None]
    crowded = sorted({r["a"] for r in met if r["b"] is None})
    assert bool(crowded) == (crowd < 4096)
    frame = spark.createDataFrame([(a,) for a in crowded], "a long")
    links += [(r.a, r.b) for r in simhash.crowd_links(frame).collect()]
    number = {p: i for i, p in enumerate(signed)}
    root = list(range(len(prints)))
    for a, b in links:
        assert (np.int64(a) ^ np.int64(b)).view(np.uint64).item().bit_count() <= 4
        low, high = sorted((root[number[a]], root[number[b]]))
        root = [low if r == high else r for r in root]
    assert root == _components(prints, 4)


def test_links_of_rows_without_ids_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "A b"), (5, "A b"), (None, "z")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0)
                 for r in simhash.linked_documents(docs).collect())
    assert got == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert simhash.linked_documents(docs.limit(0)).count() == 0


def _plain_search(items, docs, k):
    terms = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                        re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for _, t in docs]
    total, length = sum(map(bool, terms)), sum(map(len, terms))
    df = Counter(t for own in terms for t in set(own))
    out = []
    for item, text in items:
        scored = []
        for (doc_id, _), own in zip(docs, terms):
            tf, m = Counter(own), 75 + 25 * len(own) * total // max(length, 1)
            score = 0
            for t in re.findall(r"[^\W_]+", (text or "").lower()):
                w = math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                score += w * (1000000000 * tf[t] // (1000 * tf[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(6)
    docs = list(enumerate([*ODD, *_texts(rng, 400), "same text", "Same, text!", "same_text"]))
    items = [(i, " ".join(t.split()[:12])) for i, t in enumerate(_texts(rng, 25))]
    items += [(30, None), (31, "nowhere-to-be-found"), (32, "same same text one"), (33, "漢字 word")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 10)
    got = sorted(map(tuple, ranked_search.search(asked, frame.repartition(5), 7).collect()))
    assert got == _plain_search(items, docs, 7)
    assert ranked_search.search(asked, frame.limit(0)).count() == 0
    assert ranked_search.search(asked.limit(0), frame).count() == 0


def test_no_accumulator_is_made_once_the_rest_cannot_reach_the_best():
    import numpy as np

    class Made:
        doc_ids = np.arange(6)
        most = np.array([100, 10, 9])
        lists = [([0, 1], [100, 90]), ([1, 2], [10, 10]), ([0, 3], [9, 9])]
        of = lambda self, term: tuple(map(np.array, self.lists[term]))
    rows, scores = ranked_search.best(Made(), [(0, 1), (1, 1), (2, 1)], 2)
    assert dict(zip(rows.tolist(), scores.tolist())) == {0: 109, 1: 100}
    rows, _ = ranked_search.best(Made(), [(1, 1), (2, 1)], 2, floor=20)
    assert not len(rows)


def test_infilling_texts_follow_the_document_id_and_can_be_put_back(spark):
    rows = [*ODD, "one\ntwo\nthree", "one\ntwo\n", "\n\n\n", "has <S> in it", "<P", "<\n<S\n>\n" * 5,
            *("é\n".join(t.split()) for t in _texts(random.Random(7), 150))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)],
                                 "doc_id long, text string, n int")
    made = fill_in_middle.rearrange(docs)
    back = {r.doc_id: r for r in fill_in_middle.restore(made).collect()}
    forms = Counter()
    for r in made.collect():
        text = rows[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
        h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        p, m, s = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
        form = "plain" if not text or re.search("<[PSM]>", text) else "spm" if h[3] % 100 < 50 else "psm"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        forms[form] += 1
        chars = (None, None) if form == "plain" else (len(p), len(m))
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == (len(lines), form, want, *chars)
        assert r.output_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert back[r.doc_id].text == text
        assert back[r.doc_id].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert len(forms) == 3
    assert all(r.form == "plain" for r in fill_in_middle.rearrange(docs, rate=0).collect())
    none = spark.createDataFrame([(None, "a\nb"), (None, None)], "doc_id long, text string")
    assert fill_in_middle.restore(fill_in_middle.rearrange(none)).count() == 2
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0
