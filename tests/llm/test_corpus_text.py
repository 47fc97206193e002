"""Text operators against the public encoders and plain Python, on small rows
that the tests make up, odd ones included."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkwright.llm import byte_bpe, digests, packing, quality_rules, queries, toxicity
from sparkwright.llm.vocab_files import default_tokenizer_dir, read_vocab_file
from sparkwright.llm.word_stats import add_text_stats

TEXTS = [None, "", " ", "\n \n", "a", "aaaaaaa", "It's  two  blanks\n and\ttabs ", "naïve 漢字 😀",
         "x\x1cy \x1d", "one two three four five six seven eight " * 3, "# | # |\nsame\nsame\n\nsame",
         "Word " * 5000, "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra"), (1, "", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_byte_bpe_equals_the_public_encoder(spark, docs):
    tokens = byte_bpe.read_ranks(spark, os.path.join(default_tokenizer_dir(), queries.BYTE_RANKS))
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                               mergeable_ranks={t: i for i, t in enumerate(tokens)})
    coded = byte_bpe.decode_column(byte_bpe.encode_column(docs, tokens), tokens).collect()
    assert len(coded) == docs.count()
    for r in coded:
        assert np.frombuffer(r.ids, "<u4").tolist() == public.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    rng = random.Random(5)
    coder = byte_bpe.ByteBpe(tokens)
    made = ["".join(rng.choices("abAB  \n\t.,'sé漢1", k=rng.randint(0, 50))) for _ in range(3000)]
    for text, ids in zip(made, coder.encode(made)):
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)


def test_packing_keeps_every_token_and_fills_sequences(spark, docs):
    path = os.path.join(default_tokenizer_dir(), queries.WORD_TOKENIZER)
    source = read_vocab_file(spark, path).decode()
    public = Tokenizer.from_str(source)
    public.encode_special_tokens = True
    pieces = packing.token_pieces(docs, source, capacity=64)
    by_doc = {}
    for p in sorted(pieces.where("doc_id <> 1").collect(), key=lambda p: (p.doc_id, p.piece)):
        ids = by_doc.setdefault(p.doc_id, [])
        assert p.start == len(ids) and p.length == len(p.ids) // 4 <= 64
        ids += np.frombuffer(p.ids, "<u4").tolist()
    for i, text in enumerate(TEXTS):
        if i != 1:
            assert by_doc[i] == [*public.encode(text or "", add_special_tokens=False).ids, 0]
    packed = packing.pack_sequences(pieces.drop("ids"), ["doc_id", "piece"], 64).collect()
    assert len(packed) == pieces.count()
    sequences = {}
    for p in sorted(packed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= -(-sum(sequences.values()) // 64) + 1
    nothing = packing.pack_sequences(pieces.drop("ids").limit(0), ["doc_id", "piece"], 64)
    assert nothing.count() == 0


def test_words_are_encoded_like_whole_texts_and_merged_once():
    with open(os.path.join(default_tokenizer_dir(), queries.WORD_TOKENIZER)) as file:
        source = file.read()
    public = Tokenizer.from_str(source)
    public.encode_special_tokens = True
    rng = random.Random(7)
    # Made up for the test: every Latin letter and mark, and what stands apart from them.
    signs = [chr(c) for c in range(1, 0x260)]
    signs += ["́", "ſ", "K", "ẞ", "Σ", "ς", "漢", " ", "　", "'s", "<|endoftext|>"]
    made = ["a" + c + "B" + c + " " + c + " x" + c for c in signs]
    made += ["".join(rng.choices(signs + list("aE., \n'!") * 40, k=rng.randint(0, 40)))
             for _ in range(3000)]
    encoder = packing.WordEncoder(source)
    for text, ids in zip(made, encoder.encode(pa.array(made))):
        assert np.frombuffer(ids, "<u4").tolist() == public.encode(text, add_special_tokens=False).ids

    merged, merge = [], encoder._merge
    encoder._merge = lambda piece: merged.append(piece) or merge(piece)
    encoder.encode(pa.array(["Treetops, treetops", None]))
    encoder.encode(pa.array(["TREETOPS. treetops!?;"]))
    assert merged.count("treetops") == 1


def test_a_finished_task_keeps_no_words(spark):
    with open(os.path.join(default_tokenizer_dir(), queries.WORD_TOKENIZER)) as file:
        source = file.read()

    class Docs:
        """Hands out the function that Spark would run in a task."""
        select = lambda self, *columns: self
        mapInArrow = lambda self, run, schema: run

    rows = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["Treetops, 漢字", None]})
    assert [b.num_rows for b in packing.token_pieces(Docs(), source)(iter([rows]))] == [2]
    encoder = packing._encoder(source)
    for memory in (encoder._pieces, encoder._others):
        assert not memory._recent and not memory._aside


def _plain_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered),
            sum(a == b for a, b in zip(words, words[1:])))


def test_text_stats_equal_plain_counts(docs):
    for r in add_text_stats(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.n_stutters) == _plain_stats(r.text), r.text


def test_rules_find_the_planted_fault(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        bad = i % 5 == 0
        words = ["".join(rng.choices("abcdefg", k=5)) + "#" * bad for _ in range(30)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad)))
    made = spark.createDataFrame(rows, "doc_id long, text string")
    rules = quality_rules.fit(made, spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = {r.doc_id for r in quality_rules.judge(made, rules).where("kept").collect()}
    assert kept == {i for i, good in labels if good}
    assert quality_rules.fit(made, spark.createDataFrame([], "doc_id long, quality int")) == []
    assert quality_rules.judge(made, []).where("kept").count() == 400


def test_severity_follows_rude_words(spark):
    # Invented insults; the test's own labels say which texts are toxic.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
        rude = (i % 4 == 0) * rng.randint(2, 9)
        for k in range(rude):
            words[rng.randrange(60)] = rng.choice(["grunkle", "blorf", "snizzard"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(rude > 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels[:400], "doc_id long, toxic int")
    model = toxicity.fit(made, known)
    assert list(model.thresholds) == sorted(model.thresholds)
    held_out = toxicity.add_severity(made.where("doc_id >= 400"), model).collect()
    truth = dict(labels)
    assert sum(r.toxic == bool(truth[r.doc_id]) for r in held_out) >= 0.97 * len(held_out)
    odd = spark.createDataFrame([(1, None), (2, "")], "severity int, text string")
    assert [r.toxic for r in toxicity.add_severity(odd, model).collect()] == [False, False]
    empty = toxicity.fit(made, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not toxicity.add_severity(made, empty).where("toxic").count()


def test_severity_knows_a_language_with_few_toxic_texts(spark):
    # Invented insults: one language has 300 toxic texts, the other 5, whose
    # rude words share a stem and differ in their endings.
    rng = random.Random(6)
    endings = ["a", "os", "ita", "ada", "ero", "ucho"]
    def text(letters, rude):
        words = ["".join(rng.choices(letters, k=5)) for _ in range(40)]
        return " ".join(words + rude)
    rows = [(i, text("abcdefgh", ["blorf"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(900)]
    rows += [(900 + i, text("mnopqrst", ["zurrel" + e for e in rng.sample(endings[:5], 3)] * (i < 5)),
              int(i < 5)) for i in range(100)]
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(made.drop("toxic"), made.select("doc_id", "toxic"))
    new = [(1, text("mnopqrst", ["zurrelucho"] * 3), True), (2, text("mnopqrst", []), False)]
    judged = toxicity.add_severity(made.select("doc_id", "text", F.col("toxic").alias("label")).union(
        spark.createDataFrame(new, "doc_id long, text string, label boolean")
        .withColumn("label", F.col("label").cast("int"))), model).collect()
    assert all(r.toxic == bool(r.label) for r in judged)


def test_digests_tell_edited_from_unrelated():
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(60)]
    nearer = 0
    for a, b in zip(texts, texts[1:]):
        edited = a[:len(a) // 2] + b[:len(a) // 2]
        own = digests.digest(a)
        near, far = (digests.likeness(own, digests.digest(x)) for x in (edited, b))
        assert 0 <= far <= 1 and 0 <= near <= 1
        nearer += near > far
    assert nearer >= 55
    assert digests.likeness(digests.digest(""), digests.digest("")) == 1
