"""Every corpus job and the pipeline, run over small folders of made-up tables:
one with odd rows and one whose tables are empty."""

import random

import pytest

import corpus_pipeline
from sparkwright.llm import queries
from sparkwright.session import fresh_location

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, toxic string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string"}


def _rows():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmn", k=rng.randint(2, 8))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [text(rng.randint(30, 120)) for _ in range(40)]
    texts[2] += " unheardof"
    texts += ["damn fool " * 3 + text(30) + " damn fool" for _ in range(10)]  # made-up insults
    texts += [texts[0], texts[0] + " end", "# | # " * 40, "short", "", None, text(4000)]
    docs = [(i, t, None if i == 3 else "en", "web", None, "x") for i, t in enumerate(texts)]
    labels = [(i, int(i != 52), int(40 <= i < 50)) for i in range(0, 56)] + [(None, None, None)]
    pages = [(i, f"u{i}", f"<body><nav><a href=/>Menu</a></nav><article><p>{t}</p></article>")
             for i, t in enumerate(texts[:5])] + [(5, None, None), (6, "u", "")]
    return {"documents": docs, "labels": labels, "pages": pages,
            "benchmark": [(1, texts[2][-60:]), (2, None)]}


@pytest.fixture(scope="module")
def folders(spark):
    """A folder with rows and one without, and how many documents and pages."""
    rows, out = _rows(), {}
    for kind in ("odd", "empty"):
        out[kind] = fresh_location(spark, f"corpus-{kind}")
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(rows[name] if kind == "odd" else [], schema).coalesce(2) \
                .write.parquet(f"{out[kind]}/{name}.parquet")
    return out, len(rows["documents"]), len(rows["pages"])


PER_DOCUMENT = [queries.near_duplicate_classes, queries.document_scores, queries.quality_verdicts,
                queries.document_fingerprints, queries.document_severity, queries.byte_bpe_round_trip,
                queries.linked_fingerprints, queries.fill_in_middle_texts]
PER_PAGE = [queries.page_main_texts, queries.page_archive]


@pytest.mark.parametrize("job", PER_DOCUMENT + PER_PAGE, ids=lambda f: f.__name__)
def test_a_row_for_each_document_or_page(spark, folders, job):
    where, documents, pages = folders
    key = "page_id" if job in PER_PAGE else "doc_id"
    rows = [r[key] for r in job(spark, where["odd"]).collect()]
    assert sorted(rows) == list(range(pages if job in PER_PAGE else documents))
    assert job(spark, where["empty"]).collect() == []


def test_pieces_and_passages(spark, folders):
    where, documents, _ = folders
    pieces = queries.packed_documents(spark, where["odd"]).collect()
    assert len({r.doc_id for r in pieces}) == documents < len(pieces)
    best = queries.benchmark_passages(spark, where["odd"]).where("rank = 1").collect()
    assert [(r.item_id, r.doc_id) for r in best] == [(1, 2)]
    assert queries.packed_documents(spark, where["empty"]).count() == 0
    assert queries.benchmark_passages(spark, where["empty"]).count() == 0


def test_every_stage_acts_on_what_the_one_before_it_kept(spark, folders):
    where, _, _ = folders
    docs = spark.read.parquet(f"{where['odd']}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, where["odd"])
        assert after.columns == docs.columns
        path = fresh_location(spark, "stage-test")
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = {r.doc_id for r in docs.collect()}
    assert not left["quality rules"] & {52, 53, 54, 55} and {0, 1, 2, 50, 51} <= left["quality rules"]
    assert not left["toxicity"] & set(range(40, 50)) and len(left["toxicity"]) >= 40
    assert 0 in left["near duplicates"] and not left["near duplicates"] & {50, 51}
    packed = corpus_pipeline.run(spark, where["odd"])
    assert {r.doc_id for r in packed.collect()} == left["near duplicates"]
    assert corpus_pipeline.run(spark, where["empty"]).count() == 0
