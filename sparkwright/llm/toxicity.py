"""How toxic a text is, on an ordered scale, by cumulative-link regression.

The model has one weight per term and an ascending threshold between any two
neighbouring grades: P(grade >= k) = sigmoid(w . x - threshold_k). All
thresholds share the weights, so mild and severe texts inform each other. A
term is a word or the beginning of one, so that a rude stem is known whatever
its ending. Its feature is its share of the text, so one rude word in a long
text weighs little.

Labels only say toxic or not. Toxic texts are graded 1 to ``GRADES - 1`` by
how much of them consists of terms typical of toxic texts, in equal parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.blocks import text_blocks, texts_of
from sparkwright.session import fresh_location

#: Labelled documents that the fit may use, picked by a hash of their id.
MAX_LABELLED = 20_000
GRADES = 4
#: Toxic texts that a term must stand in. A fixed number, not a share of all
#: toxic texts, so that a language with few of them has terms too.
MIN_TOXIC_TEXTS = 3
#: Letters of the shortest beginning that is a term.
SHORTEST_STEM = 4
WORD = r"\p{L}+"


@dataclass(frozen=True)
class Features:
    """Sparse features of ``texts`` texts: ``value`` of term ``term`` in text ``row``."""

    texts: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each text's features."""
        return np.bincount(self.row, self.value * weights[self.term], self.texts)

    def gathered(self, by_text: np.ndarray, terms: int) -> np.ndarray:
        """For each of ``terms`` terms, its features times the texts' numbers, summed."""
        return np.bincount(self.term, self.value * by_text[self.row], terms)


@dataclass(frozen=True)
class SeverityModel:
    """``terms`` with their ``weights``; ``thresholds`` ascend, one per grade above 0."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]

    def at_least(self, x: Features) -> np.ndarray:
        """P(grade >= k) for each text and each k from 1."""
        z = x.weighted(np.array(self.weights))[:, None] - np.array(self.thresholds)
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def terms_of(word: str) -> list[str]:
    """The word and its beginnings, which end in a hyphen."""
    return [word, *(word[:k] + "-" for k in range(SHORTEST_STEM, len(word)))]


def term_shares(texts: list[str], terms: tuple[str, ...]) -> Features:
    """log(1 + occurrences in a thousand words) of each of ``terms`` in each text."""
    at, find = {t: i for i, t in enumerate(terms)}, regex.compile(WORD).findall
    known: dict[str, list[int]] = {}
    row, term, value = [], [], []
    for number, text in enumerate(texts):
        words = find(text.lower())
        found: Counter[int] = Counter()
        for word, n in Counter(words).items():
            if word not in known:
                known[word] = [at[t] for t in terms_of(word) if t in at]
            for i in known[word]:
                found[i] += n
        row += [number] * len(found)
        term += found.keys()
        value += [n * 1000 / len(words) for n in found.values()]
    return Features(len(texts), np.array(row, int), np.array(term, int),
                    np.log1p(np.array(value, float)))


def fit_thresholds(x: Features, grade: np.ndarray, terms: tuple[str, ...],
                   penalty: float = 1e-4, steps: int = 600) -> SeverityModel:
    """Maximum likelihood by gradient steps, with a small penalty on the weights.

    Thresholds are a first one plus positive distances, so they stay in order.
    """
    levels = int(grade.max(initial=0))
    if not levels or not terms:
        return SeverityModel(terms, (0.0,) * len(terms), (40.0,) * (GRADES - 1))
    w, first, gaps = np.zeros(len(terms)), 1.0, np.zeros(levels - 1)
    moments = [np.zeros(len(terms) + levels) for _ in range(2)]
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        above = 1 / (1 + np.exp(-np.clip(x.weighted(w)[:, None] - cuts, -30, 30)))
        edges = np.column_stack([np.ones(x.texts), above, np.zeros(x.texts)])
        slope = edges * (1 - edges)
        p = np.maximum(edges[rows, grade] - edges[rows, grade + 1], 1e-9)
        low, high = slope[rows, grade] / p, slope[rows, grade + 1] / p
        to_w = x.gathered(low - high, len(w)) / x.texts - penalty * w
        to_cut = np.array([(high[grade == k].sum() - low[grade == k + 1].sum()) / x.texts
                           for k in range(levels)])
        to_gaps = np.cumsum(to_cut[::-1])[::-1][1:] * np.exp(gaps)
        g = np.concatenate([to_w, [to_cut.sum()], to_gaps])
        moments[0] = 0.9 * moments[0] + 0.1 * g
        moments[1] = 0.99 * moments[1] + 0.01 * g * g
        move = 0.05 * (moments[0] / (1 - 0.9 ** step)) / (
            np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        w, first, gaps = w + move[:len(w)], first + move[len(w)], gaps + move[len(w) + 1:]
    cuts = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
    return SeverityModel(terms, tuple(w.tolist()), tuple(cuts.tolist()))


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = regex.compile(WORD).findall
    for block in text_blocks(iter(batches), "_text"):
        n, n_toxic = Counter(), Counter()
        for text, toxic in zip(texts_of(block, "_text"), block.column("_toxic").to_pylist()):
            found = {t for word in set(find(text.lower())) for t in terms_of(word)}
            n.update(found)
            if toxic:
                n_toxic.update(found)
        yield from pa.table({"term": pa.array(n, pa.string()), "n": pa.array(n.values(), pa.int64()),
                             "n_toxic": pa.array([n_toxic[t] for t in n], pa.int64())}).to_batches()


def typical_terms(labelled: DataFrame) -> tuple[str, ...]:
    """Terms found in ``MIN_TOXIC_TEXTS`` toxic texts or more and eight times as
    often there as in others, the most telling first."""
    totals = {r[0]: r[1] for r in labelled.groupBy("_toxic").count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    share_toxic = (F.col("n_toxic") + 0.5) / (toxic + 1)
    share_clean = (F.col("n") - F.col("n_toxic") + 0.5) / (clean + 1)
    rows = (labelled.select("_toxic", "_text")
            .mapInArrow(_term_counts, "term string, n long, n_toxic long")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
            .where((F.col("n_toxic") >= MIN_TOXIC_TEXTS) & (share_toxic > 8 * share_clean))
            .orderBy(F.desc(share_toxic / share_clean), "term").collect())
    return tuple(r["term"] for r in rows)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        toxic: str = "toxic", max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Learn from documents whose ``toxic`` label is 0 or 1.

    Equal texts count once, so that copies don't make their words look typical.
    Rows without a text or label are passed over; without toxic rows every text
    gets severity 0.
    """
    spark = docs.sparkSession
    picked = (labels.select(F.col(doc_id).alias("_id"), (F.col(toxic) > 0).alias("_toxic"))
              .where("_id is not null and _toxic is not null")
              .orderBy(F.xxhash64("_id"), "_id", "_toxic").limit(max_labelled))
    where = fresh_location(spark, "labelled-texts")
    (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).where("_text is not null")
     .join(F.broadcast(picked), "_id").groupBy(F.xxhash64("_text").alias("_key"))
     .agg(F.min(F.struct("_id", "_text", "_toxic")).alias("r")).select("r.*")
     .write.parquet(where))
    labelled = spark.read.parquet(where)
    terms = typical_terms(labelled)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(iter(batches), "_text"):
            x = term_shares(texts_of(block, "_text"), terms)
            ends = np.searchsorted(x.row, np.arange(x.texts + 1))
            lists = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.RecordBatch.from_pydict(
                {"_id": block.column("_id").combine_chunks().cast(pa.string()),
                 "_toxic": block.column("_toxic").combine_chunks(),
                 "term": lists(pa.array(x.term, pa.int32())), "x": lists(pa.array(x.value))})

    rows = labelled.mapInArrow(
        measure, "_id string, _toxic boolean, term array<int>, x array<double>").collect()
    rows.sort(key=lambda r: r["_id"])
    x = Features(len(rows), np.repeat(np.arange(len(rows)), [len(r["x"]) for r in rows]),
                 np.array([t for r in rows for t in r["term"]], int),
                 np.array([v for r in rows for v in r["x"]], float))
    is_toxic = np.array([r["_toxic"] for r in rows], bool)
    grade = np.zeros(len(rows), int)
    share = np.bincount(x.row, np.expm1(x.value), x.texts)
    if is_toxic.any():
        bounds = np.quantile(share[is_toxic], np.linspace(0, 1, GRADES)[1:-1])
        grade[is_toxic] = 1 + np.searchsorted(bounds, share[is_toxic], "right")
    return fit_thresholds(x, grade, terms)


def add_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity``, the expected grade from 0 to ``GRADES - 1``, and
    ``toxic``: whether a grade above 0 is more likely than not.

    Whole texts are read; a null or empty text has no words and so the lowest
    severity. Columns of these names are replaced.
    """
    names = ("severity", "toxic")
    kept = [f for f in docs.schema.fields if f.name not in names]
    schema = T.StructType([*kept, T.StructField("severity", T.DoubleType()),
                           T.StructField("toxic", T.BooleanType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(iter(batches), text):
            above = model.at_least(term_shares(texts_of(block, text), model.terms))
            block = block.select([f.name for f in kept])
            block = (block.append_column("severity", pa.array(above.sum(1)))
                     .append_column("toxic", pa.array(above[:, 0] > 0.5)))
            yield from block.combine_chunks().to_batches()

    return docs.mapInArrow(run, schema)
