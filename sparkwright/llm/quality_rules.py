"""Document quality rules learnt as a decision list.

Sequential covering learns one rule after the other from labelled documents:
a rule is a conjunction of thresholds on text statistics, grown on two thirds
of the labelled rows until it covers no good document, then pruned on the
last third. Documents that a rule covers are set aside and the next rule is
grown on the rest. The result is an ordered list that anyone can read, and a
Spark conditional expression that runs where the data is.

The fit sees at most ``MAX_LABELLED`` rows of a few numbers; applying the list
touches every row and nothing but built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.word_stats import add_text_stats

#: Labelled documents that the fit may use, picked by a hash of their id.
MAX_LABELLED = 10_000
#: A rule must be right this often on the rows it was not grown on.
MIN_PRECISION = 0.9
#: Thresholds tried for each statistic, at even quantiles.
THRESHOLDS = 64


def features() -> dict[str, Column]:
    """The statistics that rules may test, each as a share or a mean per word."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "dup_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "capital_share": F.col("n_upper") / F.greatest(F.col("word_chars"), F.lit(1)),
        "stutter_share": F.col("n_stutters") / words,
    }


def add_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The text statistics and ``n_upper``, the number of capital letters."""
    upper = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"\p{Lu}"))
    return add_text_stats(docs, text).withColumn("n_upper", upper.cast("long"))


@dataclass(frozen=True)
class Rule:
    """Reject a document if every (statistic, at_least, threshold) holds."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(rows.values()))), bool)
        for name, at_least, bound in self.tests:
            hit &= rows[name] >= bound if at_least else rows[name] <= bound
        return hit

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>=' if up else '<='} {b:.4g}" for n, up, b in self.tests)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the test with the largest information gain until no good row is left."""
    inside, tests = np.ones(len(bad), bool), []
    while (inside & ~bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best = (0.0, None, None)
        for name, values in rows.items():
            bounds = np.unique(np.quantile(values[inside], np.linspace(0, 1, THRESHOLDS)))
            for up in (True, False):
                hit = inside[:, None] & ((values[:, None] >= bounds) if up
                                         else (values[:, None] <= bounds))
                hp, hn = (hit & bad[:, None]).sum(0), (hit & ~bad[:, None]).sum(0)
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = hp * (np.log2(hp / (hp + hn)) - np.log2(p / (p + n)))
                gain = np.where(hp > 0, gain, 0.0)
                at = int(gain.argmax())
                if gain[at] > best[0] + 1e-9:
                    best = (float(gain[at]), (name, up, float(bounds[at])), hit[:, at])
        if best[1] is None:
            break
        tests.append(best[1])
        inside = best[2]
    return Rule(tuple(tests))


def _precision(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, int]:
    hit = rule.covers(rows)
    return (float((hit & bad).sum() + 1) / (hit.sum() + 2), int((hit & bad).sum()))


def learn(rows: dict[str, np.ndarray], bad: np.ndarray, max_rules: int = 12) -> list[Rule]:
    """Rules that cover the bad rows, in the order in which they apply.

    Every third row prunes; the order of rows must not depend on their label.
    No bad or no good row gives no rule, so that everything is kept.
    """
    found: list[Rule] = []
    left = np.ones(len(bad), bool)
    prune = np.arange(len(bad)) % 3 == 2
    for _ in range(max_rules):
        grown, held = left & ~prune, left & prune
        if not (grown & bad).any() or not (grown & ~bad).any():
            break
        rule = _grow({k: v[grown] for k, v in rows.items()}, bad[grown])
        if not rule.tests:
            break
        others, truth = {k: v[held] for k, v in rows.items()}, bad[held]
        shorter = [Rule(rule.tests[:k]) for k in range(len(rule.tests), 0, -1)]
        rule = max(shorter, key=lambda r: _precision(r, others, truth))
        hit = rule.covers(rows) & left
        if _precision(rule, others, truth)[1] and (hit & bad).sum() >= MIN_PRECISION * hit.sum():
            found.append(rule)
            left &= ~hit
        else:  # the rows it was grown for follow no rule; look for others
            left &= ~(hit & bad)
    return found


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        quality: str = "quality", max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn rules from documents whose ``quality`` label is 0 (bad) or 1 (good).

    Rows without a text or a label are passed over. Of more than
    ``max_labelled`` labels, those with the smallest hash of their id count.
    """
    picked = (labels.select(F.col(doc_id).alias("_id"), F.col(quality).alias("_quality"))
              .where("_id is not null and _quality is not null")
              .orderBy(F.xxhash64("_id"), "_id", "_quality").limit(max_labelled))
    labelled = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
                .where("_text is not null").join(F.broadcast(picked), "_id"))
    named = features()
    rows = (add_stats(labelled, "_text")
            .select(F.xxhash64("_id").alias("_order"), "_quality",
                    *[c.alias(n) for n, c in named.items()])
            .collect())
    rows.sort()
    table = np.array([r[2:] for r in rows], float).reshape(len(rows), len(named))
    return learn({n: table[:, i] for i, n in enumerate(named)},
                 np.array([r[1] == 0 for r in rows], bool))


def accepted(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: false from the first
    rule that covers the row, else true."""
    named = features()
    verdict = F
    for rule in rules:
        covers = F.lit(True)
        for name, up, bound in rule.tests:
            covers = covers & (named[name] >= bound if up else named[name] <= bound)
        verdict = verdict.when(covers, F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def base_failed() -> Column:
    """Too short, or more than three tenths of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept`` to every document.

    ``kept`` is false where the fixed limits fail, else the list decides. A
    null or empty text has no words and fails. Columns named like a statistic
    are replaced, ``n_upper`` and ``n_stutters`` are left out; set columns of
    your own aside if their names can clash.
    """
    judged = add_stats(docs, text).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & accepted(rules)).drop("n_upper", "n_stutters")
