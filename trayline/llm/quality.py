"""Quality rules: text statistics and an isolation forest over them.

A document fails the base rules if it is very short or mostly repeats itself.
The others are judged by how unusual their statistics are.  An isolation forest
splits the labelled documents at random values; a document that few splits set
apart is an anomaly.  From which anomaly score on a document is rejected is read
off all labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.texts import saved, text_bytes
from trayline.llm.toxicity import training_rows

WHITE = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
WINDOW = 3
# Weight of all bad documents together in the forest, as a share of the good ones' weight.
RARE = 0.003
# Trees of the forest, and the weight of all documents of a tree: one that holds more counts in proportion.
TREES, TREE_WEIGHT = 200, 256
# Steps of the anomaly score between which thresholds are compared.
STEPS = 10_000
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks",
          "n_distinct_words"]
CAPITALS = bytes(range(65, 91))
MARKS = b"!?.,;:"
CONTINUATION = bytes(range(0x80, 0xC0))


def statistics(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + WINDOW - max(i, end)
                end = i + WINDOW
    size = len(text)
    return (len(words), len(text.translate(None, WHITE + CONTINUATION)), size - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, size - len(text.translate(None, CAPITALS)),
            size - len(text.translate(None, MARKS)), len(set(words)))


def rates(counts: np.ndarray) -> np.ndarray:
    """What the forest sees: shares that do not depend on a document's length.

    Repetition is left to the base rules and to the variety of words: single
    repeated lines are common in good documents."""
    words, chars, symbols, _, _, capitals, marks, distinct = counts.astype(float).T
    w, c = np.maximum(words, 1), np.maximum(chars, 1)
    # The share of distinct words falls with length; its exponent hardly does.
    variety = np.log(np.maximum(distinct, 1)) / np.log(np.maximum(words, 2))
    return np.column_stack([chars / w, symbols / c, capitals / c, marks / w, variety])


def _average_path(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random tree over ``n`` rows."""
    n = np.asarray(n, float)
    harmonic = np.log(np.maximum(n - 1, 1)) + 0.5772156649
    return np.where(n > 2, 2 * harmonic - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


def grown_tree(rows: np.ndarray, good: np.ndarray, bad_weight: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``feature`` and ``value`` of one tree of an ``IsolationForest`` over all ``rows``.

    A bad document weighs ``bad_weight``, a good one 1.  Nodes are split until they weigh as
    little as one document of ``TREE_WEIGHT``, so a tree's size does not depend on its rows."""
    random = np.random.default_rng(seed)
    depth = math.ceil(math.log2(TREE_WEIGHT))
    feature = np.full(2 ** (depth + 1) - 1, -1)
    value = np.zeros(len(feature))

    def weight(own: np.ndarray) -> float:
        return np.count_nonzero(good[own]) + bad_weight * np.count_nonzero(~good[own])

    todo = [(0, 0, np.arange(len(rows)))]
    unit = max(1.0, weight(todo[0][2]) / TREE_WEIGHT)
    while todo:
        node, level, own = todo.pop()
        low, high = rows[own].min(axis=0), rows[own].max(axis=0)
        varied, mass = np.flatnonzero(high > low), weight(own) / unit
        if level == depth or mass <= 1 or not len(varied):
            value[node] = level + _average_path(mass)
            continue
        f = random.choice(varied)
        feature[node], value[node] = f, random.uniform(low[f], high[f])
        left = rows[own, f] <= value[node]
        todo += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
    return feature, value


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``;
    ``feature`` is -1 at a leaf, whose ``value`` is the path length it stands for.
    ``weight`` is that of all documents of a tree, ``documents`` how many the forest grew on."""

    feature: np.ndarray
    value: np.ndarray
    weight: float
    documents: int

    @staticmethod
    def grow(rows: DataFrame, good: int, bad: int) -> IsolationForest:
        """Grow on all ``rows`` (``good``, ``at`` and the ``COUNTS``), of which so many are good and bad.

        Every document is dealt to a tree by the hash ``at``; if there are few, to several."""
        bad_weight = min(1.0, RARE * good / max(bad, 1))
        times = min(TREES, math.ceil(TREES * TREE_WEIGHT / (good + bad)))

        def tree(key: tuple[int], own: pd.DataFrame) -> pd.DataFrame:
            feature, value = grown_tree(rates(own[COUNTS].to_numpy()), own["good"].to_numpy(bool), bad_weight, key[0])
            return pd.DataFrame({"tree": [key[0]], "n": [len(own)], "feature": [feature], "value": [value]})

        trees = F.transform(F.sequence(F.lit(0), F.lit(times - 1)), lambda i: F.pmod(F.pmod("at", F.lit(TREES)) + i, F.lit(TREES)))
        grown = (rows.select("good", *COUNTS, F.explode(trees).alias("tree")).groupBy("tree")
                 .applyInPandas(tree, "tree long, n long, feature array<long>, value array<double>").toPandas().sort_values("tree"))
        weight = min(TREE_WEIGHT, (good + bad_weight * bad) * times / TREES)
        return IsolationForest(np.stack(grown["feature"]), np.stack(grown["value"]), weight, int(grown["n"].sum()) // times)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Score between 0 and 1 of each row; the fewer splits isolate it, the higher."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value in zip(self.feature, self.value):
            node = np.zeros(len(rows), int)
            while (inner := feature[node] >= 0).any():
                right = rows[every, np.maximum(feature[node], 0)] > value[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / max(float(_average_path(self.weight)), 1e-9))


@dataclass(frozen=True)
class QualityModel:
    """A forest and the anomaly score from which a document is rejected."""

    forest: IsolationForest | None
    threshold: float


def statistics_column(text: str) -> Column:
    """Struct column with the ``COUNTS`` of a text (null counts as empty)."""
    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=COUNTS)

    return counted(text_bytes(text))


def _fails_base(count) -> Column:
    return (count("n_words") < MIN_WORDS) | (100 * count("n_repeat_words") > MAX_REPEATED_PERCENT * count("n_words"))


def fit(texts: DataFrame) -> QualityModel:
    """Grow the forest and set its threshold from all ``texts`` (``text``, ``quality`` 0 or 1).

    A column ``statistics`` (see ``statistics_column``) can take the place of ``text``.
    Statistics are written to the shared folder; trees and counts per score reach the
    driver.  The forest grows on all documents that pass the base rules.  Those of bad
    quality weigh little, so that even a frequent kind of junk is rare there, but stretch
    the ranges to split.  The threshold is the one with the fewest wrong verdicts, a wrongly
    rejected good document counting twice.  Without good documents nothing is rejected.
    """
    ids = [c for c in ("doc_id",) if c in texts.columns]
    found = F.col("statistics") if "statistics" in texts.columns else statistics_column("text")
    rows = saved(texts.where("quality is not null").select(
        *ids, (F.col("quality") == 1).alias("good"), found.alias("s")), "text-statistics")
    rows = rows.where(~_fails_base(lambda c: F.col(f"s.{c}"))).select("good", F.xxhash64(*ids, "s").alias("at"), "s.*")
    total, good = rows.agg(F.count("*"), F.count_if("good")).first()
    if good < 2:
        return QualityModel(None, math.inf)
    forest = IsolationForest.grow(rows, good, total - good)

    @F.arrow_udf("double")
    def anomaly(counts: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(rates(counts.flatten().to_numpy().reshape(-1, len(COUNTS)))))

    scored = rows.select("good", anomaly(F.array(*COUNTS)).alias("score"))
    steps = scored.groupBy(F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.min("score").alias("low"), F.max("score").alias("high"), F.count_if("good").alias("good"),
        F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("step")
    # Wrong verdicts if everything from step i on is rejected.
    wrong = np.append(0, steps["bad"].cumsum()) + 2 * (good - np.append(0, steps["good"].cumsum()))
    at = len(wrong) - 1 - int(np.argmin(wrong[::-1]))
    return QualityModel(forest, float((np.append(0.0, steps["high"])[at] + np.append(steps["low"], 1.0)[at]) / 2))


def fit_to_labels(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """The model of the labelled ``documents`` outside the held-out quarter.

    Documents meet their labels as statistics, so no text is shuffled."""
    counted = documents.select("doc_id", statistics_column("text").alias("statistics"))
    return fit(training_rows(counted, labels, "statistics"))


def judged_column(text: str, model: QualityModel) -> Column:
    """Struct column: the ``COUNTS``, ``base_failed``, ``anomaly`` and ``kept``."""
    kinds = ", ".join(f"{c} long" for c in COUNTS)

    @F.arrow_udf(f"{kinds}, base_failed boolean, anomaly double, kept boolean")
    def judged(texts: pa.Array) -> pa.Array:
        counts = np.array([statistics(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        words, repeated = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
        failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
        anomaly = model.forest.anomaly(rates(counts)) if model.forest else np.zeros(len(counts))
        columns = [*counts.T.copy(), failed, anomaly, ~failed & (anomaly < model.threshold)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns],
                                          names=[*COUNTS, "base_failed", "anomaly", "kept"])

    return judged(text_bytes(text))


def judge_documents(documents: DataFrame, model: QualityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, its ``COUNTS``, ``base_failed``, ``anomaly`` and ``kept``.

    A null or empty text has no words and fails the base rules.  Repeated rows
    are kept, other columns are not read.
    """
    return documents.select(F.col(id_column), judged_column(text_column, model).alias("found")).select(
        id_column, "found.*")
