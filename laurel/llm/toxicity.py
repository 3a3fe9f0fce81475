"""Toxicity severity by cumulative-link ordinal regression."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import shipped

WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    """The lower-case words (runs of letters) of a whole text."""
    return set(WORD.findall((text or "").lower()))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class SeverityModel:
    """P(grade > k) = sigmoid(w.x - threshold k): one weight vector for all thresholds."""

    grades: list[int]
    weights: dict[str, float]
    thresholds: np.ndarray
    flag_from: float = 0.5

    def severity(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade and likeliest grade of each text."""
        if not self.grades:
            return np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        known = self.weights.keys()
        total = np.array([sum(self.weights[w] for w in distinct_words(t) & known) for t in texts], float)
        above = sigmoid(total[:, None] - self.thresholds)
        bounds = np.column_stack([np.ones(len(texts)), above, np.zeros(len(texts))])
        grades = np.array(self.grades)
        chance = bounds[:, :-1] - bounds[:, 1:]
        return chance @ grades, grades[chance.argmax(1)]


def fit_ordinal(words: list[set[str]], grades: np.ndarray, min_texts: int = 5, decay: float = 1e-3, steps: int = 400) -> SeverityModel:
    """Fit weights and ordered thresholds by gradient descent on the likelihood.

    Words found in fewer than ``min_texts`` texts, or spread over the grades as
    chance would have it, are left out: they would only fit noise.
    """
    levels = np.unique(grades)
    if len(levels) < 2:
        return SeverityModel([int(g) for g in levels], {}, np.zeros(0), np.inf)
    rank = np.searchsorted(levels, grades)
    counts, sums = Counter(), Counter()
    for found, r in zip(words, rank - rank.mean()):
        counts.update(found)
        for w in found:
            sums[w] += r
    spread = rank.std()
    names = sorted(w for w, n in counts.items() if n >= min_texts and abs(sums[w]) > 5 * spread * np.sqrt(n))
    place = {w: i for i, w in enumerate(names)}
    each = [sorted(place[w] for w in found & place.keys()) for found in words]
    row = np.repeat(np.arange(len(each)), [len(x) for x in each])
    column = np.array([i for x in each for i in x], np.int64)
    w, n = np.zeros(len(names)), len(rank)
    above = np.array([(rank > k).mean() for k in range(len(levels) - 1)])
    # thresholds: the first one, then the logarithms of the gaps, which keeps them in order
    start = -np.log(above / (1 - above))
    free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    moment, square = np.zeros(len(w) + len(free)), np.zeros(len(w) + len(free))
    for step in range(1, steps + 1):
        gaps = np.exp(free[1:])
        cuts = free[0] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, w[column], n)
        bounds = np.column_stack([np.ones(n), sigmoid(score[:, None] - cuts), np.zeros(n)])
        high, low = bounds[np.arange(n), rank], bounds[np.arange(n), rank + 1]
        chance = np.maximum(high - low, 1e-12)
        d_score = -(high * (1 - high) - low * (1 - low)) / chance / n
        d_cuts = np.array([
            ((rank == k + 1) * high * (1 - high) / chance - (rank == k) * low * (1 - low) / chance).sum() / n
            for k in range(len(cuts))
        ])
        d_free = np.concatenate([[d_cuts.sum()], gaps * np.cumsum(d_cuts[::-1])[::-1][1:]])
        slope = np.concatenate([np.bincount(column, d_score[row], len(w)) + decay * w, d_free])
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, free = w - move[: len(w)], free - move[len(w) :]
    cuts = free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])
    return SeverityModel([int(g) for g in levels], dict(zip(names, w.tolist())), cuts)


def flag_threshold(severity: np.ndarray, bad: np.ndarray) -> float:
    """The expected severity from which flagging gives the best F1 score."""
    levels = np.unique(severity)[::-1]
    order = np.sort(severity), np.sort(severity[bad])
    flagged = len(severity) - np.searchsorted(order[0], levels)
    right = bad.sum() - np.searchsorted(order[1], levels)
    best = int(np.argmax(2 * right / np.maximum(flagged + bad.sum(), 1)))
    return float(levels[best] if best + 1 == len(levels) else (levels[best] + levels[best + 1]) / 2)


def fit_severity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, key: str = "doc_id", text: str = "text", grade: str = "grade"
) -> SeverityModel:
    """Fit on the (at most ``max_rows``) labelled rows with the smallest key hashes."""
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(grade).isNotNull())
        .select(F.col(key).alias("key"), F.col(grade).cast("int").alias("grade"))
        .orderBy(F.xxhash64("key"), "key", "grade")
        .limit(max_rows)
    )

    @F.pandas_udf("string")
    def vocabulary(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: " ".join(sorted(distinct_words(t))))

    rows = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("grade", vocabulary("text").alias("words"))
        .toPandas()
    )
    words, grades = [set(map(sys.intern, x.split())) for x in rows["words"]], rows["grade"].to_numpy(np.int64)
    model = fit_ordinal(words, grades)
    if len(model.grades) > 1:
        severity, _ = model.severity(rows["words"].tolist())
        model.flag_from = flag_threshold(severity, grades > model.grades[0])
    return model


def grade_toxicity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Every document with its expected severity, likeliest grade and flag.

    Columns: doc (struct of all input columns, whatever their names), severity,
    grade, toxic (severity reaches the calibrated limit).  A null or empty text
    has no words and gets the severity of a text without known words.  A model
    fitted on fewer than two grades flags nothing.
    """
    load = shipped(docs.sparkSession, model)

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = load()
        for texts in batches:
            severity, grade = fitted.severity(texts.tolist())
            yield pd.DataFrame({"severity": severity, "grade": grade.astype("int32"), "toxic": severity >= fitted.flag_from})

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.withColumn("found", judge(f"doc.{text}")).select("doc", "found.*")
