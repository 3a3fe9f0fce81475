"""Quality rules: text statistics, fixed limits and an isolation forest."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import shipped

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_distinct_words", "n_capitals", "n_marks"]
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window found twice or more, first place included."""
    n = len(words)
    if n < 9:
        return 0
    number: dict[bytes, int] = {}
    grams = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    for step in (1, 2, 4):  # windows of 2, 4, then 8 words, each as a pair of the former
        pairs = grams[:-step] * (int(grams.max()) + 1) + grams[step:]
        distinct, grams = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
    again = np.flatnonzero(np.bincount(grams)[grams] > 1)
    change = np.zeros(n + 1, np.int64)
    change[again] += 1
    change[again + 8] -= 1
    return int((np.cumsum(change)[:n] > 0).sum())


def text_statistics(text: str | None) -> list[int]:
    """STATISTICS and MORE of one whole text; a null text counts as an empty one."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()  # bytes split at ASCII white space only
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    lines = [x for x in raw.split(b"\n") if x.strip(SPACES)]
    return [
        len(words), len(text or "") - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), len(set(words)), without(CAPITALS), without(b"!?|"),
    ]


def features(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at: rates that do not depend on a text's length."""
    words, chars, symbols, dup, repeat, distinct, capitals, marks = np.maximum(counts, 0).T.astype(float)
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    # Distinct words fall with length in any prose; this exponent levels that out.
    return np.column_stack([
        np.sqrt(symbols / words), np.sqrt(dup / words), np.sqrt(repeat / words),
        np.log(distinct) / np.maximum(np.log(words), 1), np.sqrt(capitals / chars), np.sqrt(marks / words),
        np.minimum(chars / words, 30) / 30,
    ])


def mean_path(n: float) -> float:
    """Mean path length of an unsuccessful search among n points."""
    return 0.0 if n <= 1 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Random splits as complete binary trees: arrays of (tree, node)."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    depth: int
    scale: float

    @classmethod
    def fit(cls, x: np.ndarray, share: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7) -> "IsolationForest":
        """share: each row's probability of being drawn for a tree."""
        rng = np.random.default_rng(seed)
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        shape = (trees, 2 ** (depth + 1) - 1)
        feature, split, length = np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
        for t in range(trees):
            rows = {0: x[rng.choice(len(x), sample, p=share)]}
            for node in range(shape[1]):
                if node not in rows:  # below a leaf: the leaf's length holds on
                    length[t, node] = length[t, (node - 1) // 2]
                    continue
                here, level = rows.pop(node), int(np.log2(node + 1))
                length[t, node] = level + mean_path(len(here))
                low, high = (here.min(0), here.max(0)) if len(here) else (np.zeros(1), np.zeros(1))
                wide = np.flatnonzero(high > low)
                if level < depth and len(here) > 1 and len(wide):
                    f = rng.choice(wide)
                    feature[t, node], split[t, node] = f, (s := rng.uniform(low[f], high[f]))
                    rows[2 * node + 1], rows[2 * node + 2] = here[here[:, f] < s], here[here[:, f] >= s]
        return cls(feature, split, length, depth, mean_path(sample) or 1.0)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1; short paths score high."""
        total, each = np.zeros(len(x)), np.arange(len(x))
        for feature, split, length in zip(self.feature, self.split, self.length):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[each, feature[node]] >= split[node])
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.scale)


@dataclass
class QualityModel:
    """A fitted forest and the score from which a text is rejected."""

    forest: IsolationForest | None
    threshold: float = 1.0

    def score(self, counts: np.ndarray) -> np.ndarray:
        return self.forest.score(features(counts)) if self.forest and len(counts) else np.zeros(len(counts))


def calibrate(scores: np.ndarray, good: np.ndarray, max_loss: float) -> float:
    """The threshold that best parts good from bad while losing at most max_loss of the good."""
    order = np.sort(scores[good])
    least = order[min(len(order) - 1, int(np.ceil(len(order) * (1 - max_loss))))]
    candidates = np.unique(scores[scores >= least])
    caught = [(scores[~good] >= c).mean() - (order >= c).mean() for c in candidates]
    best = int(np.argmax(caught))
    below = scores[scores < candidates[best]]
    return float((candidates[best] + below.max()) / 2) if len(below) else float(candidates[best])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    bad_share: float = 0.02,
    max_loss: float = 0.005,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the forest and its threshold on at most ``max_rows`` labelled rows.

    The rows are those with the smallest key hashes.  Each tree samples good
    rows with a share ``bad_share`` of bad ones, so that bad texts are rare and
    stand alone; the threshold comes from all labelled rows.  Rows that the
    fixed limits reject anyway take no part.  Without both kinds of labels
    there is no forest and only the fixed limits reject.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(max_rows)
    )
    measured = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("label", statistics_column()("text").alias("s"))
        .select("label", "s.*")
        .toPandas()
    )
    counts = measured[STATISTICS + MORE].to_numpy(np.int64)
    fine = ~base_failed(counts)
    counts, good = counts[fine], measured["label"].to_numpy()[fine] > 0
    if good.all() or not good.any():
        return QualityModel(None)
    x = features(counts)
    forest = IsolationForest.fit(x, np.where(good, (1 - bad_share) / good.sum(), bad_share / (~good).sum()))
    return QualityModel(forest, calibrate(forest.score(x), good, max_loss))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    words, repeat = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * words)


def statistics_column():
    """A function of a text column giving a struct of its statistics."""
    names = STATISTICS + MORE

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=names, dtype="int64")

    return measure


def verdict_column(spark, model: QualityModel):
    """A function of a text column giving statistics, base_failed, kept and anomaly_score."""
    load = shipped(spark, model)
    names = STATISTICS + MORE
    schema = ", ".join(f"{n} long" for n in names) + ", base_failed boolean, kept boolean, anomaly_score double"

    @F.pandas_udf(schema)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = load()
        for texts in batches:
            counts = np.array([text_statistics(t) for t in texts], np.int64).reshape(-1, len(names))
            out = pd.DataFrame(counts, columns=names)
            out["base_failed"] = base_failed(counts)
            out["anomaly_score"] = fitted.score(counts)
            out["kept"] = ~out["base_failed"] & (out["anomaly_score"] < fitted.threshold)
            yield out[[*names, "base_failed", "kept", "anomaly_score"]]

    return judge


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text", **fit) -> DataFrame:
    """Every document with its statistics and verdict.

    Columns: doc (struct of all input columns, whatever their names) and
    quality (struct: the statistics, base_failed, kept, anomaly_score).  Each
    row is judged by its own text, so repeated rows are judged alike; a null
    or empty text has no words and fails.
    """
    model = fit_quality(docs, labels, text=text, **fit)
    return docs.select(F.struct("*").alias("doc")).withColumn(
        "quality", verdict_column(docs.sparkSession, model)(F.col(f"doc.{text}"))
    )
