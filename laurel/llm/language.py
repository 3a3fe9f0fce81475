"""Language identification with bit-sliced Bloom filters of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import shipped, uniform

GRAM = 4
PROBES = 3
WORD = 64  # languages in a word of a mask
CHUNK = 1_000_000  # characters handled at once
PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def letter_table() -> np.ndarray:
    """For each code point, its lower-case letter, or a space for anything but letters."""
    fold = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            fold[code] = ord(char.lower()[0])
    return fold


def chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive whole texts of about CHUNK characters, with the first one's place."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > CHUNK:
            yield first, texts[first:i]
            first, total = i, 0
        total += len(text)
    if first < len(texts):
        yield first, texts[first:]


def hashed_grams(texts: list[str], fold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of texts as 64-bit hashes, the text of each, and which texts hold a letter."""
    joined = (" " * GRAM).join(["", *texts, ""]).encode("utf-32-le", "surrogatepass")
    codes = fold[np.frombuffer(joined, np.uint32)]
    lengths = np.array([len(t) + GRAM for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)  # spaces between texts go to the later text
    letters = codes != 32
    has_letter = np.bincount(owner, letters[: len(owner)], len(texts)) > 0
    n = len(owner)
    hashes, held = np.zeros(n, np.uint64), np.zeros(n, np.int8)
    for k in range(GRAM):
        hashes += codes[k : n + k].astype(np.uint64) * PRIMES[k]
        held += letters[k : n + k]
    keep = held >= GRAM - 1  # whole within a word, or a word's start or end
    hashes = hashes[keep]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    # A gram that begins in the spaces before a text belongs to that text.
    return hashes, owner[keep], has_letter


@dataclass
class LanguageFilters:
    """One Bloom filter per language, sliced so that a slot holds all languages' bits.

    ``masks`` has a row of slots for every WORD languages.
    """

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray
    fold: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> "LanguageFilters":
        languages = sorted(grams)
        most = max([1, *(len(g) for g in grams.values())])
        masks = np.zeros((-(-len(languages) // WORD), 1 << int(np.ceil(np.log2(8 * most)))), np.uint64)
        for i, language in enumerate(languages):
            for slot in cls.slots(grams[language].astype(np.uint64), masks.shape[1]):
                masks[i // WORD, slot] |= np.uint64(1 << i % WORD)
        filled = np.array([((masks[i // WORD] >> np.uint64(i % WORD)) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, masks, filled**PROBES, letter_table())

    @staticmethod
    def slots(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        step = (hashes >> np.uint64(40)) | np.uint64(1)
        for probe in range(PROBES):
            yield (hashes + np.uint64(probe) * step) & np.uint64(size - 1)

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1 (its part of all evidence)."""
        names, scores = ["und"] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        for first, part in chunks([t or "" for t in texts]):
            hashes, owner, has_letter = hashed_grams(part, self.fold)
            total = np.maximum(np.bincount(owner, minlength=len(part)), 1)
            hits = np.zeros((len(part), len(self.languages)))
            slots = list(self.slots(hashes, self.masks.shape[1]))
            for word, masks in enumerate(self.masks):
                found = np.full(len(hashes), np.uint64(2**64 - 1))
                for slot in slots:
                    found &= masks[slot]
                for i in range(word * WORD, min((word + 1) * WORD, len(self.languages))):
                    hits[:, i] = np.bincount(owner, (found >> np.uint64(i % WORD)) & np.uint64(1), len(part))
            # Of the grams a language lacks, its filter still reports the false rate.
            share = np.clip((hits / total[:, None] - self.false_rate) / (1 - self.false_rate), 0, 1)
            best = share.argmax(1)
            part_of = share.max(1) / np.maximum(share.sum(1), 1e-12)
            for i in np.flatnonzero(has_letter):
                names[first + i], scores[first + i] = self.languages[best[i]], part_of[i]
        return names, scores


def fit_languages(
    labelled: DataFrame,
    rows_per_language: int = 4_000,
    min_share: float = 0.01,
    text: str = "text",
    lang: str = "lang",
) -> LanguageFilters:
    """Learn the n-grams of each language from about ``rows_per_language`` texts of it.

    Rows are drawn by a hash of the text and the row's number, so copies of a text
    are drawn like any other rows and every language keeps its share.  A language contains the
    n-grams found in at least ``min_share`` of its texts, which also bounds
    their number.  Rows without text or language take no part; without any
    rows the filters know no language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters([], np.zeros((0, 1), np.uint64), np.zeros(0), np.zeros(0))
    fold = labelled.sparkSession.sparkContext.broadcast(letter_table())
    per_language = labelled.sparkSession.createDataFrame(
        [(k, rows_per_language / n, min_share * min(n, rows_per_language)) for k, n in sizes.items()], "lang string, share double, least double"
    )
    drawn = rows.withColumn("drawn", uniform(F.col("text"), F.monotonically_increasing_id()))
    chosen = drawn.join(F.broadcast(per_language), "lang").where("drawn < share").select("lang", "text")

    def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, group in batch.groupby("lang"):
                for _, part in chunks(group["text"].tolist()):
                    hashes, owner, _ = hashed_grams(part, fold.value)
                    order = np.lexsort((owner, hashes))
                    hashes, owner = hashes[order], owner[order]
                    first = np.ones(len(hashes), bool)  # one row for each text and gram
                    first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                    grams, texts = np.unique(hashes[first], return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "texts": texts})

    counted = chosen.mapInPandas(count_texts, "lang string, gram long, texts long").groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    kept = counted.join(F.broadcast(per_language), "lang").where(F.col("texts") >= F.col("least")).select("lang", "gram").toPandas()
    return LanguageFilters.build({k: g["gram"].to_numpy(np.int64).view(np.uint64) for k, g in kept.groupby("lang")})


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Every document with the language of its whole text.

    Columns: doc (struct of all input columns, whatever their names),
    lang_pred and score.  A text that is null or has no letter is ``und`` with
    score 0.  Equal texts get equal results.
    """
    load = shipped(docs.sparkSession, filters)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = load()
        for texts in batches:
            names, scores = fitted.identify(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.withColumn("found", identify(f"doc.{text}")).select("doc", "found.*")
