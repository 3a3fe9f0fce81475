"""Whitening, fill-in-the-middle texts and byte-pair encoding, against brute force and round trips.

All texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from laurel.llm import bpe, infill, queries, whitening

DOCS = "doc_id long, text string, doc string, ids string, whitened string"  # names that the operators use too


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    lines = "".join(rng.choice(["one two\n", "\n", "zwölf Bücher, 1234!\n", "語の列 😀 'll\n", " \t x"]) for _ in range(40_000))
    return [None, "", "\n", "no line feed", "a\nb\nc\n", "a<P>b\nc", "<|endoftext|>\nx <|endoftext|>", "\n\n\n", lines, "tail<\n<S\n>", "x" * 200_000, "new letters ࢏\U000323b0 here"] + [
        "".join(rng.choices("ab \n'stéß", k=rng.randint(1, 60))) for _ in range(150)
    ]


@pytest.fixture(scope="module")
def documents(spark, texts, tmp_path_factory):
    """A data folder with the texts, one row repeated and one without an id."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)] + [(4, "a\nb\nc\n", "x", "y", "z"), (None, "a\nb", None, None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    return folder


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(key, text: str) -> tuple:
    """Form, numbers and text of a rearranged document, all in memory."""
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_documents(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(infill, "PIECE_CHARS", 1000)
    rows = [(i, t or "") for i, t in enumerate(texts)] + [(4, "a\nb\nc\n"), (None, "a\nb")]
    expected = [(k, *(r := rearranged(k, t))[:4], sha(r[4]), sha(t)) for k, t in rows]
    found = queries.rearrange_documents(spark, documents)
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, found.select(columns).collect()), key=repr) == sorted(expected, key=repr)
    pieces = infill.fill_in_middle(spark.read.parquet(f"{documents}/documents.parquet"))
    whole = sorted(((r["key"], r["text"], r["form"]) for r in infill.texts_of(pieces).collect()), key=repr)
    assert whole == sorted(((k, (r := rearranged(k, t))[4], r[1]) for k, t in rows), key=repr)


def test_rearranging_keeps_the_given_share_plain(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a\\nb\\nc' AS text")
    forms = infill.texts_of(infill.fill_in_middle(docs, percent=50, suffix_first=0)).groupBy("form").count().collect()
    assert {r[0] for r in forms} == {"plain", "psm"} and all(140 < r[1] < 260 for r in forms)
    assert infill.check_restoration(infill.fill_in_middle(docs.limit(0))).count() == 0


def test_encoding_equals_the_tokenizers_library(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, t or "") for i, t in enumerate(texts)] + [(4, "a\nb\nc\n"), (None, "a\nb")]
    ids = {k: tokenizer.encode(t, add_special_tokens=False).ids for k, t in rows}
    expected = [(k, len(ids[k]), sha(",".join(map(str, ids[k]))), sha(tokenizer.decode(ids[k], skip_special_tokens=False))) for k, _ in rows]
    found = queries.encode_documents(spark, documents)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
    docs = spark.read.parquet(f"{documents}/documents.parquet")
    plain = bpe.encode_texts(docs, path)  # without a lexicon
    assert {r[0]: list(r[1]) for r in plain.select("doc.doc_id", "ids").collect()} == ids
    empty = docs.limit(0)
    assert bpe.encode_texts(empty, path, bpe.build_lexicon(empty, path)).count() == 0


def test_long_words_merge_exactly():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = bpe.Encoder(bpe.Vocabulary(path)), Tokenizer.from_file(path)
    for text in ("a" + " " * 999_999 + "b", "ab" * 50_000, "x" * 41, "the" * 30):
        assert encoder.encode(text) == bpe.packed(tokenizer.encode(text, add_special_tokens=False).ids)


def test_both_patterns_split_alike():
    rng, split, pattern = random.Random(5), bpe.splitter(), regex.compile(bpe.SPLIT)
    letters = [*bpe.LATIN, *" \n'" * 200]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=40))
        assert split(text) == pattern.findall(text)
        assert split(text + "中 ſ") == pattern.findall(text + "中 ſ")


def test_lexicon_holds_its_words_only():
    rng = random.Random(2)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))): tuple(rng.choices(range(5), k=rng.randint(1, 4))) for _ in range(900)}
    held = {w: ids for w, ids in words.items() if len(ids) % 2}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(sorted(held.items())))
    assert {w: lexicon.find(w) for w in words} == {w: list(held[w]) if w in held else None for w in words}
    shared = bpe.Lexicon(bpe.compile_lexicon([(a + b"ation", (i,)) for i, a in enumerate((b"cre", b"form", b"st"))]))
    assert len(shared.ends) == 13  # seven states for the starts of the words, one for the first, five for the common ending
    assert bpe.Lexicon(bpe.compile_lexicon([])).find(b"a") is None


@pytest.mark.parametrize("case", ["spread", "repeated eigenvalues", "diagonal"])
def test_leading_components(case):
    rng = np.random.default_rng(3)
    a = rng.standard_normal((70, 50))
    matrix = a.T @ a
    if case == "repeated eigenvalues":
        q = np.linalg.qr(rng.standard_normal((50, 50)))[0]
        matrix = q @ np.diag(np.repeat(np.arange(1.0, 11), 5)) @ q.T
    elif case == "diagonal":
        matrix = np.diag(np.arange(50.0))
    values, vectors = whitening.leading_components(matrix, 20)
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][:20], rtol=1e-12)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * values[0]
    assert np.abs(vectors @ vectors.T - np.eye(20)).max() < 1e-12


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 40)) @ rng.standard_normal((40, 40)) / 20).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] + [0.0] * 39), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (904, [])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whiten_vectors(spark, str(tmp_path)).toPandas()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    expected = (x - x.mean(0)) @ axes / np.sqrt(values)
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert wide.shape == (300, 32) and np.allclose(np.abs(wide), np.abs(expected), atol=1e-6)
    exact = [sum(int(d) ** 2 for d in row) for row in 300 * x - x.sum(0)]
    assert found.groupby("vec_id")["deviation"].first().tolist() == exact
    assert np.allclose(found.groupby("component")["explained"].first(), values / np.cov(x.T.astype(float), bias=True).trace(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {300}


def test_whitening_odd_rows(spark):
    schema = "vec_id long, embedding array<double>, doc string, whitened string"
    same = spark.createDataFrame([(1, [1.0, 2.0], "x", "y"), (1, [1.0, 2.0], "x", "y"), (2, [5.0], "x", "y"), (3, None, "x", "y")], schema)
    fit = whitening.fit_whitening(same)
    assert fit.n == 2 and len(fit.components) == 0
    assert [r["whitened"] for r in whitening.whiten(same, fit).orderBy("doc.vec_id").collect()] == [[], [], None, None]
    empty = same.limit(0)
    assert whitening.fit_whitening(empty) is None and whitening.whiten(empty, None).count() == 0
