"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm import bpe, infill, language, licenses, mixing, neardup, packing, pii, quality, topk, toxicity, warc, whitening
from laurel.llm.common import read_corpus

SURROGATE_KEY = "laurel-surrogates-1"  # a deployment sets a secret of its own


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    mixed = mixing.mix_sources(read_corpus(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "doc.source", "copy", "mean_copies", "order_key", "doc.text", "doc.lang")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
    named = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly_score"]
    return judged.select("doc.doc_id", *(f"quality.{n}" for n in named))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan_licenses(read_corpus(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, the five others with the largest integer inner product."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vectors = read_corpus(spark, data_dir, "embeddings").where(F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = vectors.select(F.col("vec_id").alias("key"), whole.alias("vector"))
    found = topk.search_top_k(rows, F.col("key") % 50 == 0, k=5)
    return found.select(F.col("query_key").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    filters = language.fit_languages(docs.where(~held_out).select("text", "lang"))
    found = language.identify_languages(docs.select("doc_id", "text"), filters)
    return found.select("doc.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, similarity of 0.85."""
    found = neardup.group_duplicates(read_corpus(spark, data_dir, "documents"), words_each=3, percent=85)
    return found.withColumnRenamed("component", "component_id")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as WARC records and read back."""
    files = warc.write_archives(read_corpus(spark, data_dir, "pages"))
    records = warc.read_archives(files)
    digest = F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(F.col("payload_digest"))
    return records.select(
        warc.page_number("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        warc.page_number("refers_to").alias("refers_to"), "target_uri",
    )


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity of every document and whether it is flagged."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade"))
    model = toxicity.fit_severity(docs, labels)
    return toxicity.grade_toxicity(docs.select("doc_id", "text"), model).select("doc.doc_id", "toxic", "severity", "grade")


def replace_private_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    return pii.replace_personal_data(read_corpus(spark, data_dir, "documents"), SURROGATE_KEY).select("doc.doc_id", "doc.text", "replaced")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sequences of at most 2048 tokens."""
    return packing.pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_path())


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 32 leading principal components of all vectors, each with a variance of one.

    Entries count in steps of 1/64, as whole numbers.  ``deviation`` is n^2 times
    the squared distance from the mean, null where that exceeds a long.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = read_corpus(spark, data_dir, "embeddings").select("vec_id", F.when(whitening.usable(F.col("embedding")), steps).alias("x"))
    fit = whitening.fit_whitening(rows, components=32, vector="x")
    whitened = whitening.whiten(rows, fit, "x")
    n, sums, variances, total = (fit.n, fit.sums, fit.variances, fit.total_variance) if fit else (0, [], [], 1.0)
    away = F.zip_with("doc.x", F.lit([int(s) for s in sums]).cast("array<long>"), lambda x, s: x * n - s)
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    return whitened.select("doc.vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit([float(v / total) for v in variances]).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of that text and of the text restored from it."""
    pieces = infill.fill_in_middle(read_corpus(spark, data_dir, "documents"))
    return infill.check_restoration(pieces).withColumnRenamed("key", "doc_id")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, with digests of its ids and of the text decoded from them."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_texts(docs, tokenizer, bpe.build_lexicon(docs, tokenizer)).select("doc.doc_id", "ids")
    return bpe.decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
