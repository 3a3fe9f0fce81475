"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where docs is what the stage before
it kept, and returns a DataFrame.  run() writes each result as Parquet in the
shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm import mixing, neardup, packing, pii, quality
from laurel.llm.common import read_corpus, stored
from laurel.llm.queries import SURROGATE_KEY, tokenizer_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge_quality(docs, read_corpus(spark, data_dir, "labels"))
    return judged.where("quality.kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group (5-word shingles, similarity of 0.8).

    Rows are told apart by a number of their own, so doc_ids may be null or
    repeated.  Rows without words are in no group and are all kept.
    """
    # Written first: a number given anew on each read could name another row.
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = neardup.group_duplicates(rows.select("row", "doc.text"), key="row")
    dropped = stored(groups.where(~F.col("kept")).select("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates and count the characters anew."""
    clean = pii.replace_personal_data(docs, SURROGATE_KEY).select("doc.*")
    if "n_chars" in clean.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more."""
    return mixing.mix_sources(docs).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the documents table to packed sequences."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
