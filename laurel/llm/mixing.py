"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import stored, uniform

# Source tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 20_000
# Parts into which a source's documents are dealt when sources are joined by shuffle.
SALTS = 64


def poisson_cdf(mean: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until the rest is below double precision."""
    if not mean > 0:
        return [1.0]
    top = int(mean + 12 * np.sqrt(mean) + 30)
    k = np.arange(1, top + 1)
    log_p = np.concatenate([[0.0], np.cumsum(np.log(mean / k))]) - mean
    return np.minimum(np.cumsum(np.exp(log_p)), 1.0).tolist()


def source_rates(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """How often each source's documents are to be repeated on average.

    A source's weight is its share of the mixed corpus, in bytes of text.
    Without ``weights`` the shares are tempered: bytes to the power
    ``exponent``, which lifts small sources.  With ``weights``, a source that
    they do not name gets none.  ``epochs`` is the size of the result against
    the input.  Rows without a source form a source of their own (null), and a
    source whose texts are all empty is repeated ``epochs`` times.

    Columns: source, bytes, mean_copies, cdf (of the copies' Poisson distribution).
    """
    spark = docs.sparkSession
    sizes = stored(
        docs.groupBy(F.col(source).cast("string").alias("source")).agg(
            F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).cast("double").alias("bytes")
        ),
        "source-sizes",
    )
    if weights is None:
        weight = F.pow("bytes", F.lit(float(exponent)))
        weighted = sizes.withColumn("weight", weight)
    else:
        named = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = (
            sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left")
            .drop("name")
            .withColumn("weight", F.coalesce("weight", F.lit(0.0)))
        )
    # Two scalars; a named source that the corpus lacks leaves its share to the others.
    total_bytes, total_weight = weighted.agg(F.sum("bytes"), F.sum("weight")).first()
    scale = epochs * (total_bytes or 0.0) / (total_weight or 1.0)
    mean = F.when(F.col("bytes") > 0, F.col("weight") * F.lit(scale) / F.col("bytes")).otherwise(F.lit(float(epochs)))

    @F.pandas_udf("array<double>")
    def cdf(means: pd.Series) -> pd.Series:
        return means.map(poisson_cdf)

    return weighted.select("source", "bytes", mean.alias("mean_copies")).withColumn("cdf", cdf("mean_copies"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    seed: int = 7,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat every document by a Poisson draw and shuffle the result globally.

    The number of copies is the inverse Poisson distribution at a number in
    [0, 1) that seed and key fix, so a rerun draws the same copies and adding
    documents leaves the draws of the others alone.  Rows with equal keys
    draw alike; rows without a key draw by their text.  An empty input gives an
    empty result.

    Columns: doc (struct of all input columns, whatever their names), copy
    (from 0), mean_copies, order_key.  Rows lie in random order: dealt to
    partitions and sorted within them by order_key.
    """
    rates = stored(source_rates(docs, weights, exponent, epochs, source, text), "source-rates")
    ident = F.coalesce(F.col(f"doc.{key}").cast("string"), F.col(f"doc.{text}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("ident", F.xxhash64(F.lit(seed), ident))
    same = F.col(f"doc.{source}").cast("string").eqNullSafe(F.col("source"))
    if rates.count() <= BROADCAST_SOURCES:
        joined = rows.join(F.broadcast(rates), same)
    else:  # deal each source's documents to several partitions
        dealt = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = rows.join(dealt, same & (F.pmod("ident", F.lit(SALTS)) == F.col("salt")))
    draw = uniform(F.lit("copies"), F.col("ident"))
    copies = F.size(F.filter("cdf", lambda p: p <= F.col("draw")))
    return (
        joined.withColumn("draw", draw)
        .select("doc", "ident", "mean_copies", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", "_"))
        .select("doc", "copy", "mean_copies", F.xxhash64(F.lit("order"), "ident", "copy").alias("order_key"))
        .repartition("order_key")
        .sortWithinPartitions("order_key")
    )
