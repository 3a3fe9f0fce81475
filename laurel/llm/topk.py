"""Exact top-k inner-product search, term at a time over postings."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.common import stored
from laurel.session import new_run_dir

# Rows of a packed block: one dense score array is queries x candidates of 8 bytes.
QUERY_ROWS = 512
CANDIDATE_ROWS = 4096
# Query blocks that one pass over the candidates takes along, on average: 8 MB for 64 components.
PASS_BLOCKS = 16


def to_postings(keys: np.ndarray, vectors: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Vectors as postings: for each term, the rows that hold it and their weights."""
    lengths = np.array([len(v) for v in vectors], np.int64)
    flat = np.concatenate(vectors) if len(vectors) else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    term = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    held = flat != 0
    order = np.argsort(term[held], kind="stable")
    counts = np.bincount(term[held], minlength=int(lengths.max(initial=0)))
    return keys, np.concatenate([[0], np.cumsum(counts)]), row[held][order].astype(np.int64), flat[held][order]


def accumulate(queries: tuple, candidates: tuple) -> np.ndarray:
    """Scores of all queries against all candidates of two blocks.

    Each term's query weights are scattered over the term's postings into a
    dense array; terms that a side lacks add nothing.
    """
    keys, starts, rows, weights = queries
    other_keys, other_starts, other_rows, other_weights = candidates
    scores = np.zeros((len(keys), len(other_keys)), np.int64)
    for term in range(min(len(starts), len(other_starts)) - 1):
        mine = slice(starts[term], starts[term + 1])
        theirs = slice(other_starts[term], other_starts[term + 1])
        posted, weight = other_rows[theirs], other_weights[theirs]
        full = len(posted) == len(other_keys)  # every candidate holds the term, in row order
        for row, query_weight in zip(rows[mine], weights[mine]):
            if full:
                scores[row] += query_weight * weight
            else:
                scores[row, posted] += query_weight * weight
    return scores


def select_best(scores: np.ndarray, keys: np.ndarray, own: int, k: int) -> np.ndarray:
    """Rows of the k highest scores but the query's own; ties go to smaller keys (keys ascend)."""
    rows = np.flatnonzero(keys != own)
    if len(rows) > k:
        least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
        above = rows[scores[rows] > least]
        rows = np.concatenate([above, rows[scores[rows] == least][: k - len(above)]])
    return rows


def pack_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack (key, vector) rows into numbered blocks of at most ``size`` rows."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame({"key": [], "vector": []})
        for batch in chain(batches, [None]):  # None: the end, pack what is left
            if batch is not None:
                waiting = pd.concat([waiting, batch]) if len(waiting) else batch
            while len(waiting) >= size or (batch is None and len(waiting)):
                part, waiting = waiting[:size].sort_values("key", kind="stable"), waiting[size:]
                packed = to_postings(part["key"].to_numpy(np.int64), [np.asarray(v, np.int64) for v in part["vector"]])
                yield pd.DataFrame([[a.astype(np.int64).tobytes() for a in packed]], columns=["keys", "starts", "rows", "weights"])

    packed = vectors.mapInPandas(pack, "keys binary, starts binary, rows binary, weights binary")
    return packed.select(F.monotonically_increasing_id().alias("block"), "*")


def search_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "key",
    vector: str = "vector",
    pass_blocks: int = PASS_BLOCKS,
) -> DataFrame:
    """For every query row, its k best other rows by inner product, exactly.

    ``vectors`` has a long key and an array<bigint> vector; rows without a
    key, without a vector or with a null component take no part.  A key that
    occurs in several rows counts once, with the smallest of its vectors.
    Vectors may differ in length: missing components count as zero.  Ties go
    to the smaller key.  A query with fewer than k others gets them all.

    Queries and candidates are packed into blocks.  Candidate blocks stay where
    they are stored: each pass sends a bounded group of query blocks to all of
    them, keeps k rows per query and task, and merges those per query.  An empty
    table gives an empty result; other columns, whatever their names, are ignored.
    Columns: query_key, rank (from 1), key, score.
    """
    v = F.col(vector)
    clean = (
        vectors.where(F.col(key).isNotNull() & v.isNotNull() & ~F.exists(v, lambda x: x.isNull()))
        .withColumn("_query", is_query)
        .select(F.col(key).cast("long").alias("key"), v.alias("vector"), "_query")
        .groupBy("key")
        .agg(F.min("vector").alias("vector"), F.max("_query").alias("is_query"))
    )
    rows = stored(clean, "search-rows")
    candidates = stored(pack_blocks(rows.select("key", "vector"), CANDIDATE_ROWS), "search-blocks")
    queries = stored(pack_blocks(rows.where("is_query").select("key", "vector"), QUERY_ROWS), "search-queries")
    passes = -(-queries.count() // pass_blocks)

    def unpack(block) -> tuple:
        return tuple(np.frombuffer(block[c], np.int64) for c in ("keys", "starts", "rows", "weights"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.to_dict("records"):
                theirs = unpack(block)
                for mine in map(unpack, block["queries"]):
                    scores = accumulate(mine, theirs)
                    best = [select_best(scores[row], theirs[0], own, k) for row, own in enumerate(mine[0])]
                    row, column = np.repeat(np.arange(len(best)), [len(b) for b in best]), np.concatenate(best)
                    yield pd.DataFrame({"query_key": mine[0][row], "key": theirs[0][column], "score": scores[row, column]})

    best_first = Window.partitionBy("query_key").orderBy(F.desc("score"), "key")
    found = new_run_dir(vectors.sparkSession, "search-found")
    for number in range(max(passes, 1)):
        taken = queries.where(F.pmod(F.xxhash64("block"), F.lit(max(passes, 1))) == number)
        sent = taken.agg(F.collect_list(F.struct("keys", "starts", "rows", "weights")).alias("queries"))
        (
            candidates.crossJoin(F.broadcast(sent))
            .mapInPandas(search, "query_key long, key long, score long")
            .withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k)
            .select("query_key", "rank", "key", "score")
            .write.mode("append").parquet(found)
        )
    return vectors.sparkSession.read.schema("query_key long, rank int, key long, score long").parquet(found)
