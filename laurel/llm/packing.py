"""Pack tokenised documents into fixed-length sequences by best fit over a length histogram."""

from __future__ import annotations

import base64
import heapq
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.common import stored

# How a byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER = "<|endoftext|>"  # a single token where a text holds it
END_OF_TEXT = 0  # id put after every document
SALTS = 64  # parts in which the documents of one length are ranked
PLAN = "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, first_offset long"


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """The text-to-ids function of a tokenizer file: ``.json`` or the same vocabulary as ``.tiktoken`` ranks.

    The ranks are faster; a text that their library refuses goes to the ``.json`` file beside them.
    """
    if path.endswith(".tiktoken"):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # The marker's id follows those of the ranks, as in the .json file.
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks)})
        exact: list[Callable[[str], list[int]]] = []

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # refuses some texts, such as a million blanks in a row
                exact[:] = exact or [load_encoder(path.removesuffix(".tiktoken") + ".json")]
                return exact[0](text)

        return encode
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit-decreasing over counts: which ranks of each length go where.

    Sequences with the same free space are handled as runs of consecutive
    numbers, so the work depends on the number of lengths, not of pieces.
    Rows are those of PLAN: ranks from_rank to to_rank of a length fill
    sequences from first_sequence on, per_sequence in each, side by side from
    first_offset.
    """
    plan, spaces, runs, used = [], [], {}, 0  # runs: free space -> [(first sequence, how many)]

    def free(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in runs:
                insort(spaces, space)
            heapq.heappush(runs.setdefault(space, []), (first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):  # the tightest space that still fits
                space = spaces[at]
                first, count = heapq.heappop(runs[space])
                if not runs[space]:
                    del runs[space], spaces[at]
            else:
                space, first, count = capacity, used, -(-left // (capacity // length))
                used += count
            each = space // length
            filled = min(count, left // each)
            if filled:
                plan.append((length, rank, rank + filled * each, first, each, capacity - space))
                free(space - each * length, first, filled)
                rank, left = rank + filled * each, left - filled * each
            if filled < count and left:  # the last few share one more sequence
                plan.append((length, rank, rank + left, first + filled, each, capacity - space))
                free(space - left * length, first + filled, 1)
                filled, left = filled + 1, 0
            free(space, first + filled, count - filled)
    return plan


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str, text: str, keep_ids: bool) -> DataFrame:
    """Tokenise whole texts; cut those longer than a sequence into pieces, a shorter one first."""
    fields = f"`{key}` {dict(docs.dtypes)[key]}, piece int, start long, length long, ids_crc32 long"

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer)
        for batch in batches:
            rows = []
            for ident, content in zip(batch[key], batch[text]):
                ids = np.array([*encode(content or ""), END_OF_TEXT], "<u4")
                cuts = [*range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for piece, (start, end) in enumerate(zip([0, *cuts], cuts)):
                    data = ids[start:end].tobytes()
                    rows.append((ident, piece, start, end - start, zlib.crc32(data), *([data] if keep_ids else [])))
            yield pd.DataFrame(rows, columns=[key, "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])])

    return docs.select(key, text).mapInPandas(tokenise, fields + (", ids binary" if keep_ids else ""))


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Place every document, with an end-of-text id, in sequences of at most ``capacity`` tokens.

    Documents stay whole unless they are longer than a sequence.  Only the
    counts per length (``capacity`` of them at most) reach the planner; each
    piece then takes the slot planned for its rank among the pieces of its
    length.  A null text counts as empty and is packed as its end-of-text id;
    repeated rows are packed as often as they occur; an empty input gives no
    sequences.

    Columns: key, piece (from 0), start (the document's ids before the piece),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), with
    ``keep_ids`` the ids in that form, sequence_id, offset.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, key, text, keep_ids), "pieces")
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(SALTS)))
    # capacity x SALTS rows at most: how many pieces of a length come before each part
    parts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(plan_sequences(histogram, capacity), PLAN)

    within = Window.partitionBy("length", "salt").orderBy("ids_crc32", key, "piece")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(within))
        .join(F.broadcast(parts.drop("n")), ["length", "salt"])
        .withColumn("rank", F.col("before") + F.col("rank") - 1)
    )
    place = F.col("rank") - F.col("from_rank")
    return (
        ranked.join(F.broadcast(plan.withColumnRenamed("length", "of")), (F.col("length") == F.col("of"))
                    & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(place / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + place % F.col("per_sequence") * F.col("length"))
        .select(key, "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else []), "sequence_id", "offset")
    )
