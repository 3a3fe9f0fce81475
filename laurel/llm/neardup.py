"""Near-duplicate documents by a multi-index join of MinHash signatures.

1. Documents with equal shingle sets form one class; only classes go on.
2. A signature holds 16 bits of each of 32 MinHash values.  It is split into 8
   chunks of 4 values.  If two signatures differ in at most 15 values, some
   chunk differs in at most one (pigeonhole), so each chunk is indexed once for
   every place where that error may be: pairs within the distance always meet.
3. Classes that meet and whose signatures are close are chained into clusters.
   Only a cluster's chain is kept, never its pairs.
4. Within each cluster, links are confirmed on the full shingle sets.

Large buckets and clusters are cut into tiles that separate tasks compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import stored

VALUES, CHUNK = 32, 4
DISTANCE = 2 * (VALUES // CHUNK) - 1
HASH_BYTES = 5  # kept of each shingle's hash: 40 bits
TILE = 128  # rows that a task compares with each other, or with another tile


def shingle_hashes(text: str | None, words_each: int, known: dict[bytes, int] | None = None) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text with fewer words is one shingle; without a word there is none.
    ``known`` keeps the hashes of words between calls.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = {} if known is None else known
    for word in words:
        if word not in each:
            each[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    hashes = np.array([each[w] for w in words], np.uint64)
    count = max(1, len(words) - words_each + 1)
    total = np.full(count, np.uint64(min(len(words), words_each)))
    for k in range(min(words_each, len(words))):
        total = mixed(total ^ hashes[k : k + count])
    return np.unique(total)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value under each of 32 hash functions."""
    low = np.empty(VALUES, np.uint64)
    for k in range(VALUES):
        low[k] = ((hashes ^ np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93 + 2 * k)).min()
    return (mixed(low) & np.uint64(0xFFFF)).astype(np.uint16)


def index_keys(signs: np.ndarray) -> np.ndarray:
    """Keys of signatures (one per row): for each chunk and place of an allowed error, the chunk's other values."""
    chunks = signs.reshape(len(signs), -1, CHUNK).astype(np.uint64)
    keys = np.empty(signs.shape, np.uint64)
    for place in range(CHUNK):
        first, second, third = (chunks[:, :, k] for k in range(CHUNK) if k != place)
        which = np.arange(place, VALUES, CHUNK, dtype=np.uint64) + np.uint64(1)
        keys[:, place::CHUNK] = first | second << np.uint64(16) | third << np.uint64(32) | which << np.uint64(48)
    return mixed(keys).view(np.int64)


def sketch(docs: DataFrame, words_each: int, key: str, text: str) -> DataFrame:
    """Per document: its class (a hash of its shingle set), set size, packed set, signature."""

    @F.pandas_udf("class long, n_shingles long, shingles binary, sign binary")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows, known = [], {}
        for content in texts:
            hashes = shingle_hashes(content, words_each, known)
            if not len(hashes):
                rows.append((None, 0, None, None))
                continue
            name = int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)
            packed = hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
            rows.append((name, len(hashes), packed, signature(hashes).tobytes()))
        return pd.DataFrame(rows, columns=["class", "n_shingles", "shingles", "sign"]).astype({"class": "Int64"})

    return docs.select(F.col(key).alias("key"), measure(text).alias("s")).select("key", "s.*")


def unpacked(packed: bytes) -> np.ndarray:
    hashes = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    hashes[:, :HASH_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return hashes.view(np.uint64).ravel()


def chains(count: int, close: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever rows ``close`` connects, one per row joined.

    close(row, others) tells which others are linked with a row.  Rows that are
    already joined are not compared with each other.
    """
    left = np.arange(count)
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            row = waiting.pop()
            linked = close(row, left)
            for other in left[linked]:
                yield row, int(other)
            waiting.extend(left[linked].tolist())
            left = left[~linked]


def close_signatures(group: pd.DataFrame, similarity: float) -> Callable:
    signs = np.frombuffer(b"".join(group["sign"]), np.uint16).reshape(len(group), VALUES)
    sizes = group["n_shingles"].to_numpy()

    def close(row: int, others: np.ndarray) -> np.ndarray:
        near = (signs[others] != signs[row]).sum(1) <= DISTANCE
        small, large = np.minimum(sizes[others], sizes[row]), np.maximum(sizes[others], sizes[row])
        return near & (small >= similarity * large)  # else the sets cannot be similar enough

    return close


def similar_sets(group: pd.DataFrame, percent: int) -> Callable:
    sets = [unpacked(s) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    ends = np.cumsum(sizes)
    held = np.zeros(terms.max() + 1, bool)

    def close(row: int, others: np.ndarray) -> np.ndarray:
        mine = terms[ends[row] - sizes[row] : ends[row]]
        held[mine] = True
        common = np.bincount(owner, held[terms], len(sets))[others]
        held[mine] = False
        return 100 * common >= percent * (sizes[others] + sizes[row] - common)

    return close


def matched(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the corpus: they are shuffled, never broadcast.

    Spark rates exploded rows by the size of the rows they come from, and would
    send millions of them through the driver's memory.
    """
    return left.join(right.hint("merge"), on, how)


def whole_groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of batches that are sorted by columns; a group may span batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        ids = batch[columns].to_numpy()
        starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]).any(1)]) if len(batch) else np.zeros(0, int)
        for start, end in zip(starts[:-1], starts[1:]):
            yield batch.iloc[start:end]
        rest = batch.iloc[starts[-1] :] if len(starts) else None
    if rest is not None:
        yield rest


def compared(members: DataFrame, payload: DataFrame, compare: Callable[[pd.DataFrame], Callable]) -> DataFrame:
    """Links (a, b) that join the connected classes of every (group, part, other)."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for group in whole_groups(batches, ["group", "part", "other"]):
            if len(group) > 1:
                names = group["class"].to_numpy()
                found += [(names[a], names[b]) for a, b in chains(len(group), compare(group))]
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    place = ["group", "part", "other"]
    return (
        matched(members.select(*place, "class").distinct(), payload, "class")
        .repartition(*place).sortWithinPartitions(*place, "class").mapInPandas(link, "a long, b long")
    )


def connect(members: DataFrame, payload: DataFrame, compare: Callable[[pd.DataFrame], Callable], tile: int) -> DataFrame:
    """Components of the links within groups: (class, component), without lone classes.

    ``members`` has (group, class), ``payload`` per class what ``compare`` reads.
    A group of more than ``tile`` classes is cut into tiles.  First each tile is
    compared with the first one, which joins most of a large group.  Then the
    classes left outside the group's largest component are compared with all
    tiles: the outcome is that of comparing all pairs.
    """
    counts = members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    sized = matched(members, counts, "group").withColumn("tiles", F.ceil(F.col("n") / F.lit(tile)).cast("int"))
    sized = stored(sized.withColumn("tile", F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int")).drop("n"), "tiles")
    every_tile = F.sequence(F.lit(0), F.col("tiles") - 1)
    first = sized.withColumn("part", F.explode(F.when(F.col("tile") == 0, every_tile).otherwise(F.array("tile"))))
    links = stored(compared(first.withColumn("other", F.lit(0)), payload, compare), "links")
    joined = components(links)
    large = sized.where("tiles > 2")  # two tiles have been compared with each other in full
    if large.isEmpty():
        return joined

    named = stored(matched(large, joined, "class", "left").withColumn("component", F.coalesce("component", "class")), "large-groups")
    parts = named.groupBy("group", "tiles", "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy("group", "tiles").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    count = F.ceil((F.col("all") - F.col("most")) / F.lit(tile)).cast("int").alias("parts")
    outside = largest.where("all > most").select("group", "main", count, F.explode(every_tile).alias("tile"))
    again = matched(named, outside, ["group", "tile"])  # by tile, so that no task gets a whole large group
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.pmod(F.xxhash64(F.lit(1), "class"), F.col("parts")).cast("int")
    left_out = again.where("component != main").withColumn("part", part).withColumn("other", F.explode(every_tile))
    tiles = again.withColumn("part", F.explode(every_part)).withColumn("other", F.col("tile"))
    columns = ["group", "part", "other", "class"]
    more = compared(left_out.select(columns).union(tiles.select(columns)), payload, compare)
    return components(links.union(stored(more, "more-links")))


def components(links: DataFrame) -> DataFrame:
    """The smallest class reachable over links, for every class that has a link.

    Every round hangs a class's neighbours on its smallest neighbour, once for
    the larger and once for the smaller ones, until only stars are left.
    """
    edges, before = stored(links.where("a != b").distinct(), "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = matched(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        lower = matched(hung, least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(lower.union(least).distinct(), "edges")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            return edges.select(F.col("a").alias("class"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now


def group_duplicates(
    docs: DataFrame, words_each: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if 100 times the size of their shingle sets'
    intersection is at least ``percent`` times that of the union.  A group is
    what links connect.  Documents with equal sets are always in one group; a
    document without words (null or empty text) is in none.  Rows with equal keys
    are rows of their own.  An empty input gives an empty result.

    Columns: key, n_shingles, component (the smallest key of the group), kept
    (the key is the component: one document of each group if keys are unique).
    """
    rows = stored(sketch(docs, words_each, key, text), "sketches")
    classes = rows.where(F.col("class").isNotNull())

    @F.pandas_udf("array<long>")
    def keys_of(signs: pd.Series) -> pd.Series:
        return pd.Series(list(index_keys(np.frombuffer(b"".join(signs), np.uint16).reshape(-1, VALUES))))

    signs = stored(classes.groupBy("class").agg(F.first("sign").alias("sign"), F.first("n_shingles").alias("n_shingles")), "signatures")
    buckets = signs.select("class", F.explode(keys_of("sign")).alias("group"))
    clusters = connect(buckets, signs, lambda g: close_signatures(g, percent / 100), tile=32 * TILE)
    sets = matched(classes, clusters.select("class"), "class", "left_semi").groupBy("class").agg(F.first("shingles").alias("shingles"))
    members = clusters.select(F.col("component").alias("group"), "class")
    linked = connect(members, stored(sets, "shingle-sets"), lambda g: similar_sets(g, percent), tile=TILE)

    first = matched(classes.groupBy("class").agg(F.min("key").alias("first")), linked, "class", "left")
    first = stored(first.withColumn("component", F.coalesce("component", "class")), "classes")
    smallest = first.groupBy("component").agg(F.min("first").alias("smallest"))
    named = matched(first, smallest, "component").select("class", "smallest")
    found = matched(rows.select("key", "n_shingles", "class"), named, "class", "left")
    component = F.coalesce("smallest", "key")
    return found.select(
        F.col("key").alias(key), "n_shingles", component.alias("component"), F.col("key").eqNullSafe(component).alias("kept")
    )
