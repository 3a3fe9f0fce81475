"""Byte-pair encoding and decoding of whole texts, with a compiled lexicon of frequent words."""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import stored
from laurel.session import new_run_dir

# How a byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"""
LATIN = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028))]  # Latin letters, their signs, dashes and quotes
LEXICON_WORDS = 1 << 16
LEXICON_CHARS = 40  # longer words are rare; they are merged like unseen ones
HELD_WORDS = 1 << 16
HEAD = 4  # bytes of a word whose way through the lexicon is remembered
ID_SPACE = 1 << 24  # a merge is one number: its place in the merge list times this, plus the new id
SHORT = 200  # bytes of a word that the library merges; longer ones are merged with a heap
SINGLE = [bytes([b]) for b in range(256)]


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def splitter() -> Callable[[str], list[str]]:
    """The function that splits a text into words.

    Python's own patterns are faster but know no Unicode properties, so texts of
    LATIN characters only are split by a pattern that lists these by property.
    """
    import regex

    pattern = SPLIT
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(kind, "".join(map(re.escape, filter(regex.compile(kind).match, LATIN))))
    latin, any_text = re.compile(pattern).findall, regex.compile(SPLIT).findall
    other = re.compile(f"[^{''.join(map(re.escape, LATIN))}]").search
    return lambda text: any_text(text) if other(text) else latin(text)


def shared_start(a: tuple | bytes, b: tuple | bytes) -> int:
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


class State:
    """A state under construction: arcs of [label, target, ids], and the ids given if a word ends here."""

    def __init__(self) -> None:
        self.arcs: list[list] = []
        self.final: tuple[int, ...] | None = None

    def put_before(self, ids: tuple[int, ...]) -> None:
        for arc in self.arcs:
            arc[2] = ids + arc[2]
        if self.final is not None:
            self.final = ids + self.final


def compile_lexicon(words: Iterable[tuple[bytes, tuple[int, ...]]]) -> bytes:
    """A minimal acyclic transducer from words to their ids; ``words`` come sorted, each once.

    Ids are given out as early on a word's path as they are certain, so states
    with equal ways on are one state, whatever the words before them.  The
    result is a row of 32-bit arrays, then the arc labels, one byte each.
    """
    known: dict[tuple, int] = {}
    pools: dict[tuple[int, ...], int] = {(): 0}

    def settle(state: State) -> int:
        """The number of this state, or of one settled before with the same arcs."""
        end = -1 if state.final is None else pools.setdefault(state.final, len(pools))
        arcs = tuple((label, target, pools.setdefault(ids, len(pools))) for label, target, ids in state.arcs)
        return known.setdefault((end, arcs), len(known))

    path, previous = [State()], b""
    for word, ids in words:
        shared = shared_start(previous, word)
        while len(path) > shared + 1:
            last = path.pop()
            path[-1].arcs[-1][1] = settle(last)
        for state, after in zip(path, path[1:]):
            arc = state.arcs[-1]
            same = shared_start(arc[2], ids)
            if same < len(arc[2]):
                after.put_before(arc[2][same:])
                arc[2] = arc[2][:same]
            ids = ids[same:]
        for label in word[shared:]:
            path[-1].arcs.append([label, -1, ids])
            path.append(State())
            ids = ()
        path[-1].final = ids
        previous = word
    while len(path) > 1:
        last = path.pop()
        path[-1].arcs[-1][1] = settle(last)
    start = settle(path[0])

    arcs = [arc for _, row in known for arc in row]
    firsts, offsets = [0], [0]
    for _, row in known:
        firsts.append(firsts[-1] + len(row))
    for ids in pools:
        offsets.append(offsets[-1] + len(ids))
    parts = [[end for end, _ in known], firsts, [a[1] for a in arcs], [a[2] for a in arcs], offsets, [i for ids in pools for i in ids]]
    head = array("i", [start, *map(len, parts)])
    return b"".join([head.tobytes(), *(array("i", part).tobytes() for part in parts), bytes(a[0] for a in arcs)])


class Lexicon:
    """A compiled lexicon read in place, from a memory-mapped file or from bytes."""

    def __init__(self, data: mmap.mmap | bytes) -> None:
        self.data, numbers = data, memoryview(data)
        whole = lambda at, count: numbers[at : at + 4 * count].cast("i")
        self.start, *sizes = whole(0, 7)
        at, parts = 28, []
        for size in sizes:
            parts.append(whole(at, size))
            at += 4 * size
        self.ends, self.firsts, self.targets, self.given, self.offsets, self.ids = parts
        self.labels = at
        self.heads: dict[bytes, tuple[int, tuple[int, ...]]] = {}

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def walk(self, state: int, word: bytes) -> tuple[int, tuple[int, ...]]:
        """The state after these bytes, -1 if no way leads on, and the arcs passed."""
        search, firsts, targets, labels = self.data.find, self.firsts, self.targets, self.labels
        passed = []
        for byte in word:
            arc = search(SINGLE[byte], labels + firsts[state], labels + firsts[state + 1]) - labels
            if arc < 0:
                return -1, ()
            passed.append(arc)
            state = targets[arc]
        return state, tuple(passed)

    def find(self, word: bytes) -> list[int] | None:
        """The ids of a word, or None if it is not in the lexicon."""
        head = word[:HEAD]
        if head not in self.heads:
            if len(self.heads) >= HELD_WORDS // 4:
                self.heads.clear()
            self.heads[head] = self.walk(self.start, head)
        state, passed = self.heads[head]
        if state >= 0 and len(word) > HEAD:
            state, rest = self.walk(state, word[HEAD:])
            passed += rest
        if state < 0 or self.ends[state] < 0:
            return None
        given = [*(self.given[arc] for arc in passed), self.ends[state]]
        return [i for number in given if number for i in self.pool(number)]

    def pool(self, number: int) -> list[int]:
        return self.ids[self.offsets[number] : self.offsets[number + 1]].tolist()


def read_tokens(path: str) -> tuple[dict[int, bytes], dict[str, int]]:
    """The bytes of every id of a byte-level BPE tokenizer file (``.json``), and the ids of its special tokens."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    letters, special = byte_letters(), {t["content"]: t["id"] for t in told["added_tokens"]}
    return {i: bytes(letters[c] for c in token) for token, i in told["model"]["vocab"].items() if token not in special}, special


def bytes_by_id(path: str) -> dict[int, bytes]:
    tokens, special = read_tokens(path)
    return tokens | {i: content.encode() for content, i in special.items()}


class Vocabulary:
    """The ids, merges and special tokens of a byte-level BPE tokenizer file (``.json``)."""

    def __init__(self, path: str) -> None:
        import regex
        import tiktoken

        tokens, self.special = read_tokens(path)
        self.path, self.words = path, splitter()
        # Ids follow the merge list, so they serve as ranks; the pattern takes a word as it is.
        ranks = {data: i for i, data in tokens.items()}
        self.of_byte = [ranks[b] for b in SINGLE]
        self.merge_short = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split if self.special else lambda text: [text]

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """Pairs of ids that merge; only long words need them, so they are read when the first one comes."""
        with open(self.path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids, pairs = model["vocab"], (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        return {(ids[a], ids[b]): rank * ID_SPACE + ids[a + b] for rank, (a, b) in enumerate(pairs)}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: its bytes, merged pair by pair in the order of the merge list."""
        if len(word) <= SHORT:
            return self.merge_short(word.decode())
        ids, end = [self.of_byte[b] for b in word], len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(self.merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            merge, i = heapq.heappop(waiting)
            other = after[i]
            if ids[i] < 0 or other == end or self.merges.get((ids[i], ids[other])) != merge:
                continue  # one of the two has been merged since
            ids[i], ids[other], after[i] = merge % ID_SPACE, -1, after[other]
            if after[i] < end:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end and (ids[left], ids[right]) in self.merges:
                    heapq.heappush(waiting, (self.merges[ids[left], ids[right]], left))
        return [i for i in ids if i >= 0]


class NewLetters(Exception):
    """A word holds characters that Python's Unicode tables do not know."""


def packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class Encoder(dict):
    """Texts to ids, packed as 32-bit numbers.  As a dict, it holds the ids of the words met lately; ``older`` those met before them."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.older: dict[str, bytes] = {}
        self.assigned: set[str] = set()  # characters met so far that Python's Unicode tables know

    def look_up(self, word: str) -> bytes:
        data = word.encode()
        found = self.lexicon.find(data) if self.lexicon else None
        return packed(self.vocabulary.merge(data) if found is None else found)

    def check_letters(self, word: str) -> None:
        if not word.isascii() and not self.assigned.issuperset(word):
            if any(unicodedata.category(c) == "Cn" for c in word):
                raise NewLetters
            self.assigned.update(word)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            self.check_letters(word)
            ids = self.look_up(word)
        if len(word) <= LEXICON_CHARS:
            if len(self) >= HELD_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; special tokens are found wherever the text holds them."""
        special = self.vocabulary.special
        if not any(map(text.__contains__, special)):
            return self.encode_part(text)
        return b"".join(packed([special[p]]) if p in special else self.encode_part(p) for p in self.vocabulary.parts(text))

    def encode_part(self, text: str) -> bytes:
        try:
            return b"".join(map(self.__getitem__, self.vocabulary.words(text)))
        except NewLetters:
            # Whether a newly assigned character is a letter depends on the Unicode
            # version of the library that splits; the tokenizer's own decides.
            from tokenizers import Tokenizer

            split = Tokenizer.from_file(self.vocabulary.path).pre_tokenizer.pre_tokenize_str(text)
            return b"".join(self.look_up(text[a:b]) for _, (a, b) in split)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word of at most LEXICON_CHARS characters occurs in all texts.  Columns: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = splitter(), Counter()
        rows = lambda: pa.record_batch({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
        for batch in batches:
            for content in batch.column(0).to_pylist():
                counts.update(words(content))
                if len(counts) > 4 * HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.where(F.col(text).isNotNull()).select(text).mapInArrow(count, "word string, n long")
    return found.where(F.length("word") <= LEXICON_CHARS).groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, tokenizer: str, words: int = LEXICON_WORDS, text: str = "text") -> str:
    """Compile the most frequent words of all texts (``words`` at most, each met twice or more) and hand the file to the executors.

    Returns the file's name among the application's files.  The lexicon makes
    encoding faster and never changes its result.
    """
    spark = docs.sparkSession
    counts = stored(count_words(docs, text).where("n > 1"), "words")
    grade = F.floor(F.log2("n") * 16)  # a few hundred grades at most, whatever the size of the corpus
    least, held = None, 0
    for row in counts.groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect():
        held += row["count"]
        if held > words:
            break
        least = row["grade"]
    frequent = counts.where(grade >= F.lit(least)).select("word").collect()  # at most ``words`` rows
    merge = Vocabulary(tokenizer).merge
    data = compile_lexicon((word, tuple(merge(word))) for word in sorted(r["word"].encode() for r in frequent))
    folder = new_run_dir(spark, "lexicon")
    name = f"{os.path.basename(folder)}.bin"
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def encode_texts(docs: DataFrame, tokenizer: str, lexicon: str | None = None, text: str = "text") -> DataFrame:
    """Every document (struct ``doc`` of all its columns) with its token ids.

    The ids equal those of the tokenizers library for the same file.  A null or
    empty text has none; repeated rows are encoded alike; an empty table gives an
    empty one.  ``tokenizer`` is a ``.json`` file that every Python process can
    open, ``lexicon`` a name from build_lexicon.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # One per task: an idle Python process would hold on to a shared one.
        encoder = Encoder(Vocabulary(tokenizer), Lexicon.open(SparkFiles.get(lexicon)) if lexicon else None)
        for texts in batches:
            ids, offsets = bytearray(), array("i", [0])
            for content in texts.to_pylist():
                ids += encoder.encode(content or "")
                offsets.append(len(ids) // 4)
            values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(ids)])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    return docs.select(F.struct("*").alias("doc")).withColumn("ids", encode(F.col(f"doc.`{text}`")))


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add the text of a column of token ids, special tokens included, as ``decoded``."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_of = bytes_by_id(tokenizer).__getitem__
        for rows in batches:
            flat = rows.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            texts = [b"".join(map(bytes_of, flat[a:b].tolist())).decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
            yield pa.array(texts, pa.string(), mask=rows.is_null().to_numpy(zero_copy_only=False))

    return encoded.withColumn("decoded", decode(F.col(ids)))
