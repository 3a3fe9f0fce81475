"""Fill-in-the-middle training texts: move the middle of a document behind its end, in bounded pieces."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_CHARS = 1 << 16
BATCH_CHARS = 1 << 22
FORM = "n long, form string, prefix_chars long, middle_chars long"


def line_end(text: str, count: int) -> int:
    """Where the first ``count`` lines of a text end; a line keeps its line feed."""
    parts = text.split("\n", count)
    return len(text) - len(parts[-1]) if len(parts) > count else len(text)


def chunks(text: str, size: int) -> Iterator[str]:
    """A text in pieces of whole lines, at most ``size`` characters each; only longer lines are cut."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            end = text.rfind("\n", start, end) + 1 or end
        yield text[start:end]
        start = end


def arrange(text: str, key: object, seed: int, percent: int, suffix_first: int) -> tuple[dict, list[str]]:
    """The form drawn for a document, and its parts in output order."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, share, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = text.count("\n") + (not text.endswith("\n") and text != "")
    form = {"n": n, "form": "plain", "prefix_chars": None, "middle_chars": None}
    if not text or any(mark in text for mark in ORIGINAL_ORDER) or share % 100 >= percent:
        return form, [text]
    start, end = (line_end(text, count) for count in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:end], SUFFIX + text[end:]
    spm = order % 100 < suffix_first
    form |= {"form": "spm" if spm else "psm", "prefix_chars": start, "middle_chars": end - start}
    return form, [suffix, prefix, middle] if spm else [prefix, suffix, middle]


def batched(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, each with its size, as record batches of bounded size."""
    held, size = [], 0
    for chars, row in rows:
        held.append(row)
        size += chars + 100
        if size >= BATCH_CHARS:
            yield pa.record_batch(list(zip(*held)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema=schema)


def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents' training texts, as pieces sorted by document and position within each task.

    Two cuts between lines, drawn from a hash of the seed and the key, part a
    text into prefix, middle and suffix.  ``percent`` of the documents are
    rearranged, ``suffix_first`` percent of these with the suffix in front
    (form ``spm``, else ``psm``).  A null text counts as empty; an empty text
    and one that holds a mark itself stay ``plain``.  Repeated rows are texts of
    their own and get the same form; a null key draws as an empty one; an empty
    table has no pieces.

    Columns: row (number of the input row), key, position, content, and at
    position 0 the form with n (lines), prefix_chars and middle_chars.  Written
    in this order, the contents of a row are its training text.  Row numbers
    follow the order of the input's files, so ``docs`` should be a stored table.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    item = pa.int64() if dict(source.dtypes)["key"] == "bigint" else pa.string()
    if item == pa.string():
        source = source.withColumn("key", F.col("key").cast("string"))
    schema = pa.schema([("row", pa.int64()), ("key", item), ("position", pa.int32()), ("content", pa.string()),
                        ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for row, ident, content in rows_in(batches):
            form, parts = arrange(content or "", ident, seed, percent, suffix_first)
            about = tuple(form.values())
            position = 0
            for piece in (piece for part in parts for piece in (chunks(part, PIECE_CHARS) if part else [""])):
                yield len(piece), (row, ident, position, piece, *about)
                position, about = position + 1, (None,) * 4

    kind = "long" if item == pa.int64() else "string"
    cut = source.mapInArrow(lambda batches: batched(pieces(batches), schema), f"row long, key {kind}, position int, content string, {FORM}")
    return cut.repartition("row").sortWithinPartitions("row", "position")


def texts_of(pieces: DataFrame) -> DataFrame:
    """Whole training texts from the sorted pieces of fill_in_middle.  Columns: key, text, form."""
    schema = pa.schema([("key", pa.int64() if dict(pieces.dtypes)["key"] == "bigint" else pa.string()), ("text", pa.string()), ("form", pa.string())])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        key = form = None
        parts: list[str] = []
        for position, ident, content, drawn in rows_in(batches):
            if position == 0:
                if parts:
                    yield sum(map(len, parts)), (key, "".join(parts), form)
                key, form, parts = ident, drawn, []
            parts.append(content)
        if parts:
            yield sum(map(len, parts)), (key, "".join(parts), form)

    return pieces.select("position", "key", "content", "form").mapInArrow(
        lambda batches: batched(join(batches), schema), f"key {dict(pieces.dtypes)['key']}, text string, form string"
    )


def check_restoration(pieces: DataFrame) -> DataFrame:
    """Digests of every training text and of the original text restored from it.

    The sorted pieces stream through a digest per document.  The marks in them
    tell which part of the document each piece belongs to; sorted by that, within
    the same tasks, the pieces stream through a second digest.  No task ever
    holds a whole text.  Columns: key, n, form, prefix_chars, middle_chars,
    output_sha256, restored_sha256.
    """
    kind = dict(pieces.dtypes)["key"]
    item = pa.int64() if kind == "bigint" else pa.string()
    about = [("key", item), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output_sha256", pa.string())]
    about_sql = f"key {kind}, {FORM}, output_sha256 string"
    placed = pa.schema([("row", pa.int64()), ("part", pa.int32()), ("position", pa.int32()), ("content", pa.string()), *about])
    result = pa.schema([*about, ("restored_sha256", pa.string())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        """Give each piece its original place; a row in front of them (part -1) carries the form and digest."""
        current, known, part, digest = None, (), 0, hashlib.sha256()
        for row, key, position, content, *form in rows_in(batches):
            if position == 0:
                if known:
                    yield 0, (current, -1, 0, None, *known, digest.hexdigest())
                current, known, part, digest = row, (key, *form), 0, hashlib.sha256()
            digest.update(content.encode())
            if known[2] != "plain" and content[:3] in ORIGINAL_ORDER:
                part, content = ORIGINAL_ORDER[content[:3]], content[3:]
            yield len(content), (row, part, position, content, *(None,) * 6)
        if known:
            yield 0, (current, -1, 0, None, *known, digest.hexdigest())

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        known, digest = (), hashlib.sha256()
        for part, content, *form in rows_in(batches):
            if part < 0:
                if known:
                    yield 0, (*known, digest.hexdigest())
                known, digest = form, hashlib.sha256()
            else:
                digest.update(content.encode())
        if known:
            yield 0, (*known, digest.hexdigest())

    ordered = pieces.select("row", "key", "position", "content", "n", "form", "prefix_chars", "middle_chars")
    original = ordered.mapInArrow(
        lambda batches: batched(place(batches), placed), f"row long, part int, position int, content string, {about_sql}"
    ).sortWithinPartitions("row", "part", "position")
    return original.drop("row", "position").mapInArrow(
        lambda batches: batched(restore(batches), result), f"{about_sql}, restored_sha256 string"
    )
