"""WARC archives: write one record per page, read them back by byte ranges."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.common import stored
from laurel.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20
MOST_TASKS = 100_000  # beyond that, a task reads several ranges
RECORD = (
    "path string, offset long, record_id string, record_type string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)
ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """One gzip member holding a response, or a revisit that names the record with its payload."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",  # the pages carry no date of their own
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{ID}{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head.append(f"Content-Length: {len(block)}")
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def write_archives(
    pages: DataFrame, least_bytes: int = 1000, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Write every page to gzipped WARC files in the shared folder.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest key is written in full and the others as revisits of it.  A null
    html is an empty payload; repeated rows are each written; a page without a
    key is always written in full.  Each task writes a file of its own name, and
    only the files of tasks that succeeded are in the result, so a repeated task
    leaves no double records.  Columns: path, bytes, records.
    """
    folder = new_run_dir(pages.sparkSession, "warc")
    content = F.coalesce(F.col(html), F.lit(""))
    long_enough = (F.octet_length(content) >= least_bytes) & F.col(key).isNotNull()
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), F.when(long_enough, F.sha1(content.cast("binary"))).alias("digest"))
    shared = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("of"), "first")
    marked = rows.join(shared, F.col("digest") == F.col("of"), "left").select("key", "url", "html", F.when(F.col("first") != F.col("key"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(path, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        size = records = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                    ids = [None if x is None else int(x) for x in (row.key, row.refers_to)]
                    data = record_bytes(ids[0], row.url, row.html, ids[1])
                    out.write(data)
                    size, records = size + len(data), records + 1
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

    return stored(marked.mapInPandas(write, "path string, bytes long, records long"), "warc-files")


def parse_headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def read_range(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """The records whose gzip member starts in [start, end), with their offsets.

    Any gzip magic may be chance bytes within a member, so a candidate counts
    only if it decompresses to a WARC version line.  After a record, the next
    one is looked for where its member ended.
    """
    at, window, base = start, b"", start
    while at < end:
        found = window.find(MAGIC, at - base)
        if found < 0:
            base, window = max(at, base + len(window) - len(MAGIC) + 1), b""
            at = base
            if base < end:
                source.seek(base)
                window = source.read(READ)
            if len(window) < len(MAGIC):
                return
            continue
        at = base + found
        if at >= end:
            return
        member, parts, data, more = zlib.decompressobj(31), [], window[found:], base + len(window)
        try:
            while data and not member.eof:
                parts.append(member.decompress(data))
                if len(parts[0]) >= 5 and not parts[0].startswith(b"WARC/"):
                    break
                if not member.eof:
                    source.seek(more)
                    data = source.read(READ)
                    more += len(data)
        except zlib.error:
            member = None
        record = b"".join(parts)
        if member is None or not member.eof or not record.startswith(b"WARC/"):
            at += 1
            continue
        yield at, record
        at = more - len(member.unused_data)
        window, base = member.unused_data, at


def read_archives(files: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """All records of WARC files (columns path, bytes), read in parallel within files.

    Each task scans one range of ``split_bytes`` and owns the records that start
    in it, wherever they end.  Damaged bytes are skipped up to the next record.
    Columns: path, offset, record_id, record_type, refers_to, target_uri,
    payload_digest (lower-case hex SHA-1, as recorded), payload_bytes (of the
    full payload), payload (null for a revisit).
    """
    starts = F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes))
    # Range rows are tiny: without a number of their own, partitions would be merged into one.
    wanted = files.agg(F.sum(F.ceil(F.col("bytes") / split_bytes))).first()[0] or 1
    ranges = files.where("bytes > 0").select("path", F.explode(starts).alias("start")).repartition(min(int(wanted), MOST_TASKS), "path", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
                rows, held = [], 0
                with store.open_input_file(name) as source:
                    for offset, record in read_range(source, start, start + split_bytes):
                        head, block = parse_headers(record)
                        http, payload = parse_headers(block[: int(head.get("content-length", 0))])
                        digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
                        full = head.get("warc-type") != "revisit"
                        rows.append((
                            path, offset, head.get("warc-record-id"), head.get("warc-type"), head.get("warc-refers-to"),
                            head.get("warc-target-uri"), base64.b32decode(digest).hex() if digest else None,
                            len(payload) if full else int(http.get("content-length", 0)), payload if full else None,
                        ))
                        held += len(record)
                        if held > 16 * READ:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in RECORD.split(", ")]
    return ranges.mapInPandas(read, RECORD)


def page_number(record_id: str):
    """The page key in a record id written by write_archives, or null."""
    return F.regexp_extract(record_id, f"^<{ID}(-?[0-9]+)>$", 1).try_cast("long")
