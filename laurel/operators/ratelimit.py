"""Replay of the anchored fixed-window rate limiter over a request log.

Rule, per key (client address; NULL is one key), requests in (ts, request_id)
order: a key's first request opens a window at its ts covering
[start, start + window]; the first request strictly after the end opens the
next window at its own ts.  ``position`` counts the key's requests in the
current window up to this one, rejected ones too; ``allowed`` is
position <= max.  Rejected requests neither extend nor reopen a window.

Neither tumbling nor session windows compute this, because each window start
depends on the previous one.  The replay is split in two:

1. Segments.  A request more than ``window`` after the key's previous request
   always opens a window, whatever came before.  Such "quiet-gap" requests cut
   a key's history into independent segments.  Previous-request times are
   found with windows partitioned by (key, day) plus a small per-(key, day)
   carry, so a busy key is spread over its days instead of one task.
2. Scan.  Rows are hash-partitioned by (key, segment), sorted, and each
   segment is replayed in order by a ``mapInPandas`` step that carries its
   state across Arrow batches.

A segment only grows while a key never pauses for a whole window, so work per
task is bounded by a key's longest burst, not by its total volume.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laurel.session import cut_lineage

API_WINDOW = _dt.timedelta(minutes=15)
API_MAX = 100
AUTH_WINDOW = _dt.timedelta(minutes=15)
AUTH_MAX = 20


def _window_seconds(window: _dt.timedelta) -> int:
    return int(window.total_seconds())


def quiet_gap_segments(df: DataFrame, key: str, window: _dt.timedelta) -> DataFrame:
    """Adds ``_seg`` / ``_seg_id`` (time and id of the row's quiet-gap segment start).

    Also adds the non-null key surrogates ``_key_null`` and ``_key_str``.
    Rows are bucketed by (key, UTC day).  A row's previous request matters
    only when it lies in the previous day (otherwise the gap exceeds the
    window), so each bucket receives one "halo" row carrying the previous
    day's last time, and a single window over (key, day) finds every
    quiet-gap start.  Rows before a bucket's first start continue a segment
    from an earlier day; that start is carried by a window over per-(key,
    day) summaries and joined back on the same partitioning.
    """
    if window > _dt.timedelta(days=1):
        raise ValueError("limiter windows longer than a day are not supported")
    span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(_window_seconds(window)))
    parts = ["_key_null", "_key_str", "_bucket"]
    rows = (
        df.withColumn("_key_null", F.col(key).isNull())
        .withColumn("_key_str", F.coalesce(F.col(key).cast("string"), F.lit("")))
        .withColumn("_bucket", F.to_date("ts"))
        .withColumn("_halo", F.lit(False))
    )
    halos = rows.groupBy(*parts).agg(F.max("ts").alias("ts")).select(
        "_key_null", "_key_str", F.date_add("_bucket", 1).alias("_bucket"), "ts",
        F.lit(-1).cast("bigint").alias("request_id"), F.lit(True).alias("_halo"),
    )
    in_bucket = Window.partitionBy(*parts).orderBy("ts", "request_id")
    both = rows.unionByName(halos, allowMissingColumns=True).withColumn("_prev_ts", F.lag("ts").over(in_bucket))
    is_start = F.col("_prev_ts").isNull() | (F.col("ts") > F.col("_prev_ts") + span)
    start_struct = F.when(is_start, F.struct(F.col("ts").alias("t"), F.col("request_id").alias("r")))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (
        both.where(~F.col("_halo"))
        .withColumn("_start", start_struct)
        .withColumn("_seg_in", F.last("_start", ignorenulls=True).over(running))
    )
    starts = marked.groupBy(*parts).agg(F.max("_start").alias("_bstart"))
    earlier_days = Window.partitionBy("_key_null", "_key_str").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = starts.withColumn("_carried", F.last("_bstart", ignorenulls=True).over(earlier_days)).select(
        *parts, "_carried"
    )
    joined = marked.join(carried, parts, "inner")
    seg = F.coalesce(F.col("_seg_in"), F.col("_carried"))
    return joined.withColumn("_seg", seg["t"]).withColumn("_seg_id", seg["r"]).drop(
        "_bucket", "_halo", "_prev_ts", "_start", "_seg_in", "_carried"
    )


def to_epoch_us(series: pd.Series) -> np.ndarray:
    """Microseconds since the epoch of a pandas timestamp column (naive = UTC)."""
    ts = pd.to_datetime(series)
    if getattr(ts.dt, "tz", None) is not None:
        ts = ts.dt.tz_convert("UTC").dt.tz_localize(None)
    return ts.to_numpy(dtype="datetime64[us]").astype("int64")


def from_epoch_us(values: np.ndarray) -> pd.Series:
    """A naive UTC pandas timestamp column from epoch microseconds."""
    return pd.Series(np.asarray(values, dtype="int64").astype("datetime64[us]"))


def replay_windows(ts: np.ndarray, window_us: int, start: int | None, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Window start and position of each request of one key, given in order.

    ``start`` and ``count`` are the window open before the first request (None
    if there is none).  The replay jumps from window to window.
    """
    starts, positions = np.empty(len(ts), "i8"), np.empty(len(ts), "i4")
    at = 0
    while at < len(ts):
        if start is None or ts[at] > start + window_us:
            start, count = int(ts[at]), 0
        end = max(at + 1, int(np.searchsorted(ts, start + window_us, "right")))
        starts[at:end] = start
        positions[at:end] = np.arange(count + 1, count + 1 + end - at)
        count += end - at
        at = end
    return starts, positions


# Chunks cut long segments so that no task replays more than this much time of
# one address; a chunk's effect on the next is summarised and folded first.
CHUNK = _dt.timedelta(hours=1)


def _complete_groups(batches, cols):
    """Arrow batches regrouped so that no group of equal ``cols`` spans two of them.

    Yields (frame, starts): ``starts`` are the first row of each group plus
    the frame length.  The last, possibly unfinished group of a batch is
    carried into the next one.
    """
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        else:
            pdf = pdf.reset_index(drop=True)
        change = np.zeros(len(pdf), dtype=bool)
        change[0] = True
        for c in cols:
            v = pdf[c].to_numpy()
            change[1:] |= v[1:] != v[:-1]
        starts = np.flatnonzero(change)
        last = int(starts[-1])
        carry = pdf.iloc[last:]
        if last > 0:
            yield pdf.iloc[:last], np.append(starts[starts < last], last)
    if carry is not None and len(carry):
        carry = carry.reset_index(drop=True)
        yield carry, np.array([0, len(carry)])


CHUNK_COLS = ["_key_null", "_key_str", "_seg_id", "_chunk"]
SEGMENT_COLS = ["_key_null", "_key_str", "_seg_id"]


def _chunk_summaries(window_us: int):
    """mapInPandas: per chunk, the window its last request falls in, by incoming window end.

    The incoming window (from earlier chunks of the segment) covers the
    chunk's first j requests, where j depends only on the incoming end e.
    For every possible j the chain of window starts from request j is
    followed to the chunk's end; chains from neighbouring j merge quickly, so
    the map e -> (last window start, requests in it) is stored as runs:
    the first run with e < e_hi applies; past all runs the incoming window
    simply absorbs the whole chunk.
    """

    def run(batches):
        for pdf, bounds in _complete_groups(batches, CHUNK_COLS):
            ts_all = to_epoch_us(pdf["ts"])
            seed_all = pdf["_seed"].fillna(False).to_numpy(dtype=bool)
            seed_ws_all = pdf["_seed_ws"]
            seed_pos_all = pdf["_seed_pos"].to_numpy()
            chunk_start_all = pdf["_chunk_start"].to_numpy()
            out = {c: [] for c in ("_key_null", "_key_str", "_seg_id", "_chunk", "_m", "_e_hi", "_ws", "_cnt",
                                   "_seed_ws", "_seed_pos")}
            key_cols = [pdf[c].to_numpy() for c in CHUNK_COLS]
            for a, b in zip(bounds[:-1], bounds[1:]):
                is_seed = seed_all[a:b]
                ts = ts_all[a:b][~is_seed]
                m = len(ts)
                s_ws = s_pos = None
                if is_seed.any():
                    k = a + int(np.argmax(is_seed))
                    s_ws = int(to_epoch_us(seed_ws_all.iloc[k:k + 1])[0])
                    s_pos = int(seed_pos_all[k])
                e_hi, ws, cnt = [], [], []
                if m:
                    nxt = np.searchsorted(ts, ts + window_us, side="right")
                    last = np.empty(m, dtype=np.int64)
                    for i in range(m - 1, -1, -1):
                        last[i] = i if nxt[i] >= m else last[nxt[i]]
                    h = min(int(np.searchsorted(ts, int(chunk_start_all[a]) + window_us, side="right")), m)
                    j = 0
                    while j <= h and j < m:
                        jb = j
                        while jb + 1 <= h and jb + 1 < m and last[jb + 1] == last[j]:
                            jb += 1
                        e_hi.append(int(ts[jb]))
                        ws.append(int(ts[last[j]]))
                        cnt.append(int(m - last[j]))
                        j = jb + 1
                for c, col in zip(CHUNK_COLS, key_cols):
                    out[c].append(col[a])
                out["_m"].append(m)
                out["_e_hi"].append(e_hi)
                out["_ws"].append(ws)
                out["_cnt"].append(cnt)
                out["_seed_ws"].append(s_ws)
                out["_seed_pos"].append(s_pos)
            yield pd.DataFrame(out)

    return run


def _fold_chunks(window_us: int):
    """mapInPandas: the window each chunk inherits, folding chunk summaries in order."""

    def run(batches):
        for pdf, bounds in _complete_groups(batches, SEGMENT_COLS):
            cols = [pdf[c].tolist() for c in ("_chunk", "_m", "_e_hi", "_ws", "_cnt", "_seed_ws", "_seed_pos")]
            in_ws, in_cnt = [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                state = None
                for chunk_no, m, e_his, w_starts, counts, s_ws, s_pos in zip(*[c[a:b] for c in cols]):
                    incoming = state
                    if state is None and s_ws is not None and not pd.isna(s_ws):
                        state = (int(s_ws), int(s_pos))
                        incoming = None
                    in_ws.append(None if incoming is None else incoming[0])
                    in_cnt.append(None if incoming is None else incoming[1])
                    e = -(1 << 62) if state is None else state[0] + window_us
                    nxt = None
                    for hi, w_start, c in zip(e_his, w_starts, counts):
                        if e < hi:
                            nxt = (int(w_start), int(c))
                            break
                    if nxt is None and state is not None:
                        nxt = (state[0], state[1] + int(m))
                    state = nxt
            out = pdf[CHUNK_COLS].copy()
            out["_in_ws"] = pd.array(in_ws, dtype="Int64")
            out["_in_cnt"] = pd.array(in_cnt, dtype="Int64")
            yield out

    return run


def _scan_chunks(window_us: int, max_requests: int, chunk_us: int):
    """mapInPandas: replay each chunk in order from the window it inherits.

    A chunk starts from its inherited window (start, count) when it has one,
    from a seed row's saved window when the chunk begins with one, and with a
    fresh window otherwise.
    """

    def run(batches):
        for pdf, bounds in _complete_groups(batches, CHUNK_COLS):
            ts = to_epoch_us(pdf["ts"])
            seed = pdf["_seed"].fillna(False).to_numpy(dtype=bool)
            has_seed = seed.any()
            seed_ws = to_epoch_us(pdf["_seed_ws"].fillna(pd.Timestamp(0))) if has_seed else None
            seed_pos = pdf["_seed_pos"].fillna(0).to_numpy(dtype="int64") if has_seed else None
            inherits = pdf["_in_ws"].notna().to_numpy()
            in_ws = pdf["_in_ws"].fillna(0).to_numpy(dtype="int64")
            in_cnt = pdf["_in_cnt"].fillna(0).to_numpy(dtype="int64")
            starts = np.empty(len(pdf), dtype="int64")
            pos = np.empty(len(pdf), dtype="int32")
            for first, end in zip(bounds[:-1], bounds[1:]):
                if inherits[first]:
                    opened = int(in_ws[first]), int(in_cnt[first])
                elif seed[first]:
                    opened = int(seed_ws[first]), int(seed_pos[first]) - 1
                else:
                    opened = None, 0
                starts[first:end], pos[first:end] = replay_windows(ts[first:end], window_us, *opened)
            out = pdf[["_key_value", "ts", "request_id", "_seed"]].copy()
            out["window_start"] = from_epoch_us(starts).to_numpy()
            out["position"] = pos
            out["allowed"] = pos <= max_requests
            out["burst_start"] = from_epoch_us(pdf["_chunk_start"] - pdf["_chunk"] * chunk_us).to_numpy()
            yield out

    return run


def rate_limit(
    requests: DataFrame,
    key: str,
    window: _dt.timedelta,
    max_requests: int,
    seeds: DataFrame | None = None,
    chunk: _dt.timedelta = CHUNK,
) -> DataFrame:
    """Limiter decisions: key, ts, request_id, window_start, position, allowed, burst_start.

    A burst is a run of a key's requests that follow each other within a window.

    ``requests`` must carry ``ts`` and ``request_id``; ``key`` names the
    limiter key column (NULL is its own key).  Only those three columns enter
    the replay, so wide request rows never pass through Python; join the
    decisions back with :func:`with_decisions`.  ``seeds`` (key, last_ts,
    window_start, position) continues each key from an earlier run whose
    requests all came before these; seed rows come back with ``_seed`` true
    so that :func:`limiter_state` can carry idle keys forward.

    Work is split three ways: quiet-gap segments (independent), hourly chunks
    within a segment (each summarised by one small row), and a fold of those
    summaries per segment; every request is then replayed by the task of its
    chunk only.
    """
    if chunk < window:
        raise ValueError("chunks must be at least one window long")
    rows = requests.select(F.col(key).alias("_key_value"), "ts", "request_id").distinct().withColumn(
        "_seed", F.lit(False)
    ).withColumn("_seed_ws", F.lit(None).cast("timestamp")).withColumn("_seed_pos", F.lit(None).cast("int"))
    if seeds is not None:
        seed_rows = seeds.select(
            F.col(key).alias("_key_value"),
            F.col("last_ts").alias("ts"),
            F.lit(-1).cast("bigint").alias("request_id"),
            F.lit(True).alias("_seed"),
            F.col("window_start").alias("_seed_ws"),
            F.col("position").cast("int").alias("_seed_pos"),
        )
        rows = rows.unionByName(seed_rows)
    # The narrow rows feed three branches of the segmentation; read them once.
    rows = cut_lineage(rows)
    keyed = quiet_gap_segments(rows, "_key_value", window)
    chunk_us = int(chunk.total_seconds() * 1_000_000)
    window_us = int(window.total_seconds() * 1_000_000)
    offset = F.unix_micros("ts") - F.unix_micros("_seg")
    keyed = keyed.withColumn("_chunk", F.floor(offset / F.lit(chunk_us)).cast("long")).withColumn(
        "_chunk_start", F.unix_micros("_seg") + F.col("_chunk") * F.lit(chunk_us)
    ).drop("_seg")
    ordered = cut_lineage(
        keyed.repartition(*CHUNK_COLS).sortWithinPartitions(*CHUNK_COLS, "ts", "request_id")
    )

    summary_schema = T.StructType([
        T.StructField("_key_null", T.BooleanType()), T.StructField("_key_str", T.StringType()),
        T.StructField("_seg_id", T.LongType()), T.StructField("_chunk", T.LongType()),
        T.StructField("_m", T.LongType()), T.StructField("_e_hi", T.ArrayType(T.LongType())),
        T.StructField("_ws", T.ArrayType(T.LongType())), T.StructField("_cnt", T.ArrayType(T.LongType())),
        T.StructField("_seed_ws", T.LongType()), T.StructField("_seed_pos", T.LongType()),
    ])
    state_schema = T.StructType([
        T.StructField("_key_null", T.BooleanType()), T.StructField("_key_str", T.StringType()),
        T.StructField("_seg_id", T.LongType()), T.StructField("_chunk", T.LongType()),
        T.StructField("_in_ws", T.LongType()), T.StructField("_in_cnt", T.LongType()),
    ])
    # Only segments longer than one chunk need summaries and a fold; the
    # first chunk of every segment starts fresh (or from its seed row).
    long_segments = ordered.where(F.col("_chunk") >= 1).select(*SEGMENT_COLS).distinct()
    involved = ordered.join(long_segments, SEGMENT_COLS, "left_semi").sortWithinPartitions(
        *CHUNK_COLS, "ts", "request_id"
    )
    summaries = involved.mapInPandas(_chunk_summaries(window_us), summary_schema)
    inherited = (
        summaries.repartition(*SEGMENT_COLS)
        .sortWithinPartitions(*SEGMENT_COLS, "_chunk")
        .mapInPandas(_fold_chunks(window_us), state_schema)
        .where(F.col("_chunk") >= 1)
    )
    first_chunks = ordered.where(F.col("_chunk") == 0).withColumn(
        "_in_ws", F.lit(None).cast("long")
    ).withColumn("_in_cnt", F.lit(None).cast("long"))
    later_chunks = ordered.where(F.col("_chunk") >= 1).join(inherited, CHUNK_COLS, "left").sortWithinPartitions(
        *CHUNK_COLS, "ts", "request_id"
    )
    out_schema = T.StructType([
        T.StructField("_key_value", requests.schema[key].dataType), T.StructField("ts", T.TimestampType()),
        T.StructField("request_id", T.LongType()), T.StructField("_seed", T.BooleanType()),
        T.StructField("window_start", T.TimestampType()), T.StructField("position", T.IntegerType()),
        T.StructField("allowed", T.BooleanType()), T.StructField("burst_start", T.TimestampType()),
    ])
    scan = _scan_chunks(window_us, max_requests, chunk_us)
    limited = (
        first_chunks.mapInPandas(scan, out_schema)
        .unionByName(later_chunks.select(*first_chunks.columns).mapInPandas(scan, out_schema))
        .withColumnRenamed("_key_value", key)
    )
    if seeds is None:
        return limited.drop("_seed")
    return limited


def with_decisions(requests: DataFrame, limited: DataFrame, key: str) -> DataFrame:
    """Request rows with their limiter columns (window_start, position, allowed)."""
    decided = limited.where(~F.col("_seed")) if "_seed" in limited.columns else limited
    return requests.join(
        decided.select("request_id", "window_start", "position", "allowed"), "request_id", "inner"
    )


def limiter_state(limited: DataFrame, key: str, idle_before=None, window: _dt.timedelta | None = None) -> DataFrame:
    """Each key's window after its latest request: (key, last_ts, window_start, position, burst_start).

    Keys whose last request is more than a window before ``idle_before`` are
    dropped: any later request opens a fresh window anyway.
    """
    latest = limited.groupBy(key).agg(
        F.max_by(F.struct("ts", "window_start", "position", "burst_start"), F.struct("ts", "request_id")).alias("_s")
    ).select(
        key,
        F.col("_s.ts").alias("last_ts"),
        F.col("_s.window_start").alias("window_start"),
        F.col("_s.position").alias("position"),
        F.col("_s.burst_start").alias("burst_start"),
    )
    if idle_before is not None and window is not None:
        horizon = F.lit(idle_before).cast("timestamp") - F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0), F.lit(_window_seconds(window))
        )
        latest = latest.where(F.col("last_ts") >= horizon)
    return latest


def decisions(limited: DataFrame, key: str) -> DataFrame:
    """The limiter's output columns."""
    return limited.select("request_id", F.col(key).alias("ip_address"), "window_start", "position", "allowed")
