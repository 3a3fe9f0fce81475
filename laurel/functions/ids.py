"""Deterministic ids for rows a job creates.

Tables that grow with the data get ids hashed from the row's natural key
(64-bit xxHash with the sign bit cleared), so reruns produce the same ids and
no global numbering pass is needed.  Tables with at most one row per day
(cycles, features) continue their largest id instead; see the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POSITIVE = 0x7FFFFFFFFFFFFFFF


def stable_id(namespace: str, *cols: Column | str) -> Column:
    """A non-negative 64-bit id for (namespace, cols...), equal on every rerun."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(namespace), *parts).bitwiseAND(F.lit(_POSITIVE))
