"""Writers: idempotent day-partitioned logs, published snapshot sets, JSON with NULLs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from laurel.sources.sinks import (
    append_by_day,
    export_json,
    latest_version,
    publish_snapshots,
    read_day_partitioned,
    read_snapshot,
    write_day_partitioned,
)


def test_rerun_rewrites_only_its_days(spark):
    root = tempfile.mkdtemp(prefix="sink-", dir="/tmp")
    path = os.path.join(root, "log")
    t = dt.datetime(2026, 1, 1, 12)
    first = spark.createDataFrame([(1, t), (2, t + dt.timedelta(days=1))], "id long, ts timestamp")
    write_day_partitioned(first, path, "ts")
    write_day_partitioned(first, path, "ts")
    assert read_day_partitioned(spark, path).count() == 2
    later = spark.createDataFrame([(3, t + dt.timedelta(days=2))], "id long, ts timestamp")
    write_day_partitioned(later, path, "ts")
    assert sorted(r["id"] for r in read_day_partitioned(spark, path).collect()) == [1, 2, 3]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() == "static"


def test_snapshots_publish_together(spark):
    root = tempfile.mkdtemp(prefix="snap-", dir="/tmp")
    a = spark.createDataFrame([(1,)], "x long")
    b = spark.createDataFrame([(2,), (3,)], "y long")
    v1 = publish_snapshots({"a": a, "b": b}, root, version="0001")
    v2 = publish_snapshots({"a": a.union(a), "b": b}, root, version="0002")
    assert (v1, v2, latest_version(spark, root)) == ("0001", "0002", "0002")
    assert read_snapshot(spark, root, "a").count() == 2
    assert read_snapshot(spark, root, "a", version="0001").count() == 1


def test_json_keeps_nulls(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="json-", dir="/tmp"), "docs")
    export_json(spark.createDataFrame([(1, None)], "id long, bio string"), out)
    line = spark.read.text(out).first()[0]
    assert json.loads(line) == {"id": 1, "bio": None}


def test_strict_load_rejects_wrong_schema(spark, small_dir):
    import pytest
    from pyspark.sql import functions as F

    from laurel.plans.maintenance import load_domain_tables
    from laurel.schemas import TABLE_NAMES
    from laurel.sources.tables import SchemaMismatch, read_table

    root = tempfile.mkdtemp(prefix="strict-", dir="/tmp")
    for name in TABLE_NAMES:
        df = read_table(spark, small_dir, name)
        if name == "bids":
            df = df.withColumn("current_bid_amount", F.col("current_bid_amount").cast("double"))
        if name == "featured":
            df = df.drop("winning_bid_amount")
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, root, "bids", strict=True)
    assert "current_bid_amount" in str(err.value)
    with pytest.raises(SchemaMismatch):
        read_table(spark, root, "featured", strict=True)
    out = tempfile.mkdtemp(prefix="strict-out-", dir="/tmp")
    with pytest.raises(SchemaMismatch):
        load_domain_tables(spark, root, output_dir=out)
    assert os.listdir(out) == []


def test_late_row_writes_only_itself(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-", dir="/tmp"), "log")
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    t = dt.datetime(2026, 1, 1, 12)
    rows = spark.createDataFrame([(0, t), (1, t), (5, t + dt.timedelta(days=1))], "id long, ts timestamp")
    late = spark.createDataFrame([(2, t), (1, t)], "id long, ts timestamp")
    append_by_day(rows, path, "ts", key="id")
    first = files()
    append_by_day(late, path, "ts", key="id")
    second = files()
    assert first < second and spark.read.parquet(*(second - first)).select("id").collect() == [(2,)]
    append_by_day(late, path, "ts", key="id")
    append_by_day(rows, path, "ts", key="id")
    assert files() == second
    assert sorted(r["id"] for r in read_day_partitioned(spark, path).collect()) == [0, 1, 2, 5]
