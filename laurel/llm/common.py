"""Helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it back.

    Later steps then read a table that outlives any executor, with only the
    columns they need.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table below a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once, however often use refers to it.

    Without this, an expression used within a lambda is computed again for
    each element.
    """
    return F.get(F.transform(F.array(value), use), 0)


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the parts' values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def shipped(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """Send a fitted model to the executors; call the result inside a task to get it.

    The model's class travels with it, so executors need no copy of this package.
    """
    data = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(data.value)
