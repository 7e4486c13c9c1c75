"""Helpers for passing Python values and functions to Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickledFunction:
    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions. Each worker deserializes it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickledFunction(value))


def bind_group_function(
    func: Callable[..., pa.Table], *args: object
) -> Callable[[pa.Table], pa.Table]:
    """Bind all arguments except the group. Needed because ``applyInArrow`` rejects ``functools.partial`` objects."""
    return lambda group: func(*args, group)
