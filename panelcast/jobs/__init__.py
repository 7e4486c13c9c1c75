"""Batch jobs. Each job is a function that takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also accept ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``, which exists until the application ends. The ``sql`` package contains plain SQL reference
implementations of the jobs that produce exact results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.jobs import (
    data_quality,
    learning,
    pricing,
    read_in,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (read_in, pricing, data_quality, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
