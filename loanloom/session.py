"""Spark session setup and concurrent job submission."""

import re
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Tuning only; none of these settings is required for correctness.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which codegen on wide tables can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single refresh generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A million monthly status rows take only 3 MB, too small a file to split at the default cost.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the Spark UI disabled; ``spark-submit`` supplies unset options."""
    builder = SparkSession.builder.appName("loanloom").config(
        map=_DEFAULT_SPARK_CONF | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``128MB``, in bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The jobs inherit the caller's job group and scheduler pool. Exceptions are raised only after
    all tasks have finished, so no write is still in progress when the caller retries.
    """
    with ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_JOBS)) as pool:
        wrapped_tasks = map(inheritable_thread_target(spark), tasks)
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    func: Callable[[Item], Result],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Apply ``func`` concurrently to a few items, such as tables, and return the results by item."""
    items = list(items)
    tasks = (partial(func, item) for item in items)
    return dict(zip(items, run_concurrently(spark, *tasks, at_once=at_once)))
