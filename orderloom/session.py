"""SparkSession configuration for the jobs, and a helper for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE choose a shuffled hash join over a sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load writes accepted and rejected rows in one pass. Concurrent file writers avoid sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Above 2,000 shuffle partitions Spark reports average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The jobs add no custom classes to isolate, and their many small, often repeated stages reuse cached codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SETTINGS``. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("orderloom")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


class Step(NamedTuple):
    """A callable that runs once its dependencies in ``after`` have finished. They must be listed before it."""

    run: Callable[[], object]
    after: Sequence[str] = ()


def run_concurrently(spark: SparkSession, steps: Mapping[str, Step]) -> dict[str, Any]:
    """Run each step in its own thread so small Spark jobs don't leave the cluster idle. Return results by name."""

    def run_step(step: Step, dependencies: list[Future]) -> Any:
        for future in dependencies:
            future.result()
        return step.run()

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        for name, step in steps.items():
            # Wrapping once per thread gives each its own copy of the caller's job group and scheduler pool.
            target = inheritable_thread_target(spark)(run_step)
            futures[name] = pool.submit(
                target, step, [futures[dependency] for dependency in step.after]
            )
    return {name: future.result() for name, future in futures.items()}
