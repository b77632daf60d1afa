"""Run NumPy code over Arrow batches inside Spark tasks, processing text in slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from orderloom.llm.arrays import find_run_offsets
from orderloom.sources.folders import Folder
from orderloom.sources.scratch import scratch_folder

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_BYTES = 64

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices that each cover about ``slice_bytes`` of text, plus at most one longer text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(find_run_offsets(ends // slice_bytes).tolist())
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It must return one value per input text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    ship_library(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)(text)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return the resulting rows. ``df`` must have a ``text`` column."""

    def apply_to_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )

    return map_batches(df, apply_to_slices, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def choose_task_count(spark: SparkSession, n_units: int) -> int:
    """Return the task count: one per unit of work, capped at four times the number of shuffle partitions."""
    return max(min(n_units, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), 1)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that don't have it installed. It is shipped once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        stack = [("orderloom", files("orderloom"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder = Folder(spark, scratch_folder(spark))
    folder.write("orderloom-tasks.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/orderloom-tasks.zip")
    _shipped_contexts.add(spark.sparkContext)
