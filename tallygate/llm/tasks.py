"""Run vectorised Python code inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from importlib.resources import files

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallygate.filesystem import resolve_uri, write_file
from tallygate.llm.kernels.words import SLICE_BYTES, iter_text_slices
from tallygate.workspace import get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def make_array_udf(
    kernel: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create a UDF that calls `kernel` with one Arrow array per input column."""
    _ship_package(SparkSession.active().sparkContext)
    return arrow_udf(kernel, from_arrow_type(return_type))


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create a UDF that calls `kernel` on batches of whole texts, about `slice_bytes` per batch."""

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            kernel(texts[batch]).cast(return_type)
            for batch in iter_text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return make_array_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: pa.Schema,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields lists of columns in `schema` order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=schema)

    _ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(run, from_arrow_schema(schema))


def map_groups(
    groups: GroupedData | PandasCogroupedOps,
    func: Callable[..., pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Run `func` on each group with `applyInArrow`. Each group must fit in a task's memory."""
    _ship_package(SparkSession.active().sparkContext)
    return groups.applyInArrow(func, from_arrow_schema(schema))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files as soon as the query finishes.

    Otherwise Spark deletes them on garbage collection, which may be half an hour later.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship this package to the executors once per context, so they don't need it installed."""
    archive = io.BytesIO()
    pending = [("tallygate", files("tallygate"))]
    with zipfile.ZipFile(archive, "w") as zip_file:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                zip_file.writestr(name, entry.read_bytes())
    # Keep the file outside any cleanup scope, as executors that join later still need to fetch it.
    spark = SparkSession.active()
    path = f"{get_shared_folder(spark)}/tallygate-{uuid.uuid4().hex}.zip"
    write_file(spark, path, archive.getvalue())
    context.addPyFile(resolve_uri(spark, path))
