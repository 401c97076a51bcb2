"""Helpers for running Python UDFs with bounded memory and materializing with bounded disk usage."""

import ctypes
import gc
import pickle
import platform
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ratemill.session import overriding
from ratemill.sources.scratch import materialize, materialized

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_GC_FREEZE_THRESHOLD = 20_000


class _CallOnUnpickle:
    """A deferred function call that runs when the object is unpickled."""

    def __init__(self, func: Callable, *args):
        self._call = func, args

    def __reduce__(self):
        return self._call


def free_memory() -> None:
    """Release the memory this process still holds for unused models and Arrow batches."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # glibc retains the pages of freed arrays until the heap is explicitly trimmed.
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def freeze_imports() -> None:
    """Exclude imported modules' objects from the garbage collection that runs after every task.

    Scanning them takes longer than a small task. Call this before loading the task's data.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, together with its class definition.

    Each Python worker frees memory left by earlier jobs, then loads the model once for all tasks.
    """
    payload = _CallOnUnpickle(itemgetter(1), (_CallOnUnpickle(free_memory), model))
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(pickle.loads, cloudpickle.dumps(payload))
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB, unless the session already configures a size.

    Tokenized text takes many times the memory of raw text. This setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "1m")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to the values of each row in a batch."""
    use_small_batches(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_rowwise(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(func, *values)), arrow_type)

    return arrow_udf(apply_rowwise, spark_type)


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the named fields of a struct as columns, replacing any columns with the same names."""
    temp_name = field_names[0]
    return df.withColumn(temp_name, struct_col).withColumns(
        {name: col(temp_name)[name] for name in field_names}
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a job's shuffle files as soon as the job ends."""
    return overriding(spark, _SHUFFLE_CLEANUP, "true")


def save(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and clean up its shuffle files."""
    free_memory()
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`save` whose output is deleted when the context exits."""
    with eager_shuffle_cleanup(spark), ExitStack() as stack:

        def save_temporary(df: DataFrame) -> DataFrame:
            free_memory()
            return stack.enter_context(materialized(df))

        yield save_temporary
    # Spark releases the broadcast tables of finished jobs only after their plans are GC'd.
    free_memory()
    spark.sparkContext._jvm.System.gc()
