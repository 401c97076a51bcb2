"""Create the store's tables and load an exported dataset into them."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    count,
    expr,
    length,
    lit,
    spark_partition_id,
)

from ratemill.operators.spread import repartition_by_row_count, required_tasks
from ratemill.schemas import BY_TABLE, MAX_CODE_LENGTH, check_columns, conform_to_schema
from ratemill.session import map_concurrently, overriding
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import TABLE_NAMES, Store
from ratemill.sources.table import Step

# Keep partitions small: write tasks sort their rows, which takes several times the shuffle size.
_BYTES_PER_WRITER = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m"


def load_tables(
    store: Store, inputs: Mapping[str, DataFrame], step: Step | None = None
) -> None:
    """Create the named tables if absent and append the rows, quarantining over-long currency codes.

    Input with a mismatched schema is rejected before any row is written. With a ``step``, the
    load is idempotent: a rerun only performs the writes that an interrupted run did not finish.
    """
    code_too_long = length("currency") > MAX_CODE_LENGTH
    writes = []
    for name, df in inputs.items():
        check_columns(df, store[name].schema)
        store[name].create()
        writes.append((store[name], df.filter(~code_too_long.eqNullSafe(True))))
        writes.append((store.set_aside(name), df.filter(code_too_long)))
    with overriding(store.spark, *_BYTES_PER_WRITER):
        map_concurrently(
            store.spark, lambda write: write[0].append(write[1], step), writes
        )


def load_dataset(
    store: Store, dataset: Dataset, table_names: Iterable[str] = TABLE_NAMES
) -> None:
    """Load a dataset's Parquet files idempotently, using the schemas stored in the files."""
    inputs = {
        name: store.spark.read.parquet(dataset.path(name)) for name in table_names
    }
    load_tables(store, inputs, Step(f"load {dataset.folder}"))


def create_scratch_store(
    dataset: Dataset, table_names: Iterable[str] = TABLE_NAMES
) -> Store:
    """Create a scratch store with full copies of the named tables, for jobs that modify them."""
    store = Store.scratch(dataset.spark)
    map_concurrently(
        dataset.spark, lambda name: store[name].append(dataset.read(name)), table_names
    )
    return store


def _distinct_values(
    values: DataFrame, n_values: int, approx_distinct: int
) -> DataFrame:
    """Deduplicate the ``value`` column. ``approx_distinct`` only selects the shuffle strategy.

    If the distinct values would not fit in one task's memory, repartition before aggregating.
    The first shuffle is salted with the source partition id so that frequent values cause no skew.
    """
    if required_tasks(approx_distinct) > 1:
        salted = values.withColumn("source", spark_partition_id())
        partial_distinct = repartition_by_row_count(
            salted, n_values, "value", "source"
        ).distinct()
        values = repartition_by_row_count(
            partial_distinct.select("value"), n_values, "value"
        )
    return values.distinct()


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact row, null and distinct counts."""
    columns = {name: F.col(f"`{name}`") for name in df.columns}
    count_exprs = [
        array(count(col), approx_count_distinct(col)) for col in columns.values()
    ]
    n_rows, *column_counts = df.agg(count("*"), *count_exprs).first()

    def profile_column(name: str, n_values: int, approx_distinct: int) -> DataFrame:
        values = df.select(columns[name].alias("value")).filter("value IS NOT NULL")
        return _distinct_values(values, n_values, approx_distinct).select(
            lit(name).alias("column_name"),
            expr(f"{n_rows}L AS n_rows"),
            expr(f"{n_rows - n_values}L AS n_null"),
            expr("count(*) AS n_distinct"),
        )

    return reduce(
        DataFrame.union,
        (profile_column(name, *counts) for name, counts in zip(columns, column_counts)),
    )


def create_rate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the store's four tables, and return their column profiles."""
    store = Store.scratch(spark)
    load_dataset(store, Dataset(spark, data_dir))

    def profile_table(name: str) -> DataFrame:
        df = conform_to_schema(store[name].read(), BY_TABLE[name])
        return column_profile(df).select(lit(name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, profile_table, TABLE_NAMES)
    )
