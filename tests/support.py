"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill import schemas
from ratemill.sources.table import Table


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp. '10:15' defaults to 2024-03-01 and '03-02 10:15' to 2024."""
    prefix = {":": "2024-03-01 ", "-": "2024-"}.get(text[2], "")
    return datetime.fromisoformat(prefix + text)


def response(date: str | None, **rates) -> str:
    return json.dumps({"response": {"date": date, "base": "RUB", "rates": rates}})


def _coerce_value(value, dtype: pa.DataType):
    if isinstance(value, str) and pa.types.is_temporal(dtype):
        return (
            parse_timestamp(value).date()
            if pa.types.is_date(dtype)
            else parse_timestamp(value)
        )
    return (
        Decimal(str(value))
        if value is not None and pa.types.is_decimal(dtype)
        else value
    )


def build_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and row tuples.

    Rows may use :func:`parse_timestamp` strings for times and plain numbers for decimals,
    and may omit trailing nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        {f.name: _coerce_value(value, f.type) for f, value in zip(arrow_schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_dataset(data_dir: Path, **tables) -> str:
    for name, schema in schemas.BY_TABLE.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class DataFrameFactory:
    """Build DataFrames from tuples using the project's table schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def frame(self, schema: str, rows) -> DataFrame:
        return self.spark.createDataFrame(
            build_arrow_table(schema, rows), StructType.fromDDL(schema)
        )

    def ticks(self, *rows) -> DataFrame:
        return self.frame(schemas.TICKS, rows)

    def daily(self, *rows) -> DataFrame:
        return self.frame(schemas.DAILY, rows)

    def forecasts(self, *rows) -> DataFrame:
        return self.frame(schemas.FORECASTS, rows)

    def currencies(self, *rows) -> DataFrame:
        return self.frame(schemas.CURRENCIES, rows)

    def traded(self, *codes: str) -> DataFrame:
        return self.currencies(
            *[(n, code, False, 1) for n, code in enumerate(codes, 1)]
        )

    def messages(self, *payloads, first_offset: int = 0) -> DataFrame:
        rows = [
            (n, "12:00", None, payload)
            for n, payload in enumerate(payloads, first_offset)
        ]
        return self.frame(schemas.MESSAGES, rows)

    def history(self, *fetches) -> DataFrame:
        rows = [(n, day, "04-02 00:00", body) for n, (day, body) in enumerate(fetches)]
        return self.frame(schemas.HISTORY, rows)


def values(frame: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, with nulls first and decimals converted to floats.

    Return scalars instead of tuples when exactly one column is specified.
    """
    rows = (frame.select(*columns) if columns else frame).collect()
    records = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    ]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(columns) == 1 else records


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert Counter(actual.select(expected.columns).collect()) == Counter(
        expected.collect()
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.BY_TABLE:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def as_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, casting decimals to doubles and preserving nullable integers."""
    fields = [
        f.with_type(pa.float64()) if pa.types.is_decimal(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pandas(integer_object_nulls=True)


@contextmanager
def stopping_at_change(number: int, after_it: bool = False) -> Iterator[None]:
    """Inject a failure at the ``number``-th ``Table.replace`` call and expect the block to raise.

    Calls are counted across all tables. With ``after_it``, the write completes before the failure.
    """
    original_replace = Table.replace
    call_counter = count(1)

    def failing_replace(table, *args, **kwargs):
        should_fail = next(call_counter) == number
        added = (
            original_replace(table, *args, **kwargs)
            if after_it or not should_fail
            else []
        )
        if should_fail:
            raise RuntimeError("stopped by the test")
        return added

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Table, "replace", failing_replace)
        yield


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the block's Spark stages."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        sid for job in jobs for sid in job.stageIds if tracker.getStageInfo(sid)
    }
    stages.extend(map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    double_columns = [f.name for f in actual.schema if f.type == pa.float64()]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for name in double_columns:
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-12, err_msg=name
        )
