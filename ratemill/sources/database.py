"""Read and write relational database tables over JDBC."""

import hashlib
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from ratemill.schemas import MAX_CODE_LENGTH, column_types, conform_to_schema
from ratemill.session import get_settings_by_prefix
from ratemill.sources.scratch import is_local, materialized
from ratemill.sources.table import Step

SETTINGS_PREFIX = "spark.ratemill.database."
_STEPS_TABLE = "ratemill_steps"
_MAX_LABEL_LENGTH = 64


@dataclass(frozen=True)
class Database:
    """A database configured by Spark JDBC options: ``url`` plus any others needed to connect."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by the ``spark.ratemill.database.<option>`` settings.

        If none are set, a local session falls back to a new embedded in-memory Derby database.
        """
        options = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        if not options and not is_local(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        return cls(
            spark, options or {"url": f"jdbc:derby:memory:{uuid4().hex};create=true"}
        )

    @property
    def is_derby(self) -> bool:
        return self.options["url"].startswith("jdbc:derby:")

    def read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or aliased subquery, with one partition per predicate."""
        properties = {
            "fetchsize": "10000",
            **self.options,
            "preferTimestampNTZ": "true",
        }
        url = properties.pop("url")
        return self.spark.read.jdbc(
            url, relation, predicates=predicates, properties=properties
        )

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC connection that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        connection = jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def execute(self, *statements: str) -> None:
        with self.transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def create_if_absent(self, table: str, columns: str) -> None:
        with self.transaction() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            schema_name, _, table_name = stored_name.rpartition(".")
            if not metadata.getTables(
                None, schema_name or None, table_name, None
            ).next():
                connection.createStatement().execute(
                    f"CREATE TABLE {table} ({columns})"
                )


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table that supports reads, appends and full overwrites."""

    database: Database
    name: str
    schema: str
    time_column: str | None = None

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""
        self.database.create_if_absent(self.name, _column_definitions(self._types()))

    def read(self) -> DataFrame:
        """Read the full table, with one connection per ``time_column`` range if that is set."""
        return self.database.read(
            self.name, self._time_ranges() if self.time_column else None
        )

    def read_periods(self, days: Collection[date | None]) -> DataFrame:
        """Read the rows for the given days. A None entry selects rows with a null timestamp."""
        time_col = f'"{self.time_column}"'
        predicates = [
            (
                f"{time_col} >= {_jdbc_time_literal(day)} AND {time_col} < {_jdbc_time_literal(day + timedelta(days=1))}"
                if day
                else f"{time_col} IS NULL"
            )
            for day in days
        ]
        df = self.database.read(self.name, predicates or ["1 = 0"])
        return df.coalesce(self.database.connections)

    def has_done(self, step: Step) -> bool:
        self.database.create_if_absent(_STEPS_TABLE, "step CHAR(64) PRIMARY KEY")
        query = f"SELECT 1 FROM {_STEPS_TABLE} WHERE step = '{self._key_of(step)}'"
        with self.database.transaction() as connection:
            return connection.createStatement().executeQuery(query).next()

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Append ``df`` exactly once, skipping the write if ``step`` is already committed."""
        if not step:
            self._insert(df)
        elif not self.has_done(step):
            self._insert(
                df, f"INSERT INTO {_STEPS_TABLE} VALUES ('{self._key_of(step)}')"
            )

    def overwrite(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``."""
        self._insert(df, f"DELETE FROM {self.name}")

    def _insert(self, df: DataFrame, *pre_statements: str) -> None:
        """Run ``pre_statements`` and insert ``df`` in a single transaction.

        Spark retries a task whose executor is lost just after it commits, which duplicates rows.
        Rows are therefore written to a staging table with a unique ID and deduplicated when they
        are copied to the target table.
        """
        database = self.database
        staging_table = f"{self.name}_{uuid4().hex[:12]}"
        row_id = monotonically_increasing_id()
        df_with_id = conform_to_schema(df, self.schema).withColumn("row_id", row_id)

        types = self._types()
        columns = ", ".join(f'"{name}"' for name in types)
        casts = ", ".join(
            f'CAST("{name}" AS {dtype}) AS "{name}"' for name, dtype in types.items()
        )
        dedup_sql = f'SELECT DISTINCT "row_id", {casts} FROM {staging_table}'
        insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM ({dedup_sql}) staged"
        if database.is_derby:
            # Spark binds null strings as CLOB on Derby, which a VARCHAR column rejects.
            types = {
                name: dtype.replace("VARCHAR", "CLOB") for name, dtype in types.items()
            }

        database.execute(
            f"CREATE TABLE {staging_table} ({_column_definitions(types | {'row_id': 'BIGINT'})})"
        )
        try:
            with materialized(df_with_id) as materialized_df:
                writer = (
                    materialized_df.write.format("jdbc")
                    .mode("append")
                    .options(**database.options)
                )
                writer.save(dbtable=staging_table, numPartitions=database.connections)
            database.execute(*pre_statements, insert_sql)
        finally:
            database.execute(f"DROP TABLE {staging_table}")

    def _time_ranges(self) -> list[str] | None:
        """Build partition predicates covering all rows, as ``partitionColumn`` rejects NTZ types."""
        time_col = f'"{self.time_column}"'
        n_partitions = self.database.connections
        bounds_query = f"(SELECT MIN({time_col}) AS low, MAX({time_col}) AS high FROM {self.name}) span"
        low, high = self.database.read(bounds_query).first()
        if low == high or n_partitions == 1:
            return None
        boundaries = [
            _jdbc_time_literal(low + (high - low) / n_partitions * i)
            for i in range(1, n_partitions)
        ]
        inner_ranges = [
            f"{time_col} >= {start} AND {time_col} < {end}"
            for start, end in pairwise(boundaries)
        ]
        return [
            f"{time_col} < {boundaries[0]} OR {time_col} IS NULL",
            *inner_ranges,
            f"{time_col} >= {boundaries[-1]}",
        ]

    def _types(self) -> dict[str, str]:
        """Map each column name to its database type."""
        # Derby measures length in UTF-16 code units, and one character can take two.
        code_length = MAX_CODE_LENGTH * (2 if self.database.is_derby else 1)
        types = {}
        for name, dtype in column_types(self.schema):
            length = code_length if name == "currency" else _MAX_LABEL_LENGTH
            type_mapping = {
                "string": f"VARCHAR({length})",
                "timestamp_ntz": "TIMESTAMP",
            }
            types[name] = type_mapping.get(dtype, dtype)
        return types

    def _key_of(self, step: Step) -> str:
        return hashlib.sha256(f"{self.name} {step.label}".encode()).hexdigest()


def _column_definitions(types: Mapping[str, str]) -> str:
    return ", ".join(f'"{name}" {dtype}' for name, dtype in types.items())


def _jdbc_time_literal(value: date | datetime) -> str:
    """Format a JDBC timestamp literal with second precision. A date is treated as midnight."""
    return f"{{ts '{value.year:04}-{value:%m-%d %H:%M:%S}'}}"
