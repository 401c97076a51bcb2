"""The four tables that the service maintains, stored as Parquet or in a database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ratemill import schemas
from ratemill.sources.database import Database, DatabaseTable
from ratemill.sources.scratch import scratch_folder
from ratemill.sources.table import Table

# Each table's time column and partition grain, chosen to suit its growth rate.
_LAYOUT = {
    "rates_current": ("datetime", "day"),
    "rates_daily": ("date", "month"),
    "rates_predicted": ("datetime", "week"),
    "dim_currency": (None, "day"),
}
TABLE_NAMES = tuple(_LAYOUT)


@dataclass(frozen=True)
class Store:
    """A collection of tables under one root folder."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store for working copies that lasts until the application exits."""
        return cls(spark, scratch_folder(spark, "store"))

    def table(
        self, name: str, schema: str, time_column: str | None = None, grain: str = "day"
    ) -> Table:
        """Return an arbitrary table under the root, such as a materialized mart."""
        return Table(self.spark, f"{self.root}/{name}", schema, time_column, grain)

    def set_aside(self, name: str) -> Table:
        """Return the quarantine table for rows rejected from one of the four tables."""
        return self.table(
            f"{name}_set_aside", schemas.STORED_BY_TABLE[name], *_LAYOUT[name]
        )

    def exists(self) -> bool:
        return any(self[name].exists() for name in TABLE_NAMES)

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location for a streaming job on this store."""
        return f"{self.root}/checkpoints/{job}"

    def revision(self) -> object:
        """Return a token that takes a new, unique value whenever any of the four tables changes."""
        return [self[name].version().number for name in TABLE_NAMES]

    def __getitem__(self, name: str) -> Table:
        return self.table(name, schemas.STORED_BY_TABLE[name], *_LAYOUT[name])

    @property
    def ticks(self) -> Table:
        return self["rates_current"]

    @property
    def daily(self) -> Table:
        return self["rates_daily"]

    @property
    def forecasts(self) -> Table:
        return self["rates_predicted"]

    @property
    def currencies(self) -> Table:
        return self["dim_currency"]


@dataclass(frozen=True)
class DatabaseStore(Store):
    """A database-backed store for loading, ingest, backfill, forecasts and marts.

    ``names`` maps table names to their database names where they differ. Checkpoints and
    quarantined rows are still stored under the root.
    """

    database: Database
    names: Mapping[str, str] = field(default_factory=dict)

    def revision(self) -> object:
        """Return a new token on every call, because external writes cannot be detected."""
        return object()

    def __getitem__(self, name: str) -> DatabaseTable:
        time_column, _ = _LAYOUT[name]
        db_table_name = self.names.get(name, name)
        return DatabaseTable(
            self.database, db_table_name, schemas.BY_TABLE[name], time_column
        )
