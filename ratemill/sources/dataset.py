"""Input data for reports and trial runs, read from an exported dataset or a store's root.

An exported dataset is a folder with one ``<table>.parquet`` file or folder per table.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ratemill import schemas
from ratemill.operators.spread import ensure_parallelism
from ratemill.sources.files import Folder
from ratemill.sources.queues import max_batch_bytes, stream_files
from ratemill.sources.scratch import scratch_folder
from ratemill.sources.store import TABLE_NAMES, Store

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables, with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(
        self, table: str, periods: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read a table. ``periods`` prunes partitions, but only when reading from a store."""
        store = Store(self.spark, self.folder)
        is_exported = Folder(self.spark, self.folder).has(f"{table}.parquet")
        if table in TABLE_NAMES and not is_exported and store.exists():
            return store[table].read(store[table].folders(periods))
        return self.spark.read.schema(schemas.BY_TABLE[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Stream the full table in place, without copying it."""
        # Spark can only stream a single file if the path is a glob pattern.
        pattern = f"{self.folder}/{{{table}}}.parquet"
        return stream_files(self.spark, pattern, schemas.BY_TABLE[table])

    def replay(self, table: str, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay the full table as a stream of at least ``batches`` micro-batches of bounded size.

        A table with enough files is streamed in place; otherwise it is first copied and split
        into more files.
        """
        path = self.path(table)
        if len(Folder(self.spark, path).names()) < batches:
            path = self._copy_in_pieces(table, batches)
        n_files = len(Folder(self.spark, path).names())
        files_per_batch = min(
            ceil(n_files / batches),
            (n_files - 1) // max(batches - 1, 1),
            max_batch_bytes(self.spark)
            // max(Folder(self.spark, path).largest_file_bytes(), 1),
        )
        return (
            self.spark.readStream.schema(schemas.BY_TABLE[table])
            .option("maxFilesPerTrigger", max(files_per_batch, 1))
            .parquet(path)
        )

    def _copy_in_pieces(self, table: str, n_files: int) -> str:
        df = self.read(table)
        path = f"{scratch_folder(self.spark, 'replay')}/{table}"
        rows_per_file = ceil(df.count() / n_files)
        if df.rdd.getNumPartitions() < n_files:
            df = df.coalesce(1)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        return path

    @property
    def ticks(self) -> DataFrame:
        return self.read("rates_current")

    @property
    def daily(self) -> DataFrame:
        return self.read("rates_daily")

    @property
    def forecasts(self) -> DataFrame:
        return self.read("rates_predicted")

    @property
    def currencies(self) -> DataFrame:
        return self.read("dim_currency")

    @property
    def messages(self) -> DataFrame:
        return ensure_parallelism(self.read("rate_messages"))

    @property
    def history(self) -> DataFrame:
        return ensure_parallelism(self.read("history_responses"))

    @property
    def polls(self) -> DataFrame:
        return ensure_parallelism(self.read("rate_polls"))
