"""Versioned Parquet tables with atomic appends and partition replacement.

Spark writes each change as a new folder, partitioned by calendar period. A numbered JSON manifest
then lists the folders that make up the table, so an interrupted job leaves the table unchanged
and readers never see a partial write. No file is overwritten or deleted.
"""

import json
from collections import Counter
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratemill.functions.times import is_within, truncate_to_period
from ratemill.schemas import check_columns, conform_to_schema
from ratemill.sources.files import Folder

# At the default trigger interval, a stream appends this many folders to a period in 20 minutes.
MAX_APPENDED_FOLDERS = 120

# Filtering every row on more time ranges than this would cost more than it saves.
_MAX_NARROWED_PERIODS = 32
_APPENDED = "data/appended-"
_REWRITTEN = "data/rewritten-"
_NULL_PERIOD = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_LOCK = Lock()
# Last version this process saw, by table path. Streams create too many to list on every lookup.
_last_seen_versions: dict[str, int] = {}


class Step(NamedTuple):
    """Idempotency key for a write, such as a stream name and its batch ID."""

    job: str
    number: int = 0

    @property
    def label(self) -> str:
        return f"{self.job} {self.number}"


class ConcurrentModificationError(RuntimeError):
    """Another job replaced the same folders first. It is safe to retry the job."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: its folders, each job's last committed step and job metadata."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def includes(self, step: Step | None) -> bool:
        return step is not None and self.steps.get(step.job, -1) >= step.number


def folder_period(folder: str) -> date | None:
    """Return the start date of a folder's period, or None for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PERIOD else date.fromisoformat(value)


@dataclass(frozen=True)
class Table:
    """A table with ``schema`` at ``path``, partitioned by ``time_column`` at the given ``grain``.

    Concurrent writes within one application are safe. Across applications, they require a file
    system where a rename fails if the destination exists, such as HDFS.
    """

    spark: SparkSession
    path: str
    schema: str
    time_column: str | None = None
    grain: str = "day"

    def with_columns(self, columns: str) -> "Table":
        """Return this table with extra columns, which are null in rows written without them."""
        return replace(self, schema=f"{self.schema}, {columns}")

    def sibling(self, suffix: str) -> "Table":
        """Return a table with the same schema and partitioning, stored next to this one."""
        return replace(self, path=f"{self.path}_{suffix}")

    def exists(self) -> bool:
        return Folder(self.spark, self.path).has("_versions")

    def create(self) -> None:
        """Record the declared schema if none is stored, and raise on a schema mismatch."""
        declared_schema = StructType.fromDDL(self.schema).simpleString()
        stored_schema = self.version().notes.get("schema")
        if stored_schema is None:
            self.replace([], notes={"schema": declared_schema})
        elif stored_schema != declared_schema:
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {declared_schema}"
            )

    def fit(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema)

    def version(self) -> Version:
        """Return the latest committed version."""
        log = self._log()
        number = _last_seen_versions.get(self.path, 0)
        if not log.has(f"{number}.json"):
            number = max(
                (int(name.removesuffix(".json")) for name in log.names()), default=0
            )
        while log.has(f"{number + 1}.json"):
            number += 1
        _last_seen_versions[self.path] = number
        return (
            Version(**json.loads(log.read_text(f"{number}.json")))
            if number
            else Version()
        )

    def folders(self, periods: Collection[date | None] | None = None) -> list[str]:
        """List the current version's folders, optionally filtered to the given periods."""
        current = self.version().folders
        return (
            current
            if periods is None
            else [f for f in current if folder_period(f) in periods]
        )

    def periods_of(self, df: DataFrame) -> set[date | None]:
        """Collect the distinct periods in ``df``: at most one value per calendar day."""
        return {row[0] for row in df.select(self._period()).distinct().collect()}

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given folders, unaffected by later commits."""
        paths = [
            f"{self.path}/{name}"
            for name in (self.folders() if folders is None else folders)
        ]
        if not paths:
            return conform_to_schema(self.spark.range(0).select(), self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_periods(self, periods: Collection[date | None]) -> DataFrame:
        """Read the given periods, pruning all other partitions."""
        return self.read(self.folders(periods))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read a small superset of the stored rows that share a timestamp with ``df``.

        Each period is filtered to the time range that ``df`` covers in it, so Parquet statistics
        let a ten-second batch avoid scanning the whole day.
        """
        time_col = self.time_column
        dated_df = df.filter(f"{time_col} IS NOT NULL")
        ranges = (
            dated_df.groupBy(self._period())
            .agg(F.min(time_col), F.max(time_col))
            .collect()
        )
        stored_df = self.read_periods({period for period, _, _ in ranges})
        if not 0 < len(ranges) <= _MAX_NARROWED_PERIODS:
            return stored_df
        return stored_df.filter(
            is_within(time_col, [(start, end) for _, start, end in ranges])
        )

    def unused_paths(self) -> list[str]:
        """List old manifests and unreferenced folders, safe to delete while no job is running."""
        current = self.version()
        all_paths = [
            f"data/{write_dir}/{period}"
            for write_dir in Folder(self.spark, f"{self.path}/data").names()
            for period in Folder(self.spark, f"{self.path}/data/{write_dir}").names()
        ]
        all_paths += [f"_versions/{name}" for name in self._log().names()]
        unused = set(all_paths).difference(
            current.folders, [f"_versions/{current.number}.json"]
        )
        return sorted(f"{self.path}/{name}" for name in unused)

    def has_done(self, step: Step) -> bool:
        return self.version().includes(step)

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Append ``df``, unless ``step`` is already committed."""
        self.replace([], df, step)
        with suppress(ConcurrentModificationError):
            self.pack()

    def overwrite(self, df: DataFrame, step: Step | None = None) -> None:
        """Atomically replace the table's contents with ``df``."""
        self.replace(self.folders(), df, step)

    def pack(self, max_appended: int = MAX_APPENDED_FOLDERS) -> None:
        """Compact a period's appended folders when over the limit. No row is compacted twice."""
        appended = [folder for folder in self.folders() if folder.startswith(_APPENDED)]
        counts = Counter(map(folder_period, appended))
        to_compact = [
            folder
            for folder in appended
            if counts[folder_period(folder)] > max_appended
        ]
        if to_compact:
            self.replace(to_compact, self.read(to_compact))

    def replace(
        self,
        folders: Collection[str],
        df: DataFrame | None = None,
        step: Step | None = None,
        notes: Mapping | None = None,
        arranged: bool = False,
    ) -> list[str]:
        """Atomically replace ``folders`` with ``df``, unless ``step`` is already committed.

        Concurrently appended folders are preserved. Set ``arranged`` to skip the shuffle if ``df``
        is already partitioned by period, as when read from another table. Returns the new folders.
        """
        if step and self.has_done(step):
            return []
        prefix = _REWRITTEN if folders else _APPENDED
        added = [] if df is None else self._write(df, prefix, arranged)
        with _COMMIT_LOCK:
            while not (current := self.version()).includes(step):
                if not set(folders) <= set(current.folders):
                    raise ConcurrentModificationError(self.path)
                updated = Version(
                    current.number + 1,
                    sorted(set(current.folders).difference(folders).union(added)),
                    current.steps | ({step.job: step.number} if step else {}),
                    {**current.notes, **(notes or {})},
                )
                if self._log().add_text(
                    f"{updated.number}.json", json.dumps(asdict(updated))
                ):
                    return added
        return []

    def _write(self, df: DataFrame, prefix: str, arranged: bool) -> list[str]:
        """Write ``df`` by period. Rebalancing splits large periods; small ones get one file."""
        check_columns(df, self.schema)
        target = f"{prefix}{uuid4().hex}"
        with_period = df.select("*", self._period())
        output_df = with_period if arranged else with_period.hint("rebalance", "period")
        output_df.write.partitionBy("period").parquet(
            f"{self.path}/{target}", compression="zstd"
        )
        return [
            f"{target}/{name}"
            for name in Folder(self.spark, f"{self.path}/{target}").names()
        ]

    def _period(self) -> Column:
        return truncate_to_period(self.time_column or lit(None), self.grain).alias(
            "period"
        )

    def _log(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")
