"""Clean the tick history used by the marts and the model, quarantining every removed row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lag, lit

from ratemill import schemas
from ratemill.functions.times import tumbling_window_start
from ratemill.maintenance.load import create_scratch_store
from ratemill.operators.blocks import BLOCK_KEY, TICK_COLUMNS, partition_into_blocks
from ratemill.operators.currencies import normalize_code
from ratemill.operators.difference import replicate_rows
from ratemill.operators.ordered import history_window
from ratemill.quality.ticks import spikes
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize
from ratemill.sources.store import Store
from ratemill.sources.table import Table

_TICK_KEY = ["currency", "datetime"]
_HOUR_KEY = ["currency", "date_hour"]
_FAULT_SQL = """CASE WHEN datetime IS NULL THEN 'no_time'
                 WHEN NOT is_listed THEN 'unlisted'
                 WHEN rate IS NULL OR rate <= 0 THEN 'bad_rate' END AS fault"""
# ``rate_above`` is the previous row's rate, with each timestamp's rows sorted by descending rate.
_OUTCOME_SQL = """CASE WHEN rate_above = rate THEN 'repeat'
                   WHEN rate_above > rate THEN 'conflict'
                   WHEN is_spike THEN 'spike' ELSE 'kept' END"""


def removed_ticks_table(store: Store) -> Table:
    """Return the quarantine table of removed ticks, with their ``outcome`` and original code."""
    schema = f"{schemas.TICKS}, original_currency string, outcome string"
    return store.table("removed_ticks", schema, "datetime", "month")


def _normalize_and_validate(ticks: DataFrame, currencies: DataFrame) -> DataFrame:
    """Normalize each tick's currency code and record any row-level failure in ``fault``."""
    codes = currencies.select("currency").distinct()
    original_code = col("original_currency")
    return (
        ticks.withColumnRenamed("currency", "original_currency")
        .join(codes.toDF("exact"), original_code == col("exact"), "left")
        .join(
            codes.toDF("tidied"),
            normalize_code("original_currency") == col("tidied"),
            "left",
        )
        .withColumn("currency", coalesce("exact", "tidied", original_code))
        .withColumn("is_listed", coalesce("exact", "tidied").isNotNull())
        .selectExpr(*TICK_COLUMNS, "original_currency", _FAULT_SQL)
    )


def _hours_around(ticks: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the hours containing or adjacent to ``gaps`` (``is_near``), plus their neighbours.

    Hours without ticks are skipped when determining adjacency, however many there are.
    """
    affected_ticks = ticks.join(gaps.select("currency").distinct(), "currency", "semi")
    combined = affected_ticks.selectExpr(*_TICK_KEY, "true AS is_tick").union(
        gaps.selectExpr(*_TICK_KEY, "false")
    )
    position_window = history_window(time="place")
    return (
        combined.groupBy(
            "currency", tumbling_window_start("datetime").alias("date_hour")
        )
        .agg(expr("max(is_tick) AS has_ticks"), expr("NOT min(is_tick) AS has_gap"))
        .withColumn("place", count_if("has_ticks").over(history_window()))
        .withColumn(
            "is_near", F.max("has_gap").over(position_window.rangeBetween(-1, 1))
        )
        .withColumn(
            "is_needed", F.max("has_gap").over(position_window.rangeBetween(-2, 2))
        )
        .filter("has_ticks AND is_needed")
        .select(*_HOUR_KEY, "is_near")
    )


def _filter_to_hours(ticks: DataFrame, hours: DataFrame) -> DataFrame:
    return ticks.withColumn("date_hour", tumbling_window_start("datetime")).join(
        hours, _HOUR_KEY, "semi"
    )


def _find_all_spikes(ticks: DataFrame) -> DataFrame:
    """Detect spikes iteratively until no new ones appear.

    Removing a spike can only expose its neighbours, so each pass rescans just their hours.
    """
    all_spikes = new_spikes = materialize(spikes(ticks).select(_TICK_KEY))
    while not new_spikes.isEmpty():
        remaining = ticks.join(all_spikes, _TICK_KEY, "anti")
        hours = materialize(_hours_around(remaining, new_spikes))
        nearby_spikes = _filter_to_hours(
            spikes(_filter_to_hours(remaining, hours)), hours.filter("is_near")
        )
        new_spikes = materialize(nearby_spikes.select(_TICK_KEY))
        all_spikes = all_spikes.union(new_spikes)
    return all_spikes


def classify_ticks(ticks: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return every tick with its normalized code, ``original_currency`` and ``outcome``.

    The outcome is the first rule that rejects the tick; each rule only sees rows that passed the
    earlier ones: 'no_time', 'unlisted', 'bad_rate', 'repeat' (a duplicate row), 'conflict' (a
    higher rate exists at the same timestamp) and 'spike'. All other ticks are 'kept'.
    Deduplication retains the row whose original code sorts first.
    """
    normalized = _normalize_and_validate(ticks.select(*TICK_COLUMNS), currencies)
    valid_ticks = normalized.filter("fault IS NULL").drop("fault")
    spike_flags = _find_all_spikes(valid_ticks).withColumn("is_spike", lit(True))
    timestamp_window = Window.partitionBy(*BLOCK_KEY, "datetime").orderBy(
        desc("rate"), "original_currency"
    )
    outcome_counts_sql = (
        f"stack(2, {_OUTCOME_SQL}, 1L, 'repeat', copies - 1) AS (outcome, n)"
    )
    classified = (
        partition_into_blocks(valid_ticks.join(spike_flags, _TICK_KEY, "left"))
        .withColumn("rate_above", lag("rate").over(timestamp_window))
        .selectExpr(*valid_ticks.columns, outcome_counts_sql)
    )
    invalid_ticks = normalized.filter("fault IS NOT NULL").withColumnRenamed(
        "fault", "outcome"
    )
    return replicate_rows(classified, "n").drop("n").unionByName(invalid_ticks)


def repair_ticks(ticks: Table, currencies: DataFrame, quarantine: Table) -> None:
    """Retain the ticks that :func:`classify_ticks` marks 'kept' and quarantine the rest.

    The quarantine table records the source folders in the same commit as their rows. A run that
    was interrupted before replacing those folders is finished first, so no row is quarantined twice.
    """

    def write_valid_ticks(classified: DataFrame, folders: list[str]) -> None:
        ticks.replace(folders, ticks.fit(classified.filter("outcome = 'kept'")))

    pending_folders = quarantine.version().notes.get("judged")
    if pending_folders and set(pending_folders) <= set(ticks.folders()):
        write_valid_ticks(
            classify_ticks(ticks.read(pending_folders), currencies), pending_folders
        )

    folders = ticks.folders()
    classified = materialize(classify_ticks(ticks.read(folders), currencies))
    if not classified.filter(
        "outcome <> 'kept' OR currency <> original_currency"
    ).isEmpty():
        rejected = quarantine.fit(classified.filter("outcome <> 'kept'"))
        quarantine.replace([], rejected, notes={"judged": folders})
        write_valid_ticks(classified, folders)


def repair_stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize codes in a copy of the ticks, quarantine bad rows and return each row's outcome."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(dataset, ["rates_current"])
    quarantine = removed_ticks_table(store)
    repair_ticks(store.ticks, dataset.currencies, quarantine)
    valid_ticks = store.ticks.read().selectExpr(*_TICK_KEY, "rate", "'kept' AS outcome")
    return valid_ticks.union(quarantine.read().select(valid_ticks.columns))
