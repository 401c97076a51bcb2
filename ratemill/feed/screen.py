"""Validate quotes, convert them to rates for traded currencies and record rejection reasons."""

from collections.abc import Callable
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from ratemill import schemas
from ratemill.feed.decode import decode_responses, explode_quotes
from ratemill.functions.rates import overflows, rate_from_quote
from ratemill.operators.currencies import traded
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.sources.table import Table


class LoadStats(NamedTuple):
    """Accepted and rejected record counts for a load."""

    accepted: int = 0
    rejected_responses: int = 0
    rejected_quotes: int = 0


def validate_responses(
    df: DataFrame, currencies: DataFrame, column: str = "msg_value"
) -> DataFrame:
    """Validate the responses in ``column`` of a batch or streaming DataFrame.

    Return one row per invalid response, and one per quote and matching traded currency row.
    ``reason`` holds the rejection reason. Where it is null, ``datetime``, ``currency`` and
    ``rate`` (base currency units per ``scale`` units) are valid. Input columns are preserved.
    """
    responses = decode_responses(df, column)
    valid_rates = when(isnull("problem"), col("rates"))
    traded_currencies = traded(currencies).select("currency", "scale", "is_basic")
    quote_error = expr("""CASE WHEN quote IS NULL THEN 'null_quote'
                WHEN quote <= 0 THEN 'not_positive'
                WHEN scale IS NULL THEN 'no_scale' END""")
    reason = coalesce(
        "problem", quote_error, when(overflows("quote", "scale"), "overflow")
    )
    return (
        explode_quotes(responses.withColumn("rates", valid_rates))
        .join(traded_currencies, "currency", "left")
        .filter("problem IS NOT NULL OR is_basic IS NOT NULL")
        .withColumn("rate", rate_from_quote("quote", "scale"))
        .select(
            *df.columns, "datetime", "currency", "scale", "rate", reason.alias("reason")
        )
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("reason")


def ticks_from_messages(messages: DataFrame, currencies: DataFrame) -> DataFrame:
    """Extract valid ticks from messages, each with its source message offset."""
    ticks = filter_accepted(validate_responses(messages, currencies))
    return ticks.select("msg_offset", "datetime", "currency", "rate")


def write_accepted(
    validated: DataFrame, write: Callable[[DataFrame], object]
) -> LoadStats:
    """Pass the accepted rows to ``write``, counting accepted and rejected rows in the same pass."""
    metrics = (
        expr("count_if(reason IS NULL) AS accepted"),
        expr("count_if(reason IS NOT NULL AND currency IS NULL) AS rejected_responses"),
        expr(
            "count_if(reason IS NOT NULL AND currency IS NOT NULL) AS rejected_quotes"
        ),
    )
    observation = Observation()
    write(filter_accepted(validated.observe(observation, *metrics)))
    try:
        return LoadStats(**observation.get)
    except Py4JJavaError:
        # If no row is accepted, Spark prunes the stage and its observation from the plan.
        return LoadStats(*validated.agg(*metrics).first())


def quarantine_table(store: Store) -> Table:
    schema = f"{schemas.MESSAGES}, currency string, reason string"
    return store.table("quarantine", schema, "msg_time")


def rejected(validated: DataFrame, message_columns: list[str]) -> DataFrame:
    rejects = validated.filter("reason IS NOT NULL")
    return rejects.select(*message_columns, "currency", "reason").distinct()


def get_rejected_messages(messages: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return each original message once per rejected ``currency`` and ``reason``."""
    return rejected(validate_responses(messages, currencies), messages.columns)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected by tick ingestion and list them with their reasons."""
    dataset = Dataset(spark, data_dir)
    quarantine = quarantine_table(Store.scratch(spark))
    quarantine.append(get_rejected_messages(dataset.messages, dataset.currencies))
    return quarantine.read().select("msg_offset", "currency", "reason")
