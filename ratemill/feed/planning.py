"""Identify days to refetch from the feed and candidates for the currency list."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit, when

from ratemill.defaults import BACKFILL_DAYS, BACKFILL_END
from ratemill.feed.backfill import is_in_backfill_range
from ratemill.feed.decode import decode_responses, explode_quotes, extract_raw_quotes
from ratemill.operators.closes import latest
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize

# The scales in use, and the target minimum for a scaled rate in base currency units.
SCALES = (1, 10, 100, 1000, 10_000)
MIN_RATE = 10


def compute_fetch_coverage(history: DataFrame, end: date, days_back: int) -> DataFrame:
    """Compute response coverage metrics for each day in the backfill range.

    ``n_misdated`` counts valid responses dated a different day, ``n_codes`` the currencies with a
    positive quote in a valid response, and ``n_revised`` those with multiple distinct such quotes.
    """
    responses = materialize(
        decode_responses(
            history.filter(is_in_backfill_range(end, days_back)), "body"
        ).selectExpr(
            "snapshot_date", "datetime", "problem IS NULL AS is_usable", "rates"
        )
    )
    response_counts = responses.groupBy("snapshot_date").agg(
        expr("count(*) AS n_responses"),
        expr("count_if(is_usable) AS n_usable"),
        expr(
            "count_if(is_usable AND to_date(datetime) <> snapshot_date) AS n_misdated"
        ),
    )
    currency_counts = (
        explode_quotes(responses.filter("is_usable"))
        .filter("quote > 0")
        .groupBy("snapshot_date", "currency")
        .agg(expr("min(quote) < max(quote) AS is_revised"))
        .groupBy("snapshot_date")
        .agg(expr("count(*) AS n_codes"), expr("count_if(is_revised) AS n_revised"))
    )
    snapshot_date = date_sub(lit(end), col("id").cast("int")).alias("snapshot_date")
    date_spine = history.sparkSession.range(days_back + 1).select(snapshot_date)
    coverage = response_counts.join(currency_counts, "snapshot_date", "left")
    return date_spine.join(coverage, "snapshot_date", "left").fillna(0)


def find_unlisted_codes(messages: DataFrame, currencies: DataFrame) -> DataFrame:
    """Find unlisted currency codes with dated, positive quotes and suggest a scale for each.

    ``suggested_scale`` is the smallest scale at which the latest quote's rate reaches
    ``MIN_RATE``, or the largest scale if none does.
    """
    scale = lit(SCALES[-1])
    for candidate in reversed(SCALES[:-1]):
        scale = when(col("last_quote") <= candidate / MIN_RATE, candidate).otherwise(
            scale
        )
    return (
        extract_raw_quotes(messages)
        .filter("datetime IS NOT NULL AND quote > 0")
        .join(currencies, "currency", "left_anti")
        .groupBy("currency")
        .agg(
            expr("count(*) AS n_quotes"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
            latest("datetime", "quote").alias("last_quote"),
        )
        .withColumn("suggested_scale", scale)
        .withColumn("is_well_formed", col("currency").rlike(r"^[A-Z]{3}\z"))
    )


def backfill_coverage_daily(
    spark: SparkSession,
    data_dir: str,
    end: date = BACKFILL_END,
    days_back: int = BACKFILL_DAYS,
) -> DataFrame:
    """Report daily backfill coverage, showing missing, invalid and revised responses."""
    return compute_fetch_coverage(Dataset(spark, data_dir).history, end, days_back)


def currency_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quoted codes that ingestion skips because they are not in the currency list."""
    dataset = Dataset(spark, data_dir)
    return find_unlisted_codes(dataset.messages, dataset.currencies)
