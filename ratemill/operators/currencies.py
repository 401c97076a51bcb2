"""Lookups against the currency dimension, which is manually maintained and has no primary key.

These joins use no broadcast hint. Spark broadcasts the dimension while it is smaller than
``spark.sql.autoBroadcastJoinThreshold``; above that, it shuffles and splits skewed partitions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import translate, trim


def normalize_code(code_col: str = "currency") -> Column:
    """Normalize a currency code by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(code_col), string.ascii_lowercase, string.ascii_uppercase)


def traded(currencies: DataFrame) -> DataFrame:
    """Return the dimension rows for traded currencies, including duplicates."""
    return currencies.filter("is_basic = false")


def filter_traded(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Keep rows with a traded currency code, without fan-out from duplicate dimension rows."""
    return df.join(traded(currencies), "currency", "left_semi")


def filter_traded_ids(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Keep rows with a traded ``currency_id``, without fan-out from duplicate dimension rows."""
    return df.join(
        traded(currencies).selectExpr("id AS currency_id"), "currency_id", "left_semi"
    )


def with_past_sizes(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add each currency's ``past_sizes`` if the dimension has that column, as a store's does."""
    if "past_sizes" not in currencies.columns:
        return df
    size_history = currencies.filter("past_sizes IS NOT NULL").select(
        "currency", "past_sizes"
    )
    return df.join(size_history.distinct(), "currency", "left")
