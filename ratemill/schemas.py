"""Table schemas. All timestamps are ``timestamp_ntz`` values in UTC."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RATE = "decimal(13,8)"
MONEY = "decimal(20,2)"
MONEY_TOTAL = "decimal(30,2)"
MAX_CODE_LENGTH = 3

TICKS = (
    f"datetime timestamp_ntz, currency string, rate {RATE}, datetime_hour timestamp_ntz"
)
DAILY = f"date timestamp_ntz, currency string, rate {RATE}"
# ``datetime`` is when the forecast was made; ``datetime_hour`` is its target hour.
FORECASTS = (
    f"datetime timestamp_ntz, currency string, rate {RATE}, datetime_hour timestamp_ntz"
)
CURRENCIES = "id bigint, currency string, is_basic boolean, scale int"

MESSAGES = "msg_offset bigint, msg_time timestamp_ntz, msg_key binary, msg_value binary"
HISTORY = "fetch_id bigint, snapshot_date date, fetched_at timestamp_ntz, body string"
POLLS = (
    "poll_id bigint, polled_at timestamp_ntz, meta struct<code:int, disclaimer:string>, "
    "response struct<date:timestamp_ntz, base:string, "
    "rates:array<struct<currency:string, quote:float>>>"
)

HOURLY_MART = (
    "date_hour timestamp_ntz, currency string, currency_id bigint, "
    f"rate {RATE}, rate_predicted {RATE}, rate_future {RATE}"
)
DEALS_MART = (
    f"date_hour timestamp_ntz, currency_name string, prev_rate_fact {RATE}, "
    f"rate_predicted {RATE}, rate_fact {RATE}, rate_future {RATE}, "
    "motion_predicted string, motion_fact string, motion_future string, "
    f"profit_predicted {MONEY}, profit_fact {MONEY}, profit_future {MONEY}, currency string"
)

BY_TABLE = {
    "rates_current": TICKS,
    "rates_daily": DAILY,
    "rates_predicted": FORECASTS,
    "dim_currency": CURRENCIES,
    "rate_messages": MESSAGES,
    "history_responses": HISTORY,
    "rate_polls": POLLS,
}

# Metadata columns that a store adds to a table's schema. Null for rows written without them.
METADATA_COLUMNS = {
    # The date requested by the backfill, which may differ from the date in the response.
    "rates_daily": "snapshot_date date",
    # A deal's size is multiplied by the first factor whose ``until`` is after the deal's hour.
    "dim_currency": "past_sizes array<struct<until: timestamp_ntz, factor: double>>",
}
STORED_BY_TABLE = BY_TABLE | {
    name: f"{BY_TABLE[name]}, {ddl}" for name, ddl in METADATA_COLUMNS.items()
}


@cache
def column_types(schema: str) -> tuple[tuple[str, str], ...]:
    """Parse a DDL schema into (name, type) pairs in the format of ``DataFrame.dtypes``."""
    return tuple(
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema``, filling any missing from ``df`` with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *[
            name if name in existing_cols else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in column_types(schema)
        ]
    )


def check_columns(df: DataFrame, schema: str) -> None:
    """Raise if column names or types differ from ``schema``. ``METADATA_COLUMNS`` may be absent."""
    missing_metadata = set(
        column_types(", ".join(METADATA_COLUMNS.values()))
    ).difference(df.dtypes)
    expected = [
        column for column in column_types(schema) if column not in missing_metadata
    ]
    if sorted(df.dtypes) != sorted(expected):
        raise ValueError(f"expected the columns {expected}, not {df.dtypes}")
