"""Reconcile profits between the deals mart and the ledger.

The mart uses the raw source tables, while the ledger cleans them first. Each hour with a mismatch
is assigned the first ``cause`` that applies:

- 'listed_twice': the currency code has several names, and the mart books the deal under each.
- 'settled_late': the mart settles a deal that was opened whole days earlier.
- 'unpriced_close': the opening or settlement hour closed on a null or non-positive rate.
- 'other_forecast': the mart and ledger used different forecasts, or only one had a forecast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratemill.functions.rates import sum_money
from ratemill.marts.deals import booked_deals_of_dataset
from ratemill.schemas import MONEY_TOTAL
from ratemill.sources.dataset import Dataset
from ratemill.trading.ledger import get_opened_deals_from_dataset, get_settled_deals

_CAUSE_SQL = """
CASE WHEN count(currency_name) > 1 THEN 'listed_twice'
     WHEN min(prev_date_hour) < date_hour - INTERVAL 1 HOUR THEN 'settled_late'
     WHEN every(prev_rate_fact > 0 AND rate_fact > 0) THEN 'other_forecast'
     ELSE 'unpriced_close' END AS cause"""


def find_profit_differences(mart_deals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return profit mismatches by currency and settlement hour, each with its ``cause``.

    The ``difference`` column sums to the mart's total profit minus the ledger's.
    """
    ledger_profits = ledger.selectExpr(
        "currency",
        "deal_hour + INTERVAL 1 HOUR AS date_hour",
        "profit_fact AS ledger_profit",
    )
    return (
        mart_deals.unionByName(ledger_profits, allowMissingColumns=True)
        .groupBy("currency", "date_hour")
        .agg(
            expr(_CAUSE_SQL),
            sum_money("profit_fact").alias("mart_profit"),
            sum_money("ledger_profit").alias("ledger_profit"),
        )
        .withColumn("difference", expr("mart_profit - ledger_profit").cast(MONEY_TOTAL))
        .filter("difference <> 0")
    )


def profit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every hourly profit mismatch between the deals mart and the ledger, with its cause."""
    dataset = Dataset(spark, data_dir)
    return find_profit_differences(
        booked_deals_of_dataset(dataset),
        get_settled_deals(get_opened_deals_from_dataset(dataset)),
    )
