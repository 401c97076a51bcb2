"""A single regression tree that predicts every currency's rate from currency id and time."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_timestamp

from ratemill.defaults import STORED_CLOCK
from ratemill.functions.times import EPOCH, next_full_hour, timestamp
from ratemill.marts.hourly import hourly_mart_of_dataset
from ratemill.operators.currencies import traded
from ratemill.schemas import RATE
from ratemill.sources.database import DatabaseTable
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize, materialized
from ratemill.sources.store import Store
from ratemill.sources.table import Step, Table

MAX_DEPTH = 5
_TIME_BINS = 32
_SEED = 7


def get_training_examples(mart: DataFrame) -> DataFrame:
    """Return the hourly mart rows with a non-null rate and currency id."""
    valid_df = mart.filter("rate IS NOT NULL AND currency_id IS NOT NULL")
    return valid_df.select("currency_id", "date_hour", "rate")


def materialize_training_examples(dataset: Dataset, clock: datetime) -> DataFrame:
    """Materialize the training examples as of ``clock``, since training scans them repeatedly."""
    return materialize(get_training_examples(hourly_mart_of_dataset(dataset, clock)))


def _with_features(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumns(
        {
            "category": col("currency_id").cast("string"),
            "seconds": unix_timestamp(time_col),
        }
    )


def fit_tree(examples: DataFrame, max_depth: int = MAX_DEPTH) -> PipelineModel | None:
    """Fit the tree on categorical currency id and numeric time. Return None for empty input.

    The ids are stored in the model. Each needs its own bin, so ``maxBins`` grows with their count.
    """
    train_df = _with_features(examples, "date_hour").withColumn(
        "label", col("rate").cast("double")
    )
    categories = sorted(
        row.category for row in train_df.select("category").distinct().collect()
    )
    if not categories:
        return None
    indexer = StringIndexerModel.from_labels(
        categories, "category", "category_index", "skip"
    )
    assembler = VectorAssembler(
        inputCols=["seconds", "category_index"], outputCol="features"
    )
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, maxBins=max(_TIME_BINS, len(categories)), seed=_SEED
    )
    tree = estimator.fit(assembler.transform(indexer.transform(train_df)))
    return PipelineModel([indexer, assembler, tree])


def predict(model: PipelineModel | None, df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``forecast_rate`` at ``time_col``, dropping currency ids unseen in training."""
    if model is None:
        return df.limit(0).withColumn("forecast_rate", lit(None).cast("double"))
    scored_df = model.transform(_with_features(df, time_col))
    return scored_df.select(
        *df.columns, F.round("prediction", 8).alias("forecast_rate")
    )


def compute_next_hour_forecast(
    mart: DataFrame, currencies: DataFrame, clock: datetime
) -> DataFrame:
    """Train on the hourly mart and forecast the next full hour per traded row of ``currencies``."""
    targets_df = traded(currencies).select(
        timestamp(clock).alias("datetime"),
        "currency",
        col("id").alias("currency_id"),
        timestamp(next_full_hour(clock)).alias("datetime_hour"),
    )
    with materialized(get_training_examples(mart)) as examples:
        model = fit_tree(examples)
    return predict(model, targets_df, "datetime_hour").select(
        "datetime",
        "currency",
        col("forecast_rate").cast(RATE).alias("rate"),
        "datetime_hour",
    )


def append_forecast(
    table: Table | DatabaseTable,
    mart: DataFrame,
    currencies: DataFrame,
    clock: datetime,
) -> None:
    """Append the forecast made at ``clock`` to the table. Idempotent for a given clock.

    The table tracks only the latest clock, so an earlier one is checked against the stored rows.
    """
    step = Step("forecast", (clock - EPOCH) // timedelta(microseconds=1))
    if not table.has_done(step):
        table.append(compute_next_hour_forecast(mart, currencies, clock), step)
    elif table.read().filter(col("datetime") == timestamp(clock)).isEmpty():
        table.append(compute_next_hour_forecast(mart, currencies, clock))


def forecast_next_hour(
    spark: SparkSession, data_dir: str, clock: datetime = STORED_CLOCK
) -> DataFrame:
    """Train one tree on the last month, and store each traded currency's next-hour forecast."""
    dataset = Dataset(spark, data_dir)
    table = Store.scratch(spark).forecasts
    append_forecast(
        table, hourly_mart_of_dataset(dataset, clock), dataset.currencies, clock
    )
    return table.read()
