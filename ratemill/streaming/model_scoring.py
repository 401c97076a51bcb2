"""Generate forecasts from the message stream using a saved, pretrained tree model."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratemill.defaults import STORED_CLOCK
from ratemill.feed.screen import ticks_from_messages
from ratemill.forecasting.tree import materialize_training_examples, fit_tree, predict
from ratemill.functions.times import hours, tumbling_window_start
from ratemill.operators.currencies import traded
from ratemill.operators.spread import ensure_parallelism
from ratemill.sources.dataset import Dataset
from ratemill.sources.store import Store
from ratemill.sources.table import Step, Table
from ratemill.streaming.runner import Run, insert_if_absent


def live_forecast_table(store: Store) -> Table:
    schema = "currency_id bigint, datetime_hour timestamp_ntz, forecast_rate double"
    return store.table("live_forecasts", schema, "datetime_hour", "month")


def start_model_scoring(
    messages: DataFrame, currencies: DataFrame, model_path: str, table: Table, run: Run
) -> StreamingQuery:
    """Forecast the next hour once per currency ID and hour with a tick, skipping untrained IDs.

    Existing forecasts are never overwritten, even if the job restarts with a newer model.
    """
    model = PipelineModel.load(model_path)
    currency_ids = traded(currencies).selectExpr("currency", "id AS currency_id")
    key_columns = ["currency_id", "datetime_hour"]

    def score_batch(batch: DataFrame, step: Step) -> None:
        next_hour = (tumbling_window_start("datetime") + hours(1)).alias(
            "datetime_hour"
        )
        target_hours = ticks_from_messages(
            ensure_parallelism(batch), currencies
        ).select("currency", next_hour)
        model_input = (
            target_hours.join(currency_ids, "currency").select(key_columns).distinct()
        )
        insert_if_absent(
            table, predict(model, model_input, "datetime_hour"), key_columns, step
        )

    return run.start(messages, score_batch)


def stream_model_scoring(
    spark: SparkSession, data_dir: str, as_of: datetime = STORED_CLOCK
) -> DataFrame:
    """Train and save the shared tree model, then load it and score the whole queue as a stream."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    table = live_forecast_table(store)
    model_path = f"{store.root}/models/shared_tree"
    if model := fit_tree(materialize_training_examples(data, as_of)):
        model.save(model_path)
        messages = data.stream("rate_messages")
        run = Run.once(store, "model_scoring")
        start_model_scoring(
            messages, data.currencies, model_path, table, run
        ).awaitTermination()
    return table.read()
