"""Momentum models on a currency's recent returns, which a time-only tree cannot capture.

Features are log returns, so one model covers currencies of any scale. They are soft-clipped at a
multiple of the median absolute return, so that an erroneous tick cannot dominate the fit.
"""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lead, lit, tanh, when

from ratemill.defaults import HOLDOUT_START
from ratemill.functions.rates import direction, log_return
from ratemill.functions.times import hours, timestamp
from ratemill.operators.closes import close_series, filter_valid_rates
from ratemill.operators.currencies import filter_traded
from ratemill.operators.ordered import history_window
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize
from ratemill.trading.ledger import get_opened_deals_from_dataset, get_settled_deals

LAGS = 3
# Returns saturate at about this multiple of the median absolute return.
_DAMPING = 8


def _median_abs_return(train_df: DataFrame, return_col: str) -> float:
    """Return the median absolute value of the non-zero returns, or 1 if there are none."""
    return (
        train_df.selectExpr(
            f"approx_percentile(nullif(abs({return_col}), 0), 0.5)"
        ).first()[0]
        or 1
    )


def _damp_return(return_col: str, scale: float) -> Column:
    return tanh(col(return_col) / (_DAMPING * scale))


def _fit_linear_score(
    estimator: Estimator, train_df: DataFrame, features: list[Column]
) -> Column:
    """Fit a linear model to ``label`` and return its score as a native column expression."""
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*features)))
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def _build_lagged_examples(ticks: DataFrame, currencies: DataFrame) -> DataFrame:
    """Build lagged returns for the closes whose surrounding hours have no gaps.

    ``move_0`` is the return to the next close, and ``move_1`` the return to the current one.
    """
    window = history_window()
    span = lead("date_hour").over(window) - F.lag("date_hour", LAGS).over(window)
    closes = {
        f"close_{lag}": F.lag("rate", lag - 1).over(window) for lag in range(LAGS + 2)
    }
    returns = [
        log_return(f"close_{lag}", f"close_{lag + 1}").alias(f"move_{lag}")
        for lag in range(LAGS + 1)
    ]
    return (
        filter_traded(close_series(filter_valid_rates(ticks)), currencies)
        .withColumns({"is_unbroken": span == hours(LAGS + 1), **closes})
        .filter("is_unbroken")
        .select(
            "currency", "date_hour", "rate", col("close_0").alias("next_rate"), *returns
        )
    )


def compute_lag_forecasts(
    ticks: DataFrame, currencies: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Forecast each next close from ``holdout_start`` onward by regressing on lagged returns."""
    examples = materialize(_build_lagged_examples(ticks, currencies))
    is_training = col("date_hour") + hours(1) < timestamp(holdout_start)
    scale = _median_abs_return(examples.filter(is_training), "move_0")
    train_df = examples.filter(is_training).withColumn(
        "label", _damp_return("move_0", scale)
    )
    predicted_return = lit(0.0)
    if not train_df.filter("move_0 <> 0 AND move_1 <> 0").isEmpty():
        features = [_damp_return(f"move_{lag}", scale) for lag in range(1, LAGS + 1)]
        # Omit the intercept so that a flat rate is forecast to stay flat.
        estimator = LinearRegression(fitIntercept=False)
        predicted_return = (
            tanh(_fit_linear_score(estimator, train_df, features)) * _DAMPING * scale
        )
    forecast = (col("rate").cast("double") * exp(predicted_return)).alias(
        "forecast_rate"
    )
    holdout_df = examples.filter(~is_training)
    return holdout_df.select("currency", "date_hour", "rate", "next_rate", forecast)


def _build_deal_examples(ledger: DataFrame) -> DataFrame:
    """Build the features known when each buy or sell opened, with returns signed by its direction.

    A stored forecast may be zero or negative, so the expected move is a simple return rather than
    a log return.
    """
    deal_direction = direction("forecast_rate", "open_rate")
    intrahour_return = log_return("open_rate", "first_rate")
    has_prev_hour_close = col("prev_hour") + hours(1) == col("deal_hour")
    last_return = when(
        has_prev_hour_close, log_return("open_rate", "prev_rate")
    ).otherwise(intrahour_return)
    return ledger.filter("side <> 'none'").select(
        "currency",
        "deal_hour",
        "side",
        expr("profit_fact > 0 AS won"),
        expr("abs(double(forecast_rate) / double(open_rate) - 1) AS expected_move"),
        (deal_direction * last_return).alias("last_move"),
        (deal_direction * intrahour_return).alias("move_in_hour"),
    )


def predict_win_probabilities(ledger: DataFrame, holdout_start: datetime) -> DataFrame:
    """Predict the probability of a profit for each deal from ``holdout_start`` onward.

    The model is a logistic regression trained on the deals settled before ``holdout_start``.
    """
    examples = materialize(_build_deal_examples(ledger))
    train_df = examples.filter(col("deal_hour") + hours(1) < timestamp(holdout_start))
    n_deals, n_wins = train_df.selectExpr("count(*)", "count_if(won)").first()
    probability = lit((n_wins + 1) / (n_deals + 2))
    if 0 < n_wins < n_deals:
        scale = _median_abs_return(train_df, "last_move")
        features = [
            _damp_return(name, scale)
            for name in ("expected_move", "last_move", "move_in_hour")
        ]
        features += [expr("double(last_move = 0)"), expr("double(move_in_hour = 0)")]
        labelled_df = train_df.withColumn("label", col("won").cast("double"))
        log_odds = _fit_linear_score(
            LogisticRegression(regParam=1e-3, tol=1e-4), labelled_df, features
        )
        probability = 1 / (1 + exp(-log_odds))
    holdout_df = examples.filter(col("deal_hour") >= timestamp(holdout_start))
    return holdout_df.select(
        "currency", "deal_hour", "side", "won", probability.alias("win_probability")
    )


def forecast_from_lags(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast the last week's next-hour closes from each currency's lagged returns."""
    dataset = Dataset(spark, data_dir)
    return compute_lag_forecasts(dataset.ticks, dataset.currencies, holdout_start)


def deal_win_probability(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Score the last week's deals by win probability, so that unlikely winners can be skipped."""
    ledger = get_settled_deals(get_opened_deals_from_dataset(Dataset(spark, data_dir)))
    return predict_win_probabilities(ledger, holdout_start)
