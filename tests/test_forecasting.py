"""Validate the models against training data, brute-force implementations and holdout sets."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from ratemill.defaults import HOLDOUT_START, STORED_CLOCK
from ratemill.forecasting.evaluation import forecast_depth_tuning, forecast_holdout
from ratemill.forecasting.momentum import (
    deal_win_probability,
    forecast_from_lags,
    compute_lag_forecasts,
    predict_win_probabilities,
)
from ratemill.forecasting.per_currency import forecast_per_currency
from ratemill.forecasting.tree import (
    append_forecast,
    materialize_training_examples,
    fit_tree,
    forecast_next_hour,
    compute_next_hour_forecast,
    predict,
)
from ratemill.forecasting.walk_forward import forecast_walk_forward
from ratemill.functions.times import timestamp
from ratemill.schemas import HOURLY_MART
from ratemill.sources.dataset import Dataset
from ratemill.sources.queues import FolderQueue
from ratemill.specs import spec_sql
from ratemill.streaming.model_scoring import (
    live_forecast_table,
    start_model_scoring,
    stream_model_scoring,
)
from ratemill.streaming.runner import Run
from ratemill.trading.ledger import opened_deals, get_settled_deals
from tests.support import as_pandas, parse_timestamp, response, run_sql, values

VALID_ROW_FILTER = "rate IS NOT NULL AND currency_id IS NOT NULL"


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_realistic(data_dir, medium_dir):
    """Return whether accuracy checks apply; rates in the edge-case dataset are pure noise."""
    return data_dir == medium_dir


def _query(statement, data_dir):
    return as_pandas(run_sql(statement, data_dir))


def _load_examples(data_dir):
    return _query(
        f"FROM ({spec_sql('hourly_rates_mart')}) WHERE {VALID_ROW_FILTER}", data_dir
    )


def _load_traded_currencies(data_dir):
    return _query(
        "SELECT *, id AS currency_id FROM dim_currency WHERE NOT is_basic", data_dir
    )


def _to_sorted_rows(pdf):
    return sorted(map(tuple, pdf.values))


def _get_latest_rates(examples):
    is_latest = examples.date_hour == examples.groupby(
        "currency_id"
    ).date_hour.transform("max")
    return examples[is_latest].groupby("currency_id").rate.mean()


def _assert_valid_tree_forecasts(forecasts, currency_ids, training, is_realistic):
    assert forecasts.nunique() <= 32
    assert forecasts.between(training.rate.min(), training.rate.max()).all()
    if is_realistic:
        mean_rates = currency_ids.map(training.groupby("currency_id").rate.mean())
        assert ((forecasts - mean_rates).abs() <= 0.25 * mean_rates.abs()).mean() >= 0.5


def test_next_hour_forecast_covers_every_trained_currency_row(
    spark, data_dir, is_realistic
):
    result = as_pandas(forecast_next_hour(spark, data_dir).toArrow())
    training = _load_examples(data_dir)
    expected = _load_traded_currencies(data_dir).loc[
        lambda pdf: pdf.currency_id.isin(training.currency_id)
    ]
    assert sorted(map(str, result.currency)) == sorted(map(str, expected.currency))
    assert set(zip(result.datetime, result.datetime_hour)) == {
        (STORED_CLOCK, parse_timestamp("03-31 13:00"))
    }
    currency_ids = result.currency.map(
        dict(zip(expected.currency, expected.currency_id))
    )
    _assert_valid_tree_forecasts(result.rate, currency_ids, training, is_realistic)


@pytest.mark.parametrize("n_codes", [1, 40])
def test_forecast_handles_any_currency_count_and_skips_untrained(make, n_codes):
    codes = [f"C{n:02}" for n in range(1, n_codes + 1)]
    rows = [("10:00", code, n, 10 + n % 4) for n, code in enumerate(codes, 1)]
    mart = make.frame(
        HOURLY_MART, [*rows, ("10:00", None, None, 99), ("10:00", "C01", 1, None)]
    )
    forecast = compute_next_hour_forecast(
        mart, make.traded(*codes, "NEW"), parse_timestamp("10:30")
    )
    assert values(forecast, "currency", "rate") == [
        (code, rate) for _, code, _, rate in rows
    ]


def test_append_forecast_is_idempotent_and_preserves_existing_rows(make, store):
    store.forecasts.append(make.forecasts(("09:30", "AAA", 1, "10:00")))
    mart = make.frame(HOURLY_MART, [("09:00", "AAA", 1, 2), ("10:00", "AAA", 1, 3)])
    for as_of in ["10:30", "10:30", "10:15", "10:15"]:
        append_forecast(
            store.forecasts, mart, make.traded("AAA"), parse_timestamp(as_of)
        )
    forecasts = values(store.forecasts.read(), "datetime", "rate")
    assert forecasts == [
        (parse_timestamp("09:30"), 1),
        (parse_timestamp("10:15"), 3),
        (parse_timestamp("10:30"), 3),
    ]


def _brute_force_last_leaf(examples, depth=5):
    """Return the latest leaf's mean rate, searching all time splits at each tree level."""
    times, rates = examples.date_hour.to_numpy(), examples.rate.to_numpy()
    for _ in range(depth):
        if np.ptp(rates) == 0 or np.ptp(times) == 0:
            break
        right_masks = [times >= split for split in np.unique(times)[1:]]
        errors = [
            rates[m].var() * m.sum() + rates[~m].var() * (~m).sum() for m in right_masks
        ]
        best_mask = right_masks[np.argmin(errors)]
        times, rates = times[best_mask], rates[best_mask]
    return rates.mean()


def test_per_currency_trees_match_brute_force(spark, data_dir, is_realistic):
    result = as_pandas(forecast_per_currency(spark, data_dir).toArrow()).set_index(
        "currency_id"
    )
    examples = _load_examples(data_dir)
    examples = examples[
        examples.currency_id.isin(_load_traded_currencies(data_dir).currency_id)
    ]
    by_currency = examples.groupby("currency_id")
    result = result.sort_index()
    assert result.n_train.to_dict() == by_currency.size().to_dict()
    np.testing.assert_allclose(result.mean_rate, by_currency.rate.mean())
    np.testing.assert_allclose(result.last_rate, _get_latest_rates(examples))
    np.testing.assert_allclose(
        result.forecast_rate, [_brute_force_last_leaf(g) for _, g in by_currency]
    )
    drifted = result[result.last_rate != result.mean_rate]
    error_reduction = (drifted.mean_rate - drifted.last_rate).abs() - (
        drifted.forecast_rate - drifted.last_rate
    ).abs()
    if is_realistic:
        assert (error_reduction > 0).mean() > 0.5


def test_error_metrics_are_computed_on_holdout_week(spark, data_dir, is_realistic):
    result = as_pandas(forecast_holdout(spark, data_dir).toArrow()).sort_values(
        "currency_id"
    )
    examples = _load_examples(data_dir)
    training = examples[examples.date_hour < HOLDOUT_START]
    test = examples.drop(training.index).loc[
        lambda pdf: pdf.currency_id.isin(training.currency_id)
    ]
    currency_ids = test.currency_id
    error = test.rate - currency_ids.map(
        dict(zip(result.currency_id, result.forecast_rate))
    )
    naive_error = test.rate - currency_ids.map(_get_latest_rates(training))
    assert list(result.n_test) == list(test.groupby(currency_ids).size())
    assert list(result.n_train) == list(
        training.currency_id.value_counts()[result.currency_id]
    )
    np.testing.assert_allclose(result.mae, error.abs().groupby(currency_ids).mean())
    np.testing.assert_allclose(
        result.rmse, (error**2).groupby(currency_ids).mean() ** 0.5
    )
    np.testing.assert_allclose(
        result.naive_mae, naive_error.abs().groupby(currency_ids).mean(), atol=1e-12
    )
    _assert_valid_tree_forecasts(
        result.forecast_rate, result.currency_id, training, is_realistic
    )
    if is_realistic:
        assert (
            (result.forecast_rate / result.last_rate - 1).abs() <= 0.25
        ).mean() >= 0.5


def test_best_depth_outperforms_mean_baseline(spark, data_dir, is_realistic):
    result = as_pandas(forecast_depth_tuning(spark, data_dir).toArrow()).sort_values(
        "max_depth"
    )
    examples = _load_examples(data_dir)
    training = examples[examples.date_hour < HOLDOUT_START]
    test = examples.drop(training.index).loc[
        lambda pdf: pdf.currency_id.isin(training.currency_id)
    ]
    baseline = ((test.rate - training.rate.mean()) ** 2).mean() ** 0.5
    assert list(result.max_depth) == [2, 5, 8, 12]
    assert set(zip(result.n_train, result.n_test)) == {(len(training), len(test))}
    np.testing.assert_allclose(result.baseline_rmse, baseline)
    assert (
        result.train_rmse.diff().dropna() <= 0.01 * result.train_rmse.shift().dropna()
    ).all()
    assert list(result.test_rmse[result.is_best]) == [result.test_rmse.min()]
    if is_realistic:
        assert result.test_rmse.min() < baseline


def _load_examples_as_of(as_of, data_dir):
    as_of_sql = f"TIMESTAMP '{as_of}'"
    return _query(
        f"""WITH rates_current AS (FROM main.rates_current WHERE (datetime > {as_of_sql}) IS NOT TRUE),
                 rates_daily AS (FROM main.rates_daily WHERE date < DATE '{as_of.date()}')
            FROM ({spec_sql("hourly_rates_of_all_time")})
            WHERE {VALID_ROW_FILTER} AND date_hour BETWEEN {as_of_sql} - INTERVAL 1 MONTH AND {as_of_sql}""",
        data_dir,
    )


def test_walk_forward_trains_on_point_in_time_data(spark, data_dir, is_realistic):
    result = as_pandas(forecast_walk_forward(spark, data_dir).toArrow())
    mart = _load_examples(data_dir)
    for as_of in (
        STORED_CLOCK - timedelta(days=days_back) for days_back in range(1, 8)
    ):
        fold = result[result.datetime == as_of]
        training = _load_examples_as_of(as_of, data_dir)
        counts = training.currency_id.value_counts()
        counts = counts[
            counts.index.isin(_load_traded_currencies(data_dir).currency_id.dropna())
        ]
        assert dict(zip(fold.currency_id, fold.n_train)) == counts.to_dict()
        target_hour_rows = mart[mart.date_hour == as_of + timedelta(minutes=30)]
        actual = fold.currency_id.map(
            target_hour_rows.groupby("currency_id").rate.mean()
        )
        np.testing.assert_allclose(fold.actual_rate, actual.astype(float))
        _assert_valid_tree_forecasts(
            fold.forecast_rate, fold.currency_id, training, is_realistic
        )


def test_reloaded_tree_matches_in_memory_model_for_each_hour_with_ticks(
    spark, data_dir, is_realistic
):
    scored = stream_model_scoring(spark, data_dir)
    result = as_pandas(scored.toArrow())
    training = _load_examples(data_dir)
    expected_keys = _query(
        f"""SELECT DISTINCT id, date_trunc('hour', datetime) + INTERVAL 1 HOUR AS target
            FROM ({spec_sql("ingest_rate_stream")}) JOIN dim_currency USING (currency)
            WHERE NOT is_basic""",
        data_dir,
    ).loc[lambda pdf: pdf.id.isin(training.currency_id)]
    assert _to_sorted_rows(result[["currency_id", "datetime_hour"]]) == _to_sorted_rows(
        expected_keys
    )
    _assert_valid_tree_forecasts(
        result.forecast_rate, result.currency_id, training, is_realistic
    )
    in_memory_model = fit_tree(
        materialize_training_examples(Dataset(spark, data_dir), STORED_CLOCK)
    )
    assert values(
        predict(in_memory_model, scored.drop("forecast_rate"), "datetime_hour")
    ) == values(scored)


def test_scoring_restart_with_new_model_preserves_existing_forecasts(
    spark, make, store, tmp_path
):
    queue = FolderQueue(spark, f"{tmp_path}/queue")
    table = live_forecast_table(store)
    run = Run.once(store, "scoring")
    currencies = make.traded("AAA", "NEW")
    for rate, times in {2: ["10:10", "10:20"], 3: ["10:30", "11:00"]}.items():
        fit_tree(make.frame(HOURLY_MART, [("09:00", "AAA", 1, rate)])).save(
            f"{tmp_path}/{rate}"
        )
        queue.publish(
            make.messages(*[response(f"2024-03-01T{t}", AAA=1, NEW=1) for t in times])
        )
        messages = queue.stream(run.checkpoint)
        query = start_model_scoring(
            messages, currencies, f"{tmp_path}/{rate}", table, run
        )
        query.awaitTermination()
    assert values(table.read()) == [
        (1, parse_timestamp("11:00"), 2),
        (1, parse_timestamp("12:00"), 3),
    ]


def test_lag_model_predicts_direction_of_next_rate_change(
    spark, data_dir, is_realistic
):
    result = as_pandas(forecast_from_lags(spark, data_dir).toArrow())
    expected = _query(
        f"""WITH closes AS (FROM ({spec_sql("priced_closes")})
                            WHERE currency IN ({spec_sql("traded_codes")}))
            SELECT c.currency, c.date_hour, c.rate, arg_max(n.rate, n.date_hour) AS next_rate
            FROM closes c JOIN closes n ON n.currency = c.currency
             AND date_diff('hour', c.date_hour, n.date_hour) BETWEEN -3 AND 1
            WHERE c.date_hour + INTERVAL 1 HOUR >= TIMESTAMP '{HOLDOUT_START}'
            GROUP BY ALL HAVING count(*) = 5""",
        data_dir,
    )
    assert _to_sorted_rows(result[expected.columns]) == _to_sorted_rows(expected)
    assert len(result) > 0 and np.isfinite(result.forecast_rate).all()
    actual_delta = result.next_rate - result.rate
    predicted_delta = result.forecast_rate - result.rate
    error, naive_error = (
        (actual_delta - delta).abs() / result.next_rate
        for delta in (predicted_delta, 0)
    )
    if is_realistic:
        assert len(result) >= 500
        assert (np.sign(predicted_delta) == np.sign(actual_delta))[
            actual_delta != 0
        ].mean() >= 0.55
        assert error.median() <= 1.1 * naive_error.median()


def test_win_probabilities_rank_holdout_wins_above_losses(
    spark, data_dir, is_realistic
):
    result = as_pandas(deal_win_probability(spark, data_dir).toArrow())
    expected = _query(
        f"""SELECT currency, deal_hour, side, profit_fact > 0 AS won
            FROM ({spec_sql("settled_deals")})
            WHERE side <> 'none' AND deal_hour >= TIMESTAMP '{HOLDOUT_START}'""",
        data_dir,
    )
    assert _to_sorted_rows(result[expected.columns]) == _to_sorted_rows(expected)
    assert len(result) > 0 and result.win_probability.between(0, 1).all()
    wins = result.won.sum()
    losses = (~result.won).sum()
    auc = (
        (result.win_probability.rank()[result.won].sum() - wins * (wins + 1) / 2)
        / wins
        / losses
    )
    if is_realistic:
        assert len(result) >= 500 and auc >= 0.6


@pytest.mark.parametrize("model", ["lags", "wins"])
def test_future_ticks_do_not_leak_into_predictions(spark, medium_dir, model):
    data = Dataset(spark, medium_dir)
    cutoff = parse_timestamp("03-28")

    def predict_before_cutoff(ticks):
        if model == "lags":
            predictions = compute_lag_forecasts(ticks, data.currencies, HOLDOUT_START)
            predictions = predictions.selectExpr(
                "currency", "date_hour", "forecast_rate AS value"
            )
        else:
            ledger = get_settled_deals(
                opened_deals(ticks, data.forecasts, data.currencies)
            )
            predictions = predict_win_probabilities(ledger, HOLDOUT_START)
            predictions = predictions.selectExpr(
                "currency", "deal_hour AS date_hour", "win_probability AS value"
            )
        pdf = as_pandas(
            predictions.where(col("date_hour") < timestamp(cutoff)).toArrow()
        )
        return pdf.set_index(["currency", "date_hour"]).value.sort_index()

    perturbed_rate = when(
        col("datetime") >= timestamp(cutoff), col("rate") / 2
    ).otherwise(col("rate"))
    perturbed_ticks = data.ticks.withColumn(
        "rate", perturbed_rate.cast(data.ticks.schema["rate"].dataType)
    )
    pd.testing.assert_series_equal(
        predict_before_cutoff(perturbed_ticks),
        predict_before_cutoff(data.ticks),
        rtol=1e-9,
    )
