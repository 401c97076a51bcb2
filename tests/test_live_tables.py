"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest

from ratemill import schemas
from ratemill.feed.screen import ticks_from_messages
from ratemill.sources.dataset import Dataset
from ratemill.sources.queues import FolderQueue
from ratemill.specs import spec_sql
from ratemill.streaming import aggregates, forecast_errors, sessions, settlement
from ratemill.streaming.runner import Run, drain
from tests.support import (
    build_arrow_table,
    assert_same_table,
    parse_timestamp,
    response,
    run_sql,
    stopping_at_change,
    values,
)


def _run_hourly_close(store, data, ticks, forecasts, run):
    table = aggregates.close_table(store)
    aggregates.start_hourly_closes(ticks, table, run).awaitTermination()
    return table.read()


def _windows(store, data, ticks, forecasts, run):
    table = aggregates.window_table(store)
    aggregates.start_sliding_rates(ticks, table, run).awaitTermination()
    return table.read().drop("total_points")


def _run_rate_alerts(store, data, ticks, forecasts, run):
    table = aggregates.alert_table(store)
    aggregates.start_rate_alerts(
        ticks, lambda: data.daily, table, run
    ).awaitTermination()
    return table.read()


def _run_quote_sessions(store, data, ticks, forecasts, run):
    table = sessions.session_table(store)
    sessions.start_sessions(ticks, table, run).awaitTermination()
    return table.read()


def _run_forecast_scoring(store, data, ticks, forecasts, run, **options):
    scores = forecast_errors.score_table(store)
    seen_ticks = forecast_errors.seen_ticks_table(store)
    forecast_errors.start_scoring(
        ticks, forecasts, scores, seen_ticks, run, **options
    ).awaitTermination()
    return forecast_errors.read_scores(scores)


def _run_settlement(store, data, ticks, forecasts, run):
    table = settlement.ledger_table(store)
    settlement.start_settlement(
        ticks, forecasts, data.currencies, table, run
    ).awaitTermination()
    return settlement.daily_totals(settlement.read_ledger(table))


JOBS = {
    "stream_hourly_close": _run_hourly_close,
    "stream_sliding_rates": _windows,
    "stream_rate_alerts": _run_rate_alerts,
    "stream_quote_sessions": _run_quote_sessions,
    "stream_forecast_errors": _run_forecast_scoring,
    "stream_deal_settlement": _run_settlement,
}


def _read_table_stream(spark, base_dir, table):
    (base_dir / table).mkdir(exist_ok=True)
    return spark.readStream.schema(schemas.BY_TABLE[table]).parquet(
        str(base_dir / table)
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_spec_with_out_of_order_data_and_replayed_batch(
    spark, store, tmp_path, odd_dir, name
):
    data = Dataset(spark, odd_dir)
    streams = []
    batches = {}
    for table in ("rates_current", "rates_predicted"):
        streams.append(_read_table_stream(spark, tmp_path, table))
        rows = pq.read_table(data.path(table))
        shuffled = rows.take(Random(name).sample(range(len(rows)), len(rows)))
        batches[table] = shuffled[: len(rows) // 2], shuffled[len(rows) // 2 :]

    def write_batch_and_run(batch_index):
        for table in batches:
            pq.write_table(
                batches[table][batch_index], tmp_path / table / f"{batch_index}.parquet"
            )
        return JOBS[name](store, data, *streams, Run.once(store, name))

    with stopping_at_change(1, after_it=True):
        write_batch_and_run(0)
    assert_same_table(
        write_batch_and_run(1).toArrow(), run_sql(spec_sql(name), odd_dir)
    )


def test_scores_match_spec_when_skewed_hours_are_split_into_bands(
    spark, store, odd_dir
):
    data = Dataset(spark, odd_dir)
    run = Run.once(store, "scoring")
    streams = [
        data.replay(table, batches=2) for table in ("rates_current", "rates_predicted")
    ]
    scores = _run_forecast_scoring(store, data, *streams, run, max_block_rows=1)
    assert_same_table(
        scores.toArrow(), run_sql(spec_sql("stream_forecast_errors"), odd_dir)
    )


def test_late_tick_merges_sessions_across_month_boundary(spark, store, tmp_path):
    ticks = _read_table_stream(spark, tmp_path, "rates_current")
    for batch_index, times in enumerate(
        [["02-29 23:30", "03-01 00:30"], ["03-01 00:00"]]
    ):
        rows = build_arrow_table(schemas.TICKS, [(time, "AAA") for time in times])
        pq.write_table(rows, tmp_path / "rates_current" / f"{batch_index}.parquet")
        session_rows = values(
            _run_quote_sessions(store, None, ticks, None, Run.once(store, "sessions"))
        )
        assert len(session_rows) == 2 - batch_index
    assert session_rows == [
        ("AAA", parse_timestamp("02-29 23:30"), parse_timestamp("03-01 00:30"), 3)
    ]


def test_running_alert_query_picks_up_new_daily_rates_and_currencies(
    spark, make, store, tmp_path
):
    queue = FolderQueue(spark, str(tmp_path / "queue"))
    table = aggregates.alert_table(store)
    run = Run(
        store.checkpoint("alerts"),
        "100 milliseconds",
        prepare=lambda batch: ticks_from_messages(batch, store.currencies.read()),
    )
    # Synthetic response whose quote converts to a rate of 2.
    message = make.messages(response("2024-03-02T10:00Z", AAA=0.5))
    query = aggregates.start_rate_alerts(
        queue.stream(run.checkpoint), store.daily.read, table, run
    )
    try:
        queue.publish(message)
        drain(query)
        store.currencies.append(make.traded("AAA"))
        store.daily.append(make.daily(("03-01", "AAA", 1)))
        queue.publish(message)
        drain(query)
    finally:
        query.stop()
    assert values(table.read(), "motion", "n_ticks") == [("up", 1)]
