"""Test that scoring reads both input streams once, even with null or duplicate rows."""

import pytest

from ratemill.operators.blocks import MAX_BLOCK_ROWS
from ratemill.sources.dataset import Dataset
from ratemill.streaming import forecast_errors
from ratemill.streaming.runner import Run
from tests.support import parse_timestamp, values, write_dataset

TICKS = [
    ("10:00", "AAA", 1),
    ("10:45", "AAA", 4),
    (None, "AAA", 1),
    ("10:00", None, 1),
    ("10:00", "AAA", None),
    ("10:00", "AAA", 0),
    ("10:00", "AAA", 1),
    ("11:00", "AAA", 7),
]
FORECASTS = [
    ("09:00", "AAA", 3, "10:00"),
    (None, "AAA", 3, "10:00"),
    ("09:00", None, 3, "10:00"),
    ("09:00", "AAA", None, "10:00"),
    ("09:00", "AAA", 3, None),
    ("09:00", "AAA", 3, "10:00"),
    ("09:00", "AAA", 5, "10:30"),
]


@pytest.mark.parametrize("max_block_rows", [MAX_BLOCK_ROWS, 1])
def test_scoring_handles_nulls_and_duplicates_in_one_pass(
    spark, store, tmp_path, max_block_rows
):
    dataset = Dataset(
        spark, write_dataset(tmp_path, rates_current=TICKS, rates_predicted=FORECASTS)
    )
    streams = [
        dataset.replay(table, batches=2)
        for table in ("rates_current", "rates_predicted")
    ]
    scores = forecast_errors.score_table(store)
    seen_ticks = forecast_errors.seen_ticks_table(store)
    run = Run.once(store, "scoring")
    query = forecast_errors.start_scoring(
        *streams, scores, seen_ticks, run, max_block_rows
    )
    query.awaitTermination()

    columns = "target_time", "n_ticks", "mean_abs_error", "max_abs_error"
    assert values(forecast_errors.read_scores(scores), *columns) == [
        (parse_timestamp("10:00"), 3, pytest.approx(5 / 3), 2),
        (parse_timestamp("10:30"), 2, 1.5, 2),
    ]
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(
        TICKS + FORECASTS
    )
