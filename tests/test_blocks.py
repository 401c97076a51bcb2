"""Tests for blockwise tick processing with skewed timestamps."""

import pytest

from ratemill.analytics.daily import realised_volatility, time_weighted_rates
from ratemill.operators.blocks import distinct_ticks
from ratemill.quality.ticks import daily_coverage, spikes, stale_runs
from ratemill.sources.dataset import Dataset
from ratemill.specs import spec_sql
from tests.support import assert_same_table, parse_timestamp, run_sql, values

BLOCKWISE_TRANSFORMS = {
    "daily_volatility": realised_volatility,
    "rate_spikes": spikes,
    "stale_rate_runs": stale_runs,
    "tick_coverage_daily": daily_coverage,
    "time_weighted_daily_rate": time_weighted_rates,
}


@pytest.mark.parametrize("name", BLOCKWISE_TRANSFORMS)
def test_results_match_sql_spec_with_mixed_block_granularity(spark, undated_dir, name):
    result = BLOCKWISE_TRANSFORMS[name](
        Dataset(spark, undated_dir).ticks, max_block_rows=4
    )
    assert_same_table(result.toArrow(), run_sql(spec_sql(name), undated_dir))


def test_splits_only_skewed_hours_and_minutes_per_currency(make):
    sparse_hour = ["09:00:01", "09:30:02"]
    sparse_minutes = ["10:00:01", "10:00:02", "10:01:03"]
    skewed_minute = ["10:02:04.1", "10:02:04.2", "10:02:05"]
    ticks = make.ticks(
        *[(time, "AAA", 1) for time in sparse_hour + sparse_minutes + skewed_minute]
    )
    sparse_currency_ticks = make.ticks(("10:02:04", "BBB", 1), ("10:40", "BBB", 1))
    blocked_ticks = distinct_ticks(ticks.union(sparse_currency_ticks), max_rows=2)
    assert values(blocked_ticks.groupBy("currency", "block").count()) == [
        ("AAA", parse_timestamp("09:00"), 2),
        ("AAA", parse_timestamp("10:00"), 2),
        ("AAA", parse_timestamp("10:01"), 1),
        ("AAA", parse_timestamp("10:02:04"), 2),
        ("AAA", parse_timestamp("10:02:05"), 1),
        ("BBB", parse_timestamp("10:00"), 2),
    ]
