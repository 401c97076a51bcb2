"""Compare the parallel operators with their single-task reference implementations."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, lag, lead

from ratemill.operators.closes import bar_aggregates, preaggregate_ticks
from ratemill.operators.components import component_roots
from ratemill.operators.difference import row_difference
from ratemill.operators.ordered import with_lag_lead, with_running_aggregate
from ratemill.sources.dataset import Dataset
from ratemill.trading.known_forecasts import with_known_forecast
from tests.support import assert_same_rows, parse_timestamp, values


@pytest.fixture(scope="module")
def series(make):
    rng = Random(3)
    positions = rng.sample(range(-300, 300), 250)
    rows = [(rng.choice("aaab"), n, rng.choice([None, 1, 2, 5, 9])) for n in positions]
    rows += [(None, 7, 3), (None, 90, 4), ("a", None, 8), ("lone", 0, 1)]
    return make.frame("key string, position bigint, value bigint", rows)


@pytest.mark.parametrize("block_sizes", [[1], [7], [1000], [1, 8], [7, 49, 98]])
@pytest.mark.parametrize("where", [None, "value > prev_value AND value > next_value"])
def test_with_lag_lead_matches_window_functions(series, block_sizes, where):
    window = Window.partitionBy("key").orderBy(asc_nulls_last("position"))
    expected = series.withColumns(
        {
            "prev_value": lag("value").over(window),
            "next_value": lead("value").over(window),
        }
    )
    blocks = [floor(col("position") / size) for size in block_sizes]
    actual = with_lag_lead(
        series, ["key"], blocks, ["position"], ["value"], ["value"], where
    )
    assert_same_rows(actual, expected.filter(where or "true"))


def test_with_lag_lead_treats_duplicates_as_adjacent_rows(make):
    df = make.frame("key string, position bigint", [("a", 1)] * 3 + [("a", 2)] * 2)
    actual = with_lag_lead(df, ["key"], [col("position")], ["position"], ["position"])
    assert values(actual, "position", "prev_position") == [
        (1, None),
        (1, 1),
        (1, 1),
        (2, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("combine", [F.sum, F.max])
@pytest.mark.parametrize("block_bits", [(3,), (2, 5)])
def test_running_aggregate_matches_unpartitioned_window(series, combine, block_bits):
    df = series.filter("position IS NOT NULL")
    window = Window.orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        with_running_aggregate(df, "before", combine, "value", "position", block_bits),
        df.withColumn("before", combine("value").over(window)),
    )


def test_bar_aggregates_break_ties_by_rate_over_wide_range(make):
    rates = {
        "10:00": [5, 900, None],
        "10:30": [2, 4000],
        "10:45": [2],
        "10:59": [None, 7, 70],
    }
    ticks = make.ticks(*[(time, "AAA", rate) for time in rates for rate in rates[time]])
    bar = preaggregate_ticks(ticks).agg(*bar_aggregates()).first()
    assert (bar.first_rate, bar.rate, bar.n_ticks) == (900, 70, 9)
    assert (bar.high_rate, bar.high_time) == (4000, parse_timestamp("10:30"))


def test_component_roots_resolves_long_chain(make):
    nodes = Random(5).sample(range(100), 60)
    edges = [*zip(nodes, nodes[1:]), (201, 200), (200, 201), (300, 300)]
    roots = dict(values(component_roots(make.frame("a int, b int", edges))))
    assert roots == {node: min(nodes) for node in nodes if node != min(nodes)} | {
        201: 200
    }


def test_row_difference_counts_duplicates_and_is_null_safe(make):
    before = make.frame("a string", [("x",)] * 3 + [(None,), ("y",)])
    after = make.frame("a string", [("x",), (None,), (None,), ("y",)])
    assert (
        values(row_difference(before, after))
        == [(None, "added")] + [("x", "removed")] * 2
    )


def test_row_difference_handles_large_duplicate_counts(spark):
    duplicates = spark.range(200_000).selectExpr("1 AS a")
    assert row_difference(duplicates.limit(5), duplicates).count() == 199_995


def test_salting_skewed_hours_preserves_forecasts(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    assert_same_rows(
        with_known_forecast(dataset.ticks, dataset.forecasts, ticks_per_lane=2),
        with_known_forecast(dataset.ticks, dataset.forecasts),
    )
