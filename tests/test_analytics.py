"""Test analytics that have no SQL equivalent against brute-force pandas and NumPy references."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import numpy as np
import pandas as pd
import pytest

from ratemill.analytics.blocs import cluster_by_correlation
from ratemill.analytics.clipping import compute_clipped_means
from ratemill.analytics.factor import compute_market_factor
from ratemill.analytics.series import compute_smoothed_levels
from ratemill.analytics.sketches import (
    approx_distinct_ticks,
    approx_rate_quantiles,
    build_daily_sketches,
    estimate_distinct_counts,
    sketch_table,
)
from ratemill.quality.feed import approx_feed_delay
from ratemill.sources.dataset import Dataset
from ratemill.specs import spec_sql
from tests.support import as_pandas, parse_timestamp, run_sql, values, write_dataset


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory, spark):
    """Write a synthetic dataset of daily rates.

    It includes a chain of correlated currencies, uncorrelated currencies, a peg, short series,
    missing days and a data-entry outlier.
    """
    rng = np.random.default_rng(4)
    returns_by_code = {
        "PEG": np.zeros(40),
        "NEW": rng.normal(0, 0.01, 4),
        "ONE": np.zeros(1),
    }
    factor_a, factor_b = rng.normal(0, 0.01, (2, 40))
    for n, angle in enumerate(rng.permutation(np.linspace(0, 2, 9))):
        returns_by_code[f"C{n}"] = factor_a * np.cos(angle) + factor_b * np.sin(angle)
        returns_by_code[f"L{n}"] = rng.normal(0, 0.01, 40)
    rows = [
        (
            parse_timestamp("01-01") + timedelta(days=day),
            code,
            round(50 * np.exp(log_level), 8),
        )
        for code, log_returns in returns_by_code.items()
        for day, log_level in enumerate(log_returns.cumsum())
        if day == 0 or rng.random() > 0.05
    ]
    rows += [
        ("01-09 15:00", "C1", 5000),
        (None, "C2", 1),
        ("01-09", None, 1),
        ("01-09", "L1", 0),
    ]
    return write_dataset(tmp_path_factory.mktemp("market"), rates_daily=rows)


def _compute_returns(data_dir) -> pd.DataFrame:
    rates = as_pandas(run_sql(spec_sql("daily_rates"), data_dir))
    matrix = rates.pivot(index="rate_day", columns="currency", values="rate")
    matrix = matrix.set_axis(pd.to_datetime(matrix.index)).asfreq("D")
    log_returns = np.log(matrix / matrix.shift())
    return log_returns.where(log_returns.abs() <= 0.1)


@pytest.mark.parametrize(
    ("data", "tile_size"), [("market_dir", 4), ("medium_dir", 512)]
)
def test_clusters_match_connected_components_of_correlation_graph(
    request, spark, data, tile_size
):
    data_dir = request.getfixturevalue(data)
    correlation = _compute_returns(data_dir).corr(min_periods=5)
    codes = correlation.columns
    identity = np.eye(len(correlation), dtype=bool)
    adjacency = (correlation.to_numpy() >= 0.9) & ~identity
    reachability = np.linalg.matrix_power(adjacency | identity, len(codes))
    expected = [
        (code, min(codes[component]), component.sum(), neighbours.sum())
        for code, component, neighbours in zip(codes, reachability, adjacency)
    ]
    assert (
        any(size > degree + 1 for _, _, size, degree in expected)
        or data == "medium_dir"
    )
    clusters = cluster_by_correlation(
        Dataset(spark, data_dir).daily, tile_size=tile_size
    )
    assert values(clusters) == sorted(expected)


@pytest.mark.parametrize("data", ["market_dir", "medium_dir"])
def test_market_factor_matches_leading_singular_vector(request, spark, data):
    data_dir = request.getfixturevalue(data)
    returns = _compute_returns(data_dir).dropna(axis="columns", how="all")
    _, singular_values, vectors = np.linalg.svd(returns.fillna(0), full_matrices=False)
    factor = compute_market_factor(Dataset(spark, data_dir).daily)
    result = as_pandas(factor.toArrow()).set_index("currency").sort_index()
    assert result.n_returns.to_dict() == returns.count().to_dict()
    np.testing.assert_allclose(
        result.loading, vectors[0] * np.sign(vectors[0].sum()), atol=1e-8
    )
    explained_share = singular_values[0] ** 2 / (singular_values**2).sum()
    np.testing.assert_allclose(result.explained_share, explained_share)


def test_market_factor_is_null_for_constant_rates(make):
    daily = make.daily(("03-01", "AAA", 5), ("03-02", "AAA", 5))
    assert values(compute_market_factor(daily)) == [("AAA", 1, None, None)]


def _brute_force_sigma_clip(rates: list[Decimal]) -> tuple:
    retained, passes = [Fraction(rate) for rate in rates], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((rate - mean) ** 2 for rate in retained) / max(
            len(retained) - 1, 1
        )
        inliers = [rate for rate in retained if (rate - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return (
                len(rates),
                len(retained),
                passes,
                *map(float, (mean, min(retained), max(retained))),
            )
        retained, passes = inliers, passes + 1


@pytest.mark.parametrize("tail_values", [1, 3, 256])
def test_sigma_clipping_matches_exact_arithmetic(make, tail_values):
    rng = Random(8)
    rates_by_code = {
        "DEEP": [Decimal(rng.randrange(990, 1010)) / 100 for _ in range(90)]
        + [13, 99, 9999],
        "EDGE": [10] * 17 + [7, 13],
        "FLAT": [Decimal("0.00000001")] * 30,
        "LONG": [5000] * 60
        + [5000 + (-3) ** power for power in range(8)]
        + [4999, 5009],
        "ONE": [5],
        "WIDE": [Decimal("99999.99999999")] * 40 + [Decimal("0.00000001")] * 4,
    }
    for code in range(300):
        offsets = rng.choices([0, 0, 0, 0, 0, 1, 1, 1, 2, 4], k=rng.randrange(2, 40))
        rates_by_code[f"N{code}"] = [
            99_999 + Decimal(offset) / 10**8 for offset in offsets
        ]
    rows = [
        (parse_timestamp("00:00") + timedelta(minutes=minute), code, rate)
        for code, rates in rates_by_code.items()
        for minute, rate in enumerate(rates)
    ]
    ticks = make.ticks(
        *rows, *rows[:5], ("10:00", "ONE", 0), ("10:00", None, 1), (None, "ONE", 1)
    )
    result = [row[2:] for row in values(compute_clipped_means(ticks, tail_values))]
    expected = [
        _brute_force_sigma_clip(rates_by_code[code]) for code in sorted(rates_by_code)
    ]
    assert max(passes for _, _, passes, *_ in expected) >= 3
    np.testing.assert_allclose(result, expected, rtol=1e-12)


def test_smoothing_matches_pandas_ewm_across_segments(make):
    rates = [Random(hour).randrange(1, 90_000) for hour in range(1500)]
    rows = [
        (parse_timestamp("01-01") + timedelta(hours=2 * n), "AAA", rate)
        for n, rate in enumerate(rates)
    ]
    _, levels = zip(
        *values(
            compute_smoothed_levels(make.ticks(*rows)), "date_hour", "smoothed_rate"
        )
    )
    np.testing.assert_allclose(
        levels, pd.Series(rates).ewm(alpha=0.3, adjust=False).mean(), 1e-12
    )


def _assert_quantile(value, group: pd.Series, quantile: float):
    assert (group == value).any()
    assert (group < value).sum() <= (quantile + 0.002) * len(group) + 1
    assert (group <= value).sum() >= (quantile - 0.002) * len(group) - 1


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_rate_quantiles_are_within_rank_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    month_expr = "CAST(date_trunc('month', datetime) AS DATE) AS month_start"
    ticks = as_pandas(
        run_sql(f"SELECT *, {month_expr} FROM ({spec_sql('priced_ticks')})", data_dir)
    )
    groups = dict(iter(ticks.groupby(["currency", "month_start"]).rate))
    result = as_pandas(approx_rate_quantiles(spark, data_dir).toArrow())
    assert len(result) == len(groups)
    for row in result.itertuples():
        group = groups[row.currency, row.month_start]
        assert row.n_ticks == len(group)
        for value, quantile in [(row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)]:
            _assert_quantile(value, group, quantile)


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_delay_quantiles_are_within_rank_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    messages = as_pandas(run_sql(spec_sql("judged_messages"), data_dir)).dropna(
        subset="quote_time"
    )
    delays = (messages.msg_time - messages.quote_time) // pd.Timedelta(milliseconds=1)
    groups = dict(iter(delays.groupby(messages.msg_time.dt.date)))
    result = approx_feed_delay(spark, data_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        group = groups[row.msg_day]
        assert (row.n_messages, row.max_ms) == (len(group), group.max())
        for value, quantile in [
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ]:
            _assert_quantile(value, group, quantile)


def test_distinct_estimates_are_within_five_percent(spark, medium_dir):
    exact_counts = run_sql(
        """SELECT grain, CAST(date_trunc(nullif(grain, 'total'), datetime) AS DATE) AS period_start,
                  count(*) AS n_rows, count(DISTINCT (currency, datetime)) AS n_distinct
           FROM (SELECT *, unnest(['day', 'month', 'total']) AS grain FROM rates_current)
           WHERE currency IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL""",
        medium_dir,
    ).to_pylist()
    estimates = {
        row[:2]: row for row in approx_distinct_ticks(spark, medium_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for exact in exact_counts:
        estimate = estimates[exact["grain"], exact["period_start"]]
        assert estimate.n_rows == exact["n_rows"]
        assert abs(estimate.n_distinct - exact["n_distinct"]) <= max(
            2, 0.05 * exact["n_distinct"]
        )


def test_merges_sketches_appended_for_the_same_day(make, store):
    table = sketch_table(store)
    for times in (["10:00", "11:00"], ["11:00", "12:00"]):
        table.append(
            build_daily_sketches(make.ticks(*[(time, "AAA") for time in times]))
        )
    assert (
        values(estimate_distinct_counts(table.read()), "n_rows", "n_distinct")
        == [(4, 3)] * 3
    )
