"""Test the physical plan properties that scalability depends on."""

from itertools import dropwhile, takewhile

import pytest

from ratemill.marts.deals import deals_mart
from ratemill.marts.hourly import hourly_close, hourly_mart_of_store, hourly_rates_mart
from ratemill.operators.closes import preaggregate_ticks
from ratemill.quality.ticks import rate_spikes, spikes
from ratemill.sources.dataset import Dataset
from ratemill.specs import spec_sql
from ratemill.trading.ledger import settled_deals
from ratemill.trading.risk import value_at_risk
from tests.support import assert_same_table, parse_timestamp, run_sql


@pytest.fixture
def plan_of(capsys):
    def get_plan_lines(df) -> list[str]:
        """Return the physical plan lines in bottom-up order, starting at the scan."""
        df.explain()
        return capsys.readouterr().out.strip().splitlines()[::-1]

    return get_plan_lines


def _spikes_in_crowded_hours(spark, folder):
    return spikes(Dataset(spark, folder).ticks, max_block_rows=4)


@pytest.mark.parametrize("job", [hourly_close, _spikes_in_crowded_hours])
def test_ticks_are_hash_aggregated_before_any_sort_or_shuffle(
    spark, odd_dir, plan_of, job
):
    plan = plan_of(job(spark, odd_dir))
    first = next(
        line for line in plan if "Agg" in line or "Sort" in line or " Exchange" in line
    )
    assert "HashAggregate" in first
    assert sum("FileScan" in line and "rate#" in line for line in plan) == 1


def test_ticks_are_shuffled_once_when_hours_are_within_size_limit(
    spark, odd_dir, plan_of
):
    plan = plan_of(rate_spikes(spark, odd_dir))
    before_window = takewhile(lambda line: "Window" not in line, plan)
    assert sum(" Exchange" in line for line in before_window) == 1


@pytest.mark.parametrize("job", [settled_deals, value_at_risk])
def test_ledger_reports_shuffle_hourly_rows_once(spark, odd_dir, plan_of, job):
    after_union = dropwhile(
        lambda line: "Union" not in line, plan_of(job(spark, odd_dir))
    )
    assert sum(" Exchange" in line for line in after_union) == 1


def test_preaggregation_reduces_hot_key_with_duplicates_to_one_row_per_hour(spark):
    offset_expr = "if(id % 3 = 0, 0, id % 86400)"
    ticks = spark.range(1_000_000).selectExpr(
        f"TIMESTAMP_NTZ '2024-03-01' + {offset_expr} * INTERVAL 1 SECOND AS datetime",
        "'HOT' AS currency",
        "CAST(30 + id % 1000 / 1000 AS decimal(13,8)) AS rate",
    )
    assert preaggregate_ticks(ticks).count() == 24


@pytest.mark.parametrize("job", [hourly_rates_mart, deals_mart, settled_deals])
def test_currency_list_too_large_to_broadcast_uses_shuffle_join(
    spark, odd_dir, plan_of, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = job(session, odd_dir)
    plan = plan_of(result)
    # The hourly mart always broadcasts the days with ticks, one entry per calendar day.
    assert sum("BroadcastExchange" in line for line in plan) == (
        job is hourly_rates_mart
    )
    assert not any("CartesianProduct" in line or "NestedLoop" in line for line in plan)
    assert_same_table(result.toArrow(), run_sql(spec_sql(job.__name__), odd_dir))


def test_hourly_mart_prunes_tick_partitions_outside_current_month(make, store):
    store.ticks.append(make.ticks(("01-31 10:00", "AAA", 1), ("03-01 10:00", "AAA", 1)))
    (file,) = hourly_mart_of_store(store, parse_timestamp("03-01 12:30")).inputFiles()
    assert "2024-03-01" in file
    assert hourly_rates_mart(
        store.spark, store.root, parse_timestamp("03-01 12:30")
    ).inputFiles() == [file]
