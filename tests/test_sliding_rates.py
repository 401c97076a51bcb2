"""Test that each 15-minute bucket feeds four sliding windows without being shuffled four times."""

from datetime import timedelta

from ratemill.sources.dataset import Dataset
from ratemill.sources.table import Step
from ratemill.specs import spec_sql
from ratemill.streaming.aggregates import start_sliding_rates, window_table
from ratemill.streaming.runner import Run
from tests.support import (
    assert_same_table,
    parse_timestamp,
    run_sql,
    stages_run,
    write_dataset,
)


class _SingleBatchRun:
    """Stub for ``Run`` that processes all rows as one batch in the calling thread."""

    def start(self, df, process_batch):
        process_batch(df, Step("one batch"))


def test_shuffle_row_count_stays_close_to_window_count(spark, make, store):
    times = [parse_timestamp("00:00") + timedelta(minutes=15 * n) for n in range(200)]
    ticks = make.ticks(*[(time, "AAA", 1) for time in times])
    table = window_table(store)
    with stages_run(spark) as stages:
        start_sliding_rates(ticks, table, _SingleBatchRun())
    assert table.read().count() == len(times) + 3
    assert max(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(times)


def test_handles_null_duplicate_and_late_ticks_around_midnight(spark, store, tmp_path):
    on_time = [
        ("03-30 23:20", "AAA", 1),
        ("03-30 23:20", "AAA", 1),
        ("03-31 02:10", "", 5),
    ]
    invalid = [(None, "AAA", 1), ("03-31 00:00", None, 1), ("03-31 00:00", "AAA", None)]
    late = [
        ("03-31 00:00", "AAA", 4),
        ("03-31 00:00", "AAA", 0),
        ("03-31 02:10", "", 5),
    ]
    data_dir = write_dataset(tmp_path, rates_current=on_time + invalid + late)
    ticks = Dataset(spark, data_dir).replay("rates_current")
    table = window_table(store)
    start_sliding_rates(ticks, table, Run.once(store, "windows")).awaitTermination()
    expected = run_sql(spec_sql("stream_sliding_rates"), data_dir)
    assert_same_table(table.read().drop("total_points").toArrow(), expected)
    assert len(expected) == 11
