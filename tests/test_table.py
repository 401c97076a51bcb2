from dataclasses import replace
from datetime import date
from pathlib import Path
from shutil import copytree

import pytest

from ratemill.session import map_concurrently
from ratemill.sources.dataset import Dataset
from ratemill.sources.scratch import materialize, materialized, shared_folder
from ratemill.sources.table import ConcurrentModificationError, Step
from ratemill.streaming.runner import Run
from tests.support import values

FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def ticks(make, store):
    store.ticks.append(
        make.ticks(("03-01 10:00", "A", 1), ("03-02 10:00", "A", 2), (None, "A", 3))
    )
    return store.ticks


def test_read_periods_prunes_other_partitions(ticks):
    assert values(ticks.read_periods({SECOND, None}), "rate") == [2, 3]
    assert len(ticks.read_periods({SECOND}).inputFiles()) == 1


def test_read_around_filters_to_lookup_time_range_per_day(make, ticks):
    ticks.append(
        make.ticks(("09:59:59.999999", "A", 4), ("10:05", "B", 5), ("10:11", "A", 6))
    )
    lookup_ticks = make.ticks(
        ("10:00", "A"), ("10:10", "A"), ("03-02 09:00", "A"), (None, "A")
    )
    assert values(ticks.read_around(lookup_ticks), "rate") == [1, 5]
    assert ticks.read_around(make.ticks()).isEmpty()


def test_replace_preserves_other_partitions_and_existing_snapshots(make, ticks):
    snapshot = ticks.read()
    replaced = ticks.folders({FIRST})
    ticks.replace(replaced, make.ticks(("03-01 11:00", "A", 9)))
    assert values(ticks.read(), "rate") == [2, 3, 9]
    assert values(snapshot, "rate") == [1, 2, 3]
    assert ticks.unused_paths() == [
        f"{ticks.path}/_versions/1.json",
        f"{ticks.path}/{replaced[0]}",
    ]


def test_table_works_without_unused_paths(make, ticks, tmp_path):
    ticks.replace(ticks.folders({FIRST}))

    def ignore_unused(folder, names):
        return [name for name in names if f"{folder}/{name}" in ticks.unused_paths()]

    table_copy = replace(ticks, path=str(tmp_path / "copy"))
    copytree(ticks.path, table_copy.path, ignore=ignore_unused)
    table_copy.append(make.ticks(("10:00", "A", 4)))
    assert values(table_copy.read(), "rate") == [2, 3, 4]
    assert table_copy.version().number == 3


def test_append_is_idempotent_per_step(make, ticks):
    for step in (
        Step("job", 0),
        Step("job", 1),
        Step("job", 1),
        Step("job", 0),
        Step("other", 0),
    ):
        ticks.append(make.ticks(("10:00", "A", 7)), step)
    assert values(ticks.read(), "rate").count(7) == 3


def test_failed_write_leaves_table_unchanged(ticks):
    failing = ticks.read().selectExpr(
        "* EXCEPT (currency)", "string(raise_error('x')) AS currency"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        ticks.replace(ticks.folders(), failing)
    assert values(ticks.read(), "rate") == [1, 2, 3]


def test_replacing_same_folders_twice_raises_conflict(ticks):
    folders = ticks.folders({FIRST})
    ticks.replace(folders)
    with pytest.raises(ConcurrentModificationError):
        ticks.replace(folders)


def test_concurrent_appends_are_all_committed(spark, make, store):
    map_concurrently(
        spark, lambda n: store.ticks.append(make.ticks(("10:00", "A", n))), range(6)
    )
    assert values(store.ticks.read(), "rate") == list(range(6))


def test_pack_compacts_fragmented_partition_once_and_preserves_rows(make, ticks):
    for _ in range(2):
        ticks.append(make.ticks(("03-01 10:00", "A", 1)))
    other_folders = ticks.folders({SECOND, None})
    ticks.pack(max_appended=2)
    compacted_folders = ticks.folders({FIRST})
    ticks.pack(max_appended=0)
    assert len(compacted_folders) == 1 and ticks.folders({FIRST}) == compacted_folders
    assert len(other_folders) == 2 and values(ticks.read(), "rate") == [1, 1, 1, 2, 3]


def test_rejects_schema_mismatch(make, store):
    store.ticks.create()
    with pytest.raises(ValueError, match="expected the columns"):
        store.ticks.append(
            make.ticks().selectExpr("* EXCEPT (rate)", "double(rate) AS rate")
        )
    with pytest.raises(ValueError, match="holds"):
        store.ticks.with_columns("note string").create()


def test_store_is_readable_as_dataset(spark, store, ticks):
    assert values(Dataset(spark, store.root).ticks, "rate") == [1, 2, 3]


@pytest.mark.parametrize("n_files", [1, 4])
def test_replay_delivers_all_rows_in_at_least_three_batches(
    spark, make, tmp_path, n_files
):
    dataset = Dataset(spark, str(tmp_path))
    batches = []
    df = make.ticks(*[("10:00", "A", rate) for rate in range(8)]).coalesce(1)
    df.write.option("maxRecordsPerFile", 8 // n_files).parquet(
        dataset.path("rates_current")
    )
    run = Run(str(tmp_path / "checkpoint"), cadence=None)
    stream = dataset.replay("rates_current")
    run.start(
        stream, lambda batch, _: batches.append(values(batch, "rate"))
    ).awaitTermination()
    assert len(batches) >= 3 and sorted(sum(batches, [])) == list(range(8))


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert Path(shared_folder(spark)).name in file


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3, numPartitions=1)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file.exists()
    assert not file.parent.parent.exists() and file.parent.parent.parent.exists()
