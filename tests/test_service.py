"""Test the service end to end. All polls and responses are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratemill import schemas
from ratemill.cli import main
from ratemill.defaults import BACKFILL_DAYS, BACKFILL_END, QUEUE_CLOCK
from ratemill.feed.publish import messages_from_polls
from ratemill.functions.times import utc_now
from ratemill.maintenance.load import create_scratch_store
from ratemill.marts.deals import DEALS_VIEW
from ratemill.marts.hourly import HOURLY_VIEW
from ratemill.plans.cycle import run_cycle, trading_cycle
from ratemill.plans.service import Service, run_live_service
from ratemill.plans.sync import stored_marts
from ratemill.sources.dataset import Dataset
from ratemill.sources.queues import FolderQueue
from ratemill.sources.store import Store
from ratemill.specs import spec_sql
from ratemill.streaming.aggregates import close_table
from ratemill.streaming.monitor import feed_heartbeat_table
from tests.support import (
    build_arrow_table,
    assert_same_table,
    parse_timestamp,
    response,
    run_sql,
    stopping_at_change,
    values,
    write_dataset,
)


def test_rerunning_interrupted_cycle_appends_no_duplicates(spark, tmp_path, odd_dir):
    dataset = Dataset(spark, odd_dir)
    store = create_scratch_store(dataset)
    messages = dataset.replay("rate_messages", batches=2)

    def run_once():
        return run_cycle(
            store, messages, dataset.history, QUEUE_CLOCK, BACKFILL_END, BACKFILL_DAYS
        )

    with stopping_at_change(2, after_it=True):
        run_once()
    run_once()
    mart = run_once()
    forecasts = store.forecasts.read().toArrow()

    new_forecasts = [
        row for row in forecasts.to_pylist() if row["datetime"] == QUEUE_CLOCK
    ]
    assert {row["datetime_hour"] for row in new_forecasts} == {
        QUEUE_CLOCK + timedelta(minutes=30)
    }
    assert len(forecasts) == dataset.forecasts.count() + len(new_forecasts)
    assert [row["currency"] for row in new_forecasts].count("AAA") == 1
    backfilled_rates = run_sql(spec_sql("backfill_daily_rates"), odd_dir)
    assert store.daily.read().count() == dataset.daily.count() + len(backfilled_rates)

    pq.write_table(forecasts, tmp_path / "forecasts.parquet")
    expected_sql = f"""WITH rates_current AS ({spec_sql("stored_and_queued_ticks")}),
                        rates_predicted AS (FROM '{tmp_path}/forecasts.parquet')
                   FROM ({spec_sql("deals_mart")})"""
    assert_same_table(mart.toArrow(), run_sql(expected_sql, odd_dir))


def test_cycle_on_scratch_store_books_all_stored_and_queued_ticks(spark, undated_dir):
    fact_columns = [
        "date_hour",
        "currency_name",
        "prev_rate_fact",
        "rate_fact",
        "motion_fact",
    ]
    expected_sql = f"""WITH rates_current AS ({spec_sql("stored_and_queued_ticks")})
                   SELECT {", ".join(fact_columns)} FROM ({spec_sql("deals_mart")})"""
    mart = trading_cycle(spark, undated_dir)
    assert_same_table(
        mart.select(fact_columns).toArrow(), run_sql(expected_sql, undated_dir)
    )


def test_service_forecasts_hourly_from_polled_rates(spark, make, store, tmp_path):
    polls_dir = tmp_path / "polls"
    polls_dir.mkdir()
    messages = messages_from_polls(
        spark.readStream.schema(schemas.POLLS).parquet(str(polls_dir))
    )
    store.currencies.append(make.traded("AAA"))
    store.ticks.append(make.ticks(("09:10", "AAA", 2)))

    queue = FolderQueue(spark, str(tmp_path / "queue"))
    with Service(
        store, messages, queue, lambda: parse_timestamp("09:30"), "1 second"
    ) as service:
        poll = (1, "10:05", None, (parse_timestamp("10:05"), "RUB", [("AAA", 0.25)]))
        service.await_marts()
        pq.write_table(
            build_arrow_table(schemas.POLLS, [poll]), tmp_path / "poll.parquet"
        )
        (tmp_path / "poll.parquet").rename(polls_dir / "poll.parquet")
        service.catch_up()
        service.clock = lambda: parse_timestamp("10:30")
        service.await_marts()
        assert values(spark.table(DEALS_VIEW), "rate_fact", "rate_future") == [
            (2, 2),
            (4, 4),
        ]
        assert values(spark.table(HOURLY_VIEW), "rate") == [2] * 10 + [4]

        new_session_marts = stored_marts(Store(spark.newSession(), store.root)).filter(
            "hour(date_hour) = 10"
        )
        assert values(new_session_marts, "mart", "rate_future") == [
            ("deals", 4),
            ("hourly", 4),
        ]
    assert values(store.forecasts.read(), "datetime_hour") == [
        parse_timestamp("10:00"),
        parse_timestamp("11:00"),
    ]
    assert service.queries == []


def test_service_replay_reports_status_for_each_traded_currency(spark, small_dir):
    status = run_live_service(spark, small_dir).collect()
    traded_currencies = run_sql(spec_sql("booked_deals"), small_dir)[
        "currency_name"
    ].to_pylist()
    assert set(traded_currencies) <= {row.currency_name for row in status}
    assert max(row.deal_hour for row in status) > QUEUE_CLOCK
    assert any(row.rate_future is not None for row in status)


def test_cli_builds_deals_from_saved_responses(spark, store, tmp_path, capsys):
    data_dir = tmp_path / "dataset"
    polls_dir = tmp_path / "polls"
    snapshot_dir = tmp_path / "history" / "snapshot_date=2024-02-29"
    for folder in (data_dir, polls_dir, snapshot_dir):
        folder.mkdir(parents=True)
    write_dataset(data_dir, dim_currency=[(1, "AAA", False, 1)])
    (snapshot_dir / "day.json").write_text(response("2024-02-29", AAA=1))
    (polls_dir / "first.json").write_text(response("2024-03-01T10:10:00Z", AAA=0.5))
    (polls_dir / "second.json").write_text(response("2024-03-01T11:10:00Z", AAA=0.25))

    store_args = f"--store {store.root}"
    queue_args = f"--queue {tmp_path}/queue --once"
    for command in [
        f"load {store_args} {data_dir}",
        f"publish {store_args} {queue_args} --polls {polls_dir} --format json",
        f"ingest {store_args} {queue_args}",
        f"live closes {store_args} {queue_args}",
        f"backfill {store_args} --history {snapshot_dir.parent} --format json --days 1 --end 2024-03-01",
        f"forecast {store_args} --clock 2024-03-01T10:30",
        f"compact {store_args}",
        f"run deals_mart {store.root} --set units=10 --output {tmp_path}/deals",
    ]:
        main(command.split())
    deals = spark.read.parquet(f"{tmp_path}/deals")
    assert values(deals, "rate_fact", "rate_future", "profit_fact") == [
        (2, 2, None),
        (4, None, 0),
    ]
    assert values(close_table(store).read(), "rate") == [2, 4]

    query = f"SELECT count(*) AS n FROM {HOURLY_VIEW}"
    main(["sql", *store_args.split(), "--clock", "2024-03-01T11:30", query])
    assert "|36 |" in capsys.readouterr().out


def test_cli_polls_feed_and_applies_currency_list_updates(store, tmp_path):
    (tmp_path / "latest").write_text(response("2024-03-01T10:10:00Z", AAA=0.5, NEW=0.5))
    (tmp_path / "2024-02-29").write_text(response("2024-02-29", AAA=1, NEW=1))
    for scale in (1, 10):
        (tmp_path / f"{scale}.csv").write_text(
            f"id,currency,is_basic,scale\n1,AAA,false,{scale}"
        )

    store_args = f"--store {store.root}"
    queue_args = f"--queue {tmp_path}/queue --once"
    feed_url = tmp_path.as_uri()
    history_args = (
        f"--history {feed_url}/{{date}} --format web --days 0 --end 2024-02-29"
    )
    for command in [
        f"currencies {store_args} {tmp_path}/1.csv",
        f"publish {store_args} {queue_args} --polls {feed_url}/latest --format web",
        f"ingest {store_args} {queue_args} --distinct --quarantine",
        f"monitor {store_args} {queue_args}",
        f"backfill {store_args} {history_args}",
        f"currencies {store_args} {tmp_path}/10.csv --restate",
        f"onboard {store_args} --code NEW=100 --queue {tmp_path}/queue {history_args}",
        f"repair {store_args}",
    ]:
        main(command.split())
    assert values(store.ticks.read(), "rate") == [20, 200]
    assert values(store.daily.read(), "rate") == [10, 100]
    assert values(feed_heartbeat_table(store).read(), "n_messages", "n_late") == [
        (1, 1)
    ]


def test_report_on_store_defaults_to_current_time(make, store, capsys):
    store.currencies.append(make.traded("AAA"))
    store.ticks.append(make.ticks((utc_now() - timedelta(days=2), "AAA", 777)))
    main(["run", "hourly_rates_mart", store.root])
    assert "777.0" in capsys.readouterr().out


def test_readme_job_descriptions_match_cli(capsys):
    main(["jobs"])
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    jobs = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert jobs and not [
        name for name, summary in jobs if f"| `{name}` | {summary} |" not in readme
    ]


@pytest.mark.parametrize(
    "command", ["run nothing here", "run deals_mart here --set size=1"]
)
def test_cli_rejects_unknown_jobs_and_parameters(command):
    with pytest.raises(SystemExit):
        main(command.split())
