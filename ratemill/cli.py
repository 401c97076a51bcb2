"""Run the exchange-rate service's jobs and reports. Times are UTC, e.g. 2024-03-31T12:30."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill import schemas
from ratemill.catalog import discover_dataset_jobs
from ratemill.defaults import TRIGGER_INTERVAL
from ratemill.feed.backfill import backfill
from ratemill.feed.publish import messages_from_polls
from ratemill.feed.screen import quarantine_table, ticks_from_messages
from ratemill.functions.times import month_before, utc_now
from ratemill.maintenance.compact import compact
from ratemill.maintenance.export import export_marts
from ratemill.maintenance.load import load_dataset
from ratemill.maintenance.onboard import onboard
from ratemill.maintenance.repair import removed_ticks_table, repair_ticks
from ratemill.maintenance.restate import edit_currency_list, replace_currency_list
from ratemill.maintenance.retire import retire
from ratemill.marts.views import publish_marts
from ratemill.plans.cycle import forecast_store, run_cycle
from ratemill.plans.service import Service, start_publisher
from ratemill.plans.sync import sync_marts
from ratemill.session import start_session
from ratemill.sources.database import Database
from ratemill.sources.dataset import Dataset
from ratemill.sources.landing import read_saved_history, stream_saved_responses
from ratemill.sources.queues import (
    FolderQueue,
    KafkaQueue,
    Queue,
    StartPosition,
    stream_files,
)
from ratemill.sources.store import DatabaseStore, Store
from ratemill.sources.web import WebFeed
from ratemill.streaming import aggregates, sessions
from ratemill.streaming.ingest import start_distinct_ingest, start_ingest
from ratemill.streaming.monitor import feed_heartbeat_table, start_feed_pulse
from ratemill.streaming.runner import Run


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_PARAMETER_TYPES = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    str: str,
}
_LIVE_TABLES = {
    "closes": lambda ticks, store, run: aggregates.start_hourly_closes(
        ticks, aggregates.close_table(store), run
    ),
    "windows": lambda ticks, store, run: aggregates.start_sliding_rates(
        ticks, aggregates.window_table(store), run
    ),
    "alerts": lambda ticks, store, run: aggregates.start_rate_alerts(
        ticks, store.daily.read, aggregates.alert_table(store), run
    ),
    "sessions": lambda ticks, store, run: sessions.start_sessions(
        ticks, sessions.session_table(store), run
    ),
}
_KEY_VALUE_ARG_OPTIONS = {
    "type": _parse_setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "job": {"help": "a name that the command 'jobs' lists"},
    "dataset": {"help": "folder with one <table>.parquet per table"},
    "source": {"help": "a dataset's folder, or the root of a store"},
    "figures": {"choices": list(_LIVE_TABLES), "help": "which table to keep current"},
    "query": {"help": "SQL over the views hourly_rates_mart and deals_mart"},
    "list": {"help": "CSV file with the header id,currency,is_basic,scale"},
    "table": {"help": "name of a stored table, such as rates_daily"},
    "--store": {"required": True, "help": "root folder of the stored tables"},
    "--database": {
        "action": "store_true",
        "help": "the four tables are in the database",
    },
    "--rename": {
        **_KEY_VALUE_ARG_OPTIONS,
        "help": "what the database calls one of the four tables",
    },
    "--set": {
        **_KEY_VALUE_ARG_OPTIONS,
        "help": "a parameter of the job, such as clock=2024-03-31T12:30",
    },
    "--code": {
        **_KEY_VALUE_ARG_OPTIONS,
        "required": True,
        "help": "a code and its scale, such as XKT=100",
    },
    "--queue": {
        "required": True,
        "help": "the queue's folder, or its topic if --kafka is given",
    },
    "--kafka": {
        **_KEY_VALUE_ARG_OPTIONS,
        "help": "an option of Spark's Kafka connector",
    },
    "--polls": {
        "required": True,
        "help": "folder or address from which the latest rates come",
    },
    "--history": {
        "required": True,
        "help": "folder or address, with {date}, of past days' rates",
    },
    "--format": {
        "choices": ["parquet", "json", "web"],
        "default": "parquet",
        "help": "a folder of tables (default), a folder of saved responses, or the web API",
    },
    "--days": {
        "required": True,
        "type": int,
        "help": "how many days to go back from --end",
    },
    "--end": {
        "type": date.fromisoformat,
        "help": "last day to backfill (default: today)",
    },
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "a day (default: all)",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the present moment (default: now)",
    },
    "--cadence": {
        "default": TRIGGER_INTERVAL,
        "help": "how often to look for input (%(default)s)",
    },
    "--once": {"action": "store_true", "help": "work off what is there, then stop"},
    "--start": {
        "choices": list(StartPosition),
        "default": StartPosition.EARLIEST,
        "help": "on the first run",
    },
    "--restate": {
        "action": "store_true",
        "help": "bring the stored rates to edited scales",
    },
    "--distinct": {
        "action": "store_true",
        "help": "store a tick once however often it is sent",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "keep rejected messages in the store",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: show the first rows)"
    },
}


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    if args.database:
        return DatabaseStore(
            spark, args.store, Database.of_session(spark), dict(args.rename)
        )
    return Store(spark, args.store)


def _open_queue(spark: SparkSession, args: Namespace) -> Queue:
    if args.kafka:
        return KafkaQueue(spark, args.queue, dict(args.kafka))
    return FolderQueue(spark, args.queue)


def _stream_poll_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "web":
        return WebFeed.of_session(spark).poll(args.polls)
    if args.format == "json":
        return stream_saved_responses(spark, args.polls)
    return messages_from_polls(stream_files(spark, args.polls, schemas.POLLS))


def _read_history(spark: SparkSession, args: Namespace, end: date) -> DataFrame:
    if args.format == "web":
        return WebFeed.of_session(spark).history(args.history, end, args.days)
    if args.format == "json":
        return read_saved_history(spark, args.history)
    return spark.read.schema(schemas.HISTORY).parquet(args.history)


def _streaming_run(store: Store, job_name: str, args: Namespace) -> Run:
    return Run(store.checkpoint(job_name), None if args.once else args.cadence)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    """Run a job or report on a dataset or store without modifying it."""
    job = discover_dataset_jobs()[args.job]
    parameters = {}
    if Store(spark, args.source).exists():
        time_defaults = {
            "clock": args.clock,
            "end": args.clock.date(),
            "through": args.clock.date(),
        }
        job_parameters = inspect.signature(job).parameters
        parameters = {
            name: value
            for name, value in time_defaults.items()
            if name in job_parameters
        }
    _output_result(job(spark, args.source, **(parameters | args.parameters)), args)


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Create the stored tables and load a dataset into them."""
    load_dataset(_open_store(spark, args), Dataset(spark, args.dataset))


def _cmd_currencies(spark: SparkSession, args: Namespace) -> None:
    """Replace the store's currency list with the contents of a CSV file."""
    store = Store(spark, args.store)
    reader = spark.read.schema(schemas.CURRENCIES)
    new_currencies = reader.csv(
        args.list, header=True, enforceSchema=False, mode="FAILFAST"
    )
    if args.restate:
        edit_currency_list(store, new_currencies, args.clock)
    else:
        replace_currency_list(store, new_currencies)


def _cmd_onboard(spark: SparkSession, args: Namespace) -> None:
    """Add traded currencies and backfill them from the queue and historical responses."""
    end = args.end or utc_now().date()
    code_scales = [(code, int(scale)) for code, scale in args.code]
    new_currencies = spark.createDataFrame(code_scales, "currency string, scale int")
    messages = _open_queue(spark, args).read()
    history = _read_history(spark, args, end)
    onboard(Store(spark, args.store), new_currencies, messages, history, end, args.days)


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Poll the feed, or watch a directory of poll results, and publish to the queue."""
    run = _streaming_run(Store(spark, args.store), "publish", args)
    start_publisher(
        _stream_poll_messages(spark, args), _open_queue(spark, args), run
    ).awaitTermination()


def _cmd_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest queue messages into the ticks table."""
    store = _open_store(spark, args)
    run = _streaming_run(store, "ingest", args)
    messages = _open_queue(spark, args).stream(run.checkpoint, args.start)
    quarantine = quarantine_table(store) if args.quarantine else None
    start_query = start_distinct_ingest if args.distinct else start_ingest
    start_query(
        messages, store.currencies.read, store.ticks, run, quarantine
    ).awaitTermination()


def _cmd_live(spark: SparkSession, args: Namespace) -> None:
    """Stream from the queue into a table of closes, sliding windows, alerts or sessions."""
    store = _open_store(spark, args)
    run = _streaming_run(store, args.figures, args)
    messages = _open_queue(spark, args).stream(run.checkpoint, args.start)
    tick_run = replace(
        run, prepare=lambda df: ticks_from_messages(df, store.currencies.read())
    )
    _LIVE_TABLES[args.figures](messages, store, tick_run).awaitTermination()


def _cmd_monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream from the queue into a table of feed health metrics per five-minute window."""
    store = Store(spark, args.store)
    run = _streaming_run(store, "monitor", args)
    messages = _open_queue(spark, args).stream(run.checkpoint, args.start)
    start_feed_pulse(messages, feed_heartbeat_table(store), run).awaitTermination()


def _cmd_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill daily rates for a date range from historical responses."""
    store = _open_store(spark, args)
    end = args.end or utc_now().date()
    backfill(
        store.daily,
        _read_history(spark, args, end),
        store.currencies.read(),
        end,
        args.days,
    )


def _cmd_forecast(spark: SparkSession, args: Namespace) -> None:
    """Train on the last month and append the forecasts for the next hour."""
    forecast_store(_open_store(spark, args), args.clock)


def _cmd_cycle(spark: SparkSession, args: Namespace) -> None:
    """Ingest, backfill and forecast once, then output the deals."""
    store = _open_store(spark, args)
    end = args.end or args.clock.date()
    messages = _open_queue(spark, args).stream(store.checkpoint("ingest"))
    history = _read_history(spark, args, end)
    _output_result(
        run_cycle(store, messages, history, args.clock, end, args.days), args
    )


def _cmd_serve(spark: SparkSession, args: Namespace) -> None:
    """Publish and ingest continuously, and forecast every hour."""
    store = _open_store(spark, args)
    messages = _stream_poll_messages(spark, args)
    with Service(store, messages, _open_queue(spark, args), utc_now, args.cadence):
        spark.streams.awaitAnyTermination()


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Query the marts."""
    publish_marts(_open_store(spark, args), args.clock)
    _output_result(spark.sql(args.query), args)


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Export both marts to the database for dashboards."""
    export_marts(_open_store(spark, args), Database.of_session(spark), args.clock)


def _cmd_sync(spark: SparkSession, args: Namespace) -> None:
    """Refresh both materialized marts in the store."""
    sync_marts(Store(spark, args.store), args.clock)


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate daily tick partitions and compact their small files."""
    compact(Store(spark, args.store).ticks, args.day)


def _cmd_repair(spark: SparkSession, args: Namespace) -> None:
    """Fix currency codes in stored ticks and quarantine invalid, duplicate and mistyped ticks."""
    store = Store(spark, args.store)
    repair_ticks(store.ticks, store.currencies.read(), removed_ticks_table(store))


def _cmd_retire(spark: SparkSession, args: Namespace) -> None:
    """Archive ticks older than the hourly mart's one-month window."""
    store = Store(spark, args.store)
    retention_cutoff = month_before(args.clock)
    retire(
        store.ticks,
        store.ticks.sibling("archive"),
        store.daily,
        retention_cutoff.date(),
    )


def _cmd_unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories and version files that a stored table no longer uses."""
    for path in Store(spark, args.store).table(args.table, schema="").unused_paths():
        print(path)


_TABLE_FLAGS = "--store --database --rename"
_QUEUE_FLAGS = "--queue --kafka"
_HISTORY_FLAGS = "--history --format --days --end"
_COMMANDS = {
    "run": (_cmd_run, "job source --set --output"),
    "load": (_cmd_load, f"{_TABLE_FLAGS} dataset"),
    "currencies": (_cmd_currencies, "--store list --restate --clock"),
    "onboard": (_cmd_onboard, f"--store --code {_QUEUE_FLAGS} {_HISTORY_FLAGS}"),
    "publish": (
        _cmd_publish,
        f"--store --polls --format {_QUEUE_FLAGS} --cadence --once",
    ),
    "ingest": (
        _cmd_ingest,
        f"{_TABLE_FLAGS} {_QUEUE_FLAGS} --start --cadence --once --distinct --quarantine",
    ),
    "live": (
        _cmd_live,
        f"figures {_TABLE_FLAGS} {_QUEUE_FLAGS} --start --cadence --once",
    ),
    "monitor": (_cmd_monitor, f"--store {_QUEUE_FLAGS} --start --cadence --once"),
    "backfill": (_cmd_backfill, f"{_TABLE_FLAGS} {_HISTORY_FLAGS}"),
    "forecast": (_cmd_forecast, f"{_TABLE_FLAGS} --clock"),
    "cycle": (
        _cmd_cycle,
        f"{_TABLE_FLAGS} {_QUEUE_FLAGS} {_HISTORY_FLAGS} --clock --output",
    ),
    "serve": (_cmd_serve, f"{_TABLE_FLAGS} --polls --format {_QUEUE_FLAGS} --cadence"),
    "sql": (_cmd_sql, f"{_TABLE_FLAGS} query --clock --output"),
    "export": (_cmd_export, f"{_TABLE_FLAGS} --clock"),
    "sync": (_cmd_sync, "--store --clock"),
    "compact": (_cmd_compact, "--store --day"),
    "repair": (_cmd_repair, "--store"),
    "retire": (_cmd_retire, "--store --clock"),
    "unused": (_cmd_unused, "--store table"),
}


def _parse_job_parameters(job_name: str, overrides: Sequence[tuple[str, str]]) -> dict:
    """Convert the ``--set`` values to the types declared in the job's signature."""
    if job_name not in discover_dataset_jobs():
        raise ValueError(
            f"no job is called {job_name!r}; the command 'jobs' lists them"
        )
    _, _, *optional_params = inspect.signature(
        discover_dataset_jobs()[job_name]
    ).parameters.values()
    types = {
        param.name: param.annotation
        for param in optional_params
        if param.annotation in _PARAMETER_TYPES
    }
    if not dict(overrides).keys() <= types.keys():
        raise ValueError(
            f"{job_name} takes only these parameters: {', '.join(types) or 'none'}"
        )
    return {key: _PARAMETER_TYPES[types[key]](text) for key, text in overrides}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ratemill", description=__doc__)
    parser.add_argument("--conf", **_KEY_VALUE_ARG_OPTIONS, help="a Spark setting")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("jobs", help="List the jobs and reports that 'run' takes.")
    for name, (handler, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_dataset_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        try:
            args.parameters = _parse_job_parameters(args.job, args.set)
        except ValueError as exc:
            parser.error(str(exc))
    if args.command == "ingest" and args.distinct and args.database:
        parser.error("--distinct works on a store's own tables, not on a database")
    args.clock = getattr(args, "clock", None) or utc_now()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratemill").setLevel(logging.INFO)
    args.handler(start_session(dict(args.conf)), args)
