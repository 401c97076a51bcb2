"""Integration tests that run jobs against an embedded database."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from ratemill.feed.backfill import backfill
from ratemill.maintenance.load import load_tables
from ratemill.sources.database import SETTINGS_PREFIX, Database
from ratemill.sources.store import DatabaseStore
from ratemill.sources.table import Step
from ratemill.streaming.ingest import ingest_batch
from tests.support import assert_same_rows, parse_timestamp, response, values


@pytest.fixture
def store(spark, make, tmp_path):
    table_names = {"rates_current": "fx.ticks"}
    store = DatabaseStore(spark, str(tmp_path), Database.of_session(spark), table_names)
    for table in (store.ticks, store.daily, store.forecasts, store.currencies):
        table.create()
    store.currencies.append(make.traded("AAA"))
    return store


def test_reads_session_config_and_hides_password_in_repr(spark):
    session = spark.newSession()
    # Dummy URL and password.
    session.conf.set(f"{SETTINGS_PREFIX}url", "jdbc:postgresql://db.example/rates")
    session.conf.set(f"{SETTINGS_PREFIX}password", "not-a-secret")
    database = Database.of_session(session)
    assert database.options["password"] == "not-a-secret"
    assert "not-a-secret" not in repr(database)


def test_valid_rows_round_trip_and_oversized_values_are_quarantined(make, store):
    ticks = make.ticks(
        ("1999-12-31 23:59:59.999999", "A  ", "99999.99999999"),
        ("03-31 02:30", "𝔸𝔸𝔸", "-0.00000001"),
        ("03-31 02:30", "𝔸𝔸𝔸", "-0.00000001"),
        ("03-31 03:00", "", 0),
        (None, None, None),
    )
    load_tables(store, {"rates_current": ticks.union(make.ticks(("10:00", "LONG", 1)))})
    assert_same_rows(store.ticks.read(), ticks)
    assert store.ticks.read().rdd.getNumPartitions() == store.database.connections
    assert store.ticks.read_periods({date(2024, 3, 31), None}).count() == 4
    assert values(store.set_aside("rates_current").read(), "currency") == ["LONG"]


def test_ingest_and_backfill_are_idempotent(make, store):
    payload = response("2024-03-01", AAA=0.5)
    currencies = store.currencies.read()
    for _ in range(2):
        ingest_batch(
            make.messages(payload, payload), currencies, store.ticks, Step("stream", 4)
        )
        history = make.history(("03-01", payload), ("03-01", payload))
        backfill(store.daily, history, currencies, date(2024, 3, 1), 0)
    assert (
        values(store.ticks.read(), "rate")
        == values(store.daily.read(), "rate")
        == [2, 2]
    )


def test_task_retries_after_commit_do_not_duplicate_rows(make, store, monkeypatch):
    save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda *a, **k: [save(*a, **k) for _ in range(2)]
    )
    store.ticks.append(make.ticks(("10:00", "AAA", 2), ("10:00", "AAA", 2)))
    assert values(store.ticks.read(), "rate") == [2, 2]
