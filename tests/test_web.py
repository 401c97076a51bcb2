"""Tests for the web feed. Local files stand in for its URLs; responses and keys are synthetic."""

from datetime import date
from io import BytesIO
from urllib.error import HTTPError

import pytest

from ratemill.feed.backfill import backfill
from ratemill.feed.screen import LoadStats
from ratemill.plans.service import start_publisher
from ratemill.sources import web
from ratemill.sources.queues import FolderQueue
from ratemill.streaming.runner import Run
from tests.support import parse_timestamp, response, values

URL = "https://feed.example/latest"


@pytest.fixture
def feed(spark):
    return web.WebFeed(spark, web.Client(first_pause_seconds=0), connections=2)


@pytest.mark.parametrize(
    ("answers", "body", "pauses"),
    [
        ([200], b"200", []),
        ([401], b"401", []),
        ([None, 429, 200], b"200", [1, 2]),
        ([500, 503, None], b"503", [1, 2]),
        ([None, None, None], None, [1, 2]),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, body, pauses):
    remaining_statuses = list(answers)
    sleep_calls = []

    def fake_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"X-key": "not-a-secret"}
        status = remaining_statuses.pop(0)
        if status is None:
            raise TimeoutError
        if status != 200:
            raise HTTPError(URL, status, "refused", {}, BytesIO(b"%d" % status))
        return BytesIO(b"200")

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    monkeypatch.setattr(web, "sleep", sleep_calls.append)
    assert web.Client({"x-key": "not-a-secret"}).get(URL) == body
    assert (remaining_statuses, sleep_calls) == ([], pauses)


def test_headers_are_read_from_session_config_and_hidden_from_repr(spark):
    session = spark.newSession()
    session.conf.set(f"{web.HEADERS_PREFIX}x-key", "not-a-secret")
    feed = web.WebFeed.of_session(session)
    assert feed.client.headers == {"x-key": "not-a-secret"}
    assert "not-a-secret" not in repr(feed)


def test_backfill_fetches_each_day_once_and_counts_failed_requests(
    make, store, feed, tmp_path
):
    for day in ("2024-02-27", "2024-02-28", "2024-03-01", "2024-03-02"):
        (tmp_path / day).write_text(response(day, AAA=0.5))
    history = feed.history(
        f"{tmp_path.as_uri()}/{{date}}", date(2024, 3, 1), days_back=2
    )
    (tmp_path / "2024-03-01").write_text("changed since")

    stats = backfill(
        store.daily, history, make.traded("AAA"), date(2024, 3, 1), days_back=2
    )
    assert stats == LoadStats(accepted=2, rejected_responses=1)
    assert values(store.daily.read(), "date") == [
        parse_timestamp("02-28"),
        parse_timestamp("03-01"),
    ]


def test_history_rejects_url_without_date_placeholder(feed):
    with pytest.raises(ValueError, match="where the day belongs"):
        feed.history(URL, date(2024, 3, 1), days_back=2)


def test_each_publisher_run_sends_response_unchanged(spark, store, feed, tmp_path):
    latest_path = tmp_path / "latest"
    queue = FolderQueue(spark, str(tmp_path / "queue"))
    payloads = [response("2024-03-01", AAA=0.5).encode(), b"\xff<html>"]
    for payload in payloads:
        latest_path.write_bytes(payload)
        polled_df = feed.poll(latest_path.as_uri())
        start_publisher(polled_df, queue, Run.once(store, "publish")).awaitTermination()
    assert values(queue.read(), "msg_offset", "msg_value") == list(enumerate(payloads))
    for sent_at, key in values(queue.read(), "msg_time", "msg_key"):
        assert key.decode() == sent_at.isoformat(" ", "milliseconds")
