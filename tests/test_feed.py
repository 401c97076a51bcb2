"""Tests for feed decoding, validation, publishing and backfill. All responses are synthetic."""

import json
import math
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratemill import schemas
from ratemill.feed.backfill import backfill
from ratemill.feed.decode import decode_responses, extract_raw_quotes
from ratemill.feed.publish import messages_from_polls, publish_rate_messages
from ratemill.feed.screen import (
    LoadStats,
    get_rejected_messages,
    validate_responses,
    ticks_from_messages,
    write_accepted,
)
from ratemill.maintenance.merge import changes_from_history, upsert_rates
from ratemill.maintenance.restate import edit_currency_list
from ratemill.sources.landing import read_saved_history
from tests.support import parse_timestamp, response, values

VALID_RESPONSE = response("2024-03-01T10:00:00Z", AAA=0.5)
EXPECTED_ERRORS = {
    VALID_RESPONSE: None,
    f" \n{VALID_RESPONSE}\n": None,
    '{"meta":{"code":"busy"},"extra":[1],' + VALID_RESPONSE[1:]: None,
    response("2024-03-01", AAA=None): None,
    None: "not_json",
    "": "not_json",
    "null": "not_json",
    f"[{VALID_RESPONSE}]": "not_json",
    VALID_RESPONSE[:-1]: "not_json",
    VALID_RESPONSE + "}": "not_json",
    VALID_RESPONSE + VALID_RESPONSE: "not_json",
    VALID_RESPONSE + ',"x":1': "not_json",
    VALID_RESPONSE + ',"complete":true} junk': "not_json",
    VALID_RESPONSE + "," + VALID_RESPONSE: "not_json",
    VALID_RESPONSE + ",{}]} junk": "not_json",
    VALID_RESPONSE + '],"x":[1': "not_json",
    VALID_RESPONSE.replace('"', "'"): "not_json",
    VALID_RESPONSE.replace("0.5", "NaN"): "not_json",
    "<html>\n502\n</html>": "not_json",
    "{}": "no_rates",
    '{"response":[]}': "no_rates",
    '{"response":{"date":"2024-03-01","rates":[0.5]}}': "no_rates",
    response(None): "no_rates",
    response("2024-03-01", AAA="0.5"): "text_quote",
    response("2024-03-01", AAA="NaN"): "text_quote",
    response("2024-03-01", AAA=0.5, BBB=True): "text_quote",
    response(None, AAA={"bid": 1}, BBB=1): "text_quote",
    response(None, AAA=0.5): "no_date",
}
DATE_PARSING_CASES = {
    "2024-03-31": "03-31 00:00",
    "2024-03-31T02:05:09Z": "03-31 02:05:09",
    "2024-03-31T02:05:09.356": "03-31 02:05:09.356",
    "2024-03-31T02:05:09+03:00": "03-30 23:05:09",
    "2024-03-31T02:05-0130": "03-31 03:35",
    "2024-03-31T02:05Z": "03-31 02:05",
    "20240301T100000Z": "10:00",
    "2024-03-01T10Z": "10:00",
    "2024-03-01T10:00:00,5Z": "10:00:00.5",
    "20240301T1030+0130": "09:00",
    "2024-03-01T10-02": "12:00",
    "20240301": "00:00",
    "202403011": None,
    "2024-03-01T100Z": None,
    "2024-03-31Z": None,
    "2024-02-30": None,
    "2024-03-31T25:00:00Z": None,
    "2024-03-31 02:05:09": None,
    "2024-3-31": None,
    "2024": None,
    "today": None,
}


def test_decode_reports_first_error_per_invalid_response(make):
    decoded = (
        decode_responses(make.messages(*EXPECTED_ERRORS))
        .orderBy("msg_offset")
        .collect()
    )
    assert (
        dict(zip(EXPECTED_ERRORS, (row.problem for row in decoded))) == EXPECTED_ERRORS
    )


def test_decode_accepts_only_iso_dates_and_converts_to_utc(make):
    messages = make.messages(*[response(text, AAA=1) for text in DATE_PARSING_CASES])
    decoded = decode_responses(messages).orderBy("msg_offset").collect()
    assert [row.datetime for row in decoded] == [
        time and parse_timestamp(time) for time in DATE_PARSING_CASES.values()
    ]


def test_raw_quotes_keep_malformed_codes_and_last_duplicate(make):
    payload = (
        '{"response":{"rates":{"AAA":1,"":0," aaa":-2,"AAA":null,"BBB":3,"BBB":4}}}'
    )
    quotes = values(extract_raw_quotes(make.messages(payload)), "currency", "quote")
    assert quotes == [("", 0), (" aaa", -2), ("AAA", None), ("BBB", 4)]


def test_traded_currency_quotes_are_accepted_or_rejected_with_reason(make):
    currencies = make.currencies(
        *[(1, code, False, 100) for code in ("AAA", "NUL", "NEG", "BIG")],
        (2, "AAA", False, 1),
        (3, "NOS", False, None),
        (4, "RUB", True, 1),
        (5, "UNK", None, 1),
    )
    quotes = dict(AAA=0.5, NUL=None, NEG=-1, BIG=1e-4, NOS=1, RUB=0, UNK=0, aaa=0)
    messages = make.messages(response("2024-03-01", **quotes), "{")
    assert values(ticks_from_messages(messages, currencies), "rate") == [2, 200]
    assert write_accepted(
        validate_responses(messages, currencies), values
    ) == LoadStats(2, 1, 4)
    rejected_df = get_rejected_messages(messages, currencies)
    assert values(rejected_df, "currency", "reason") == [
        (None, "not_json"),
        ("BIG", "overflow"),
        ("NEG", "not_positive"),
        ("NOS", "no_scale"),
        ("NUL", "null_quote"),
    ]
    assert rejected_df.filter("currency IS NULL").first().msg_value == b"{"


def _compute_expected_rates(entries):
    if entries is None:
        return None
    quotes = {
        e["currency"]: e["quote"] for e in entries if e and e["currency"] is not None
    }
    return {
        code: q if q is not None and math.isfinite(q) else None
        for code, q in quotes.items()
    }


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_published_messages_round_trip_to_source_polls(request, spark, data):
    data_dir = request.getfixturevalue(data)
    polls = pq.read_table(f"{data_dir}/rate_polls.parquet").to_pylist()
    messages = {
        row.poll_id: row for row in publish_rate_messages(spark, data_dir).collect()
    }
    assert len(messages) == len(polls)
    for poll in polls:
        message, meta, poll_response = (
            messages[poll["poll_id"]],
            poll["meta"],
            poll["response"] or {},
        )
        assert message.msg_key == poll["polled_at"].isoformat(" ", "milliseconds")
        assert "\n" not in message.msg_value
        payload = json.loads(
            message.msg_value, parse_float=lambda text: float(np.float32(text))
        )
        assert {name: payload.get("meta", {}).get(name) for name in meta or {}} == (
            meta or {}
        )
        rates = _compute_expected_rates(poll_response.get("rates"))
        assert payload.get("response", {}).get("rates") == rates
        assert message.status_code == (meta and meta["code"])
        assert message.quote_time == poll_response.get("date")
        assert message.n_quotes == (None if rates is None else len(rates))
        non_null_quotes = [
            quote for quote in (rates or {}).values() if quote is not None
        ]
        assert message.max_quote == max(non_null_quotes, default=None)


def test_ingest_parses_publisher_output(make):
    poll_response = (
        parse_timestamp("03-31 02:30:00.000001"),
        "RUB",
        [("AAA", 0.1), ("AAA", 0.25)],
    )
    messages = messages_from_polls(
        make.frame(schemas.POLLS, [(7, "12:00", None, poll_response)])
    )
    assert values(ticks_from_messages(messages, make.traded("AAA"))) == [
        (7, poll_response[0], "AAA", 4)
    ]


def test_backfill_overwrites_only_its_own_rows_for_requested_dates(make, store):
    def run_backfill(quote, days_back):
        history = make.history(
            ("02-29", response("2024-02-29", AAA=quote)),
            ("03-01", response("2024-02-29", AAA=quote / 2)),
            ("03-02", response("2024-03-02", AAA=quote)),
            ("03-02", "{"),
            ("03-03", response("2024-03-03", AAA=quote)),
        )
        return backfill(
            store.daily, history, make.traded("AAA"), date(2024, 3, 2), days_back
        )

    store.daily.append(make.daily(("03-02", "AAA", 77)))
    assert run_backfill(quote=1, days_back=2) == LoadStats(
        accepted=3, rejected_responses=1
    )
    for _ in range(2):
        run_backfill(quote=0.25, days_back=1)
        assert values(store.daily.read(), "date", "rate") == [
            (parse_timestamp("02-29"), 1),
            (parse_timestamp("02-29"), 8),
            (parse_timestamp("03-02"), 4),
            (parse_timestamp("03-02"), 77),
        ]


@pytest.mark.parametrize("rewrite", ["restate", "pack", "upsert"])
def test_backfill_adds_no_duplicates_after_another_job_rewrites_rows(
    make, store, rewrite
):
    history = make.history(("03-02", response("2024-03-01", AAA=1, BBB=1, CCC=1)))
    currencies = make.traded("AAA", "BBB")
    date_range = (date(2024, 3, 2), 1)
    store.currencies.append(currencies)
    backfill(store.daily, history, currencies, *date_range)
    original_folders = store.daily.folders()
    all_currencies = make.traded("AAA", "BBB", "CCC")
    if rewrite == "restate":
        edit_currency_list(store, make.currencies((1, "AAA", False, 10)))
    elif rewrite == "pack":
        store.daily.pack(max_appended=0)
    else:
        upsert_rates(
            store.daily, changes_from_history(history, all_currencies, *date_range)
        )
    assert store.daily.folders() != original_folders

    backfill(store.daily, history, all_currencies, *date_range)
    assert values(store.daily.read(), "currency") == ["AAA", "BBB", "CCC"]


def test_backfill_preserves_dates_with_missing_or_invalid_responses(make, store):
    def run_backfill(*bodies):
        history = make.history(*zip(["03-01", "03-02", "03-03"], bodies))
        return backfill(store.daily, history, make.traded("AAA"), date(2024, 3, 3), 2)

    assert run_backfill(None) == LoadStats(rejected_responses=1)
    run_backfill(*[response(f"2024-03-0{day}", AAA=1) for day in (1, 2, 3)])
    assert run_backfill(None, "<html>503</html>") == LoadStats(rejected_responses=2)
    assert run_backfill() == LoadStats()
    assert values(store.daily.read(), "date") == [
        parse_timestamp("03-01"),
        parse_timestamp("03-02"),
        parse_timestamp("03-03"),
    ]


def test_saved_history_reads_whole_files_from_date_partitions(spark, tmp_path):
    partition_dir = tmp_path / "snapshot_date=2024-03-01"
    partition_dir.mkdir()
    (partition_dir / "first.json").write_text("{\n}")
    history = read_saved_history(spark, str(tmp_path))
    assert values(history, "snapshot_date", "body") == [(date(2024, 3, 1), "{\n}")]
