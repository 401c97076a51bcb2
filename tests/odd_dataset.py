"""Generate a small random dataset with frequent ties, nulls, duplicates and boundary values.

All rates and responses, including the malformed ones, are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import parse_timestamp, response

CURRENCIES = [
    (1, "RUB", True, 1),
    (2, "AAA", False, 1),
    (3, "BBB", False, 100),
    (4, "BBB", False, 1000),
    (5, "CCC", False, None),
    (6, "DDD", False, 10),
    (6, "DDD", False, 10),
    (None, "EEE", False, 10000),
    (7, "FFF", None, 100),
    (8, None, False, 1),
    (9, "", False, 1),
    (10, "𝔸𝔸𝔸", False, 1),
    (11, "LONGER", False, 1),
    (12, "ZZZ", False, 0),
    (2**53 + 1, "PEG", False, 1),
]
CODES = ["AAA"] * 8 + ["BBB", "CCC", "DDD", "EEE", "PEG"] * 2
CODES += ["FFF", "RUB", "", "𝔸𝔸𝔸", "LONGER", "aaa", " AAA", "AA ", "NEW", None]
RATES = [
    "21.47483647",
    "21.47483648",
    "20",
    "21",
    "21",
    "22.05",
    "19.95",
    "21.42",
    "20.58",
] * 3
RATES += ["0.00000001", "99999.99999999", "0", "-21", "-99999.99999999", None]
DAYS = [
    "01-31",
    "02-01",
    "02-28",
    "02-29",
    "03-02",
    "03-03",
    "03-24",
    "03-25",
    "03-30",
    "03-31",
]
QUIET_DAYS = ["02-27", "03-01", "03-04", "03-05", "03-23", "03-29", "04-01"]
HOURS = [0, 1, 2, 3, 4, 5, 11, 12, 13, 22, 23]
MICROSECOND_OFFSETS = [
    0,
    0,
    1,
    900_000_000,
    1_800_000_000,
    1_800_000_001,
    2_345_678_901,
    3_599_999_999,
]
MALFORMED_RESPONSES = [
    None,
    "",
    "[]",
    "<html>\n502\n</html>",
    '{"response":[]}',
    response("2024-03-31T10:00:00Z"),
    response("2024-03-31T10:00:00Z", AAA="n/a", BBB=1),
    response("2024-03-31T10:00:00Z", AAA=0.05)[:-1],
    response("yesterday", AAA=0.05),
    response(None, AAA=0.05),
    '{"response":{"date":"2024-03-31","rates":{"AAA":1,"BBB":4,"AAA":0.04}}}',
]


def _generate_timestamp(rng: Random, days: list[str] = DAYS) -> datetime:
    time_of_day = timedelta(
        hours=rng.choice(HOURS), microseconds=rng.choice(MICROSECOND_OFFSETS)
    )
    return parse_timestamp(rng.choice(days)) + time_of_day


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.03 else value


def _generate_code_and_rate(rng: Random) -> tuple:
    code = rng.choice(CODES)
    return code, "7.5" if code == "PEG" else rng.choice(RATES)


def _generate_forecast(rng: Random) -> tuple:
    created_at = _generate_timestamp(rng)
    horizon = rng.choice([60] * 12 + [0, 30, 90, 100, 120, 1500, -600, 60 * 24 * 4000])
    target_time = created_at.replace(minute=0, second=0, microsecond=0) + timedelta(
        minutes=horizon
    )
    return (
        _maybe_null(rng, created_at),
        *_generate_code_and_rate(rng),
        _maybe_null(rng, target_time),
    )


def _generate_daily_rate(rng: Random) -> tuple:
    day = parse_timestamp(rng.choice(DAYS + QUIET_DAYS))
    timestamp = day + timedelta(minutes=rng.choice([0] * 8 + [900, 930]))
    return _maybe_null(rng, timestamp), *_generate_code_and_rate(rng)


def _generate_response_body(rng: Random, date: str) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_RESPONSES)
    quotes = [0.0476, 0.05, 4.75, 1, 476.2] * 3 + [None, 0, -1, 1e-9]
    codes = rng.sample([code for code in CODES if code is not None], 6)
    body = json.loads(response(date, **{code: rng.choice(quotes) for code in codes}))
    return json.dumps({"meta": {"code": 200}, **body}, indent=rng.choice([None, 1]))


def _generate_messages(rng: Random) -> list[tuple]:
    messages = []
    sent_at = parse_timestamp("03-31 01:00")
    offset = 0
    for _ in range(120):
        sent_at += timedelta(
            seconds=rng.choice([0, 10, 10, 60, 60.000001, 61, 12_000, -30])
        )
        offset += rng.choice([1, 1, 2, 2**17, 2**35])
        delay = timedelta(seconds=rng.choice([-0.0005, 0.25, 60, 60.001]))
        quoted_at = (
            _generate_timestamp(rng, DAYS + QUIET_DAYS)
            if rng.random() < 0.3
            else sent_at - delay
        )
        moscow_time = f"{(quoted_at + timedelta(hours=3)).isoformat()}+03:00"
        body = _generate_response_body(
            rng,
            rng.choice(
                [f"{quoted_at.isoformat()}Z", quoted_at.isoformat(), moscow_time]
            ),
        )
        is_duplicate = messages and rng.random() < 0.1
        messages.append(
            (offset, sent_at, None, rng.choice(messages)[3] if is_duplicate else body)
        )
    return [*messages, (offset + 1, sent_at, None, b'{"response":"\xff"}')]


def _generate_fetch(rng: Random, fetch_id: int) -> tuple:
    day = parse_timestamp(
        rng.choice([*DAYS, *QUIET_DAYS, "2020-03-30", "2020-03-31"])
    ).date()
    quote_date = day - timedelta(days=rng.choice([0, 0, 0, 1]))
    return (
        fetch_id,
        day,
        f"04-02 0{rng.randrange(3)}:00",
        _generate_response_body(rng, quote_date.isoformat()),
    )


def _generate_poll(rng: Random, poll_id: int) -> tuple:
    polled_at = _generate_timestamp(rng, ["03-31", "04-03"])
    quotes = [0.05, 0.1, 1e-30, 3e38, 0.0, -1.0, None, float("nan"), float("-inf")]
    entries = [
        _maybe_null(rng, (rng.choice(CODES), rng.choice(quotes)))
        for _ in range(rng.randrange(8))
    ]
    payload = (_maybe_null(rng, polled_at), "RUB", _maybe_null(rng, entries))
    meta = (200, 'Made up: "quotes",\nline breaks, \\ and café №7')
    return (
        poll_id,
        polled_at,
        rng.choice([meta] * 9 + [None]),
        rng.choice([payload] * 9 + [None]),
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return rows keyed by table name. Even seeds add ticks with null timestamps."""
    rng = Random(seed)
    ticks = [
        (_generate_timestamp(rng), *_generate_code_and_rate(rng)) for _ in range(2500)
    ]
    ticks += [
        (None, *_generate_code_and_rate(rng)) for _ in range(0 if seed % 2 else 20)
    ]
    return {
        "dim_currency": CURRENCIES,
        "rates_current": ticks + ticks[:100],
        "rates_predicted": [_generate_forecast(rng) for _ in range(2000)],
        "rates_daily": [_generate_daily_rate(rng) for _ in range(300)],
        "rate_messages": _generate_messages(rng),
        "history_responses": [_generate_fetch(rng, fetch_id) for fetch_id in range(60)],
        "rate_polls": [_generate_poll(rng, poll_id) for poll_id in range(80)],
    }
