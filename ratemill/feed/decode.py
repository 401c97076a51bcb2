"""Parse the feed's JSON responses.

A quote is the number of currency units per unit of the base currency. Example response::

    {"meta": {"code": 200, "disclaimer": "..."},
     "response": {"date": "2024-03-31T02:05:09.356Z", "base": "RUB", "rates": {"XKT": 0.0307}}}
"""

from functools import cache, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from ratemill.functions.times import to_utc_ntz
from ratemill.sources.dataset import Dataset

# The date is read as a string because Spark's timestamp parser accepts far more than ISO 8601.
_PAYLOAD_FIELDS = (
    "meta: struct<code: int>,"
    " response: struct<date: string, base: string, rates: map<string, float>>"
)
PAYLOAD_SCHEMA = f"struct<{_PAYLOAD_FIELDS}>"
_STRING_QUOTE_FIELDS = "response: struct<rates: map<string, string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = r"T\d\d:\d\d(:\d\d(\.\d+)?)?"
_ISO_UTC_PATTERN = rf"{_ISO_DATE_PATTERN}({_ISO_TIME_PATTERN}Z?)?\z"
_ISO_OFFSET_PATTERN = rf"{_ISO_DATE_PATTERN}{_ISO_TIME_PATTERN}[+-]\d\d(:?\d\d)?\z"
# Normalize ISO 8601 variants: basic format (no separators), hour-only times and decimal commas.
_EXTENDED_ISO_REPLACEMENTS = (
    (r"^(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
    (r"T(\d\d)(\d\d)(\d\d)", "T$1:$2:$3"),
    (r"T(\d\d)(\d\d)", "T$1:$2"),
    (r"(T\d\d)(?![\d:])", "$1:00"),
    (",", "."),
)
# The key is random so that a response cannot spoof the sentinel and close its envelope early.
_SENTINEL_KEY = f"seal_{uuid4().hex[:12]}"


def _parse_extended_iso(text: Column) -> Column:
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    utc_from_offset = when(
        text.rlike(_ISO_OFFSET_PATTERN), to_utc_ntz(with_seconds.try_cast("timestamp"))
    )
    return when(
        text.rlike(_ISO_UTC_PATTERN), with_seconds.try_cast("timestamp_ntz")
    ).otherwise(utc_from_offset)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar date or timestamp to UTC (the default zone); null if invalid."""
    normalized = reduce(
        lambda acc, rule: regexp_replace(acc, *rule), _EXTENDED_ISO_REPLACEMENTS, text
    )
    fallback = transform(array(normalized), _parse_extended_iso)[0]
    return coalesce(_parse_extended_iso(text), fallback)


def _parse_json(text: Column, fields: str) -> Column:
    """Parse JSON into an envelope struct, setting ``misfit`` on a schema mismatch.

    Spark stops reading after the first JSON value, so the text is wrapped in an array followed by
    a sentinel. The sentinel is the second element only if there is no truncation or trailing data.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    schema = f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY}: boolean>>, misfit string"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _get_payload(envelope: Column) -> Column:
    return get(envelope[_SENTINEL_KEY], 0)


def _has_sentinel(envelope: Column) -> Column:
    return get(envelope[_SENTINEL_KEY], 1)[_SENTINEL_KEY]


@cache
def _build_decode_expressions(column: str) -> tuple[Column, Column]:
    """Build the expressions for ``parsed`` and the derived ``datetime`` and ``flaw`` columns.

    Both are generators, which run once per row; a projection would be inlined into each filter.
    The expressions are cached for reuse across batches.
    """
    text = try_validate_utf8(col(column).cast("string"))
    parse_expr = explode(array(_parse_json(text, _PAYLOAD_FIELDS))).alias("parsed")
    response = _get_payload(col("parsed"))["response"]
    rates = response["rates"]
    event_time = parse_iso_time(response["date"])

    # Only responses that do not match the schema are reparsed, to classify the error.
    matches_schema = col("parsed.misfit").isNull()
    reparsed = _parse_json(text, _STRING_QUOTE_FIELDS)
    is_complete = when(matches_schema, _has_sentinel(col("parsed"))).otherwise(
        _has_sentinel(reparsed)
    )
    n_quotes = when(matches_schema, size(rates)).otherwise(
        size(_get_payload(reparsed)["response"]["rates"])
    )
    parse_error = (
        when(~(is_complete & text.rlike(r"^\s*\{")).eqNullSafe(True), "not_json")
        .when(~(n_quotes > 0).eqNullSafe(True), "no_rates")
        .when(rates.isNull(), "text_quote")
    )
    return parse_expr, inline(
        array(struct(event_time.alias("datetime"), parse_error.alias("flaw")))
    )


def decode_responses(df: DataFrame, column: str = "msg_value") -> DataFrame:
    """Add ``status_code``, ``datetime``, ``base`` and ``rates`` from a string or binary column.

    ``problem`` is null for a valid response; otherwise it is the first match among 'not_json',
    'no_rates', 'text_quote' and 'no_date'. ``rates`` is null for every error except 'no_date'.
    """
    parse_expr, validation_expr = _build_decode_expressions(column)
    decoded = df.select("*", parse_expr).select("*", validation_expr)
    return decoded.withColumn("parsed", _get_payload(col("parsed"))).selectExpr(
        "* EXCEPT (parsed, flaw)",
        "parsed.meta.code AS status_code",
        "parsed.response.base",
        "if(flaw IS NULL, parsed.response.rates, NULL) AS rates",
        "coalesce(flaw, if(datetime IS NULL, 'no_date', NULL)) AS problem",
    )


def explode_quotes(responses: DataFrame) -> DataFrame:
    """Explode ``rates`` into one row per ``currency``, keeping a duplicate key's last ``quote``.

    A response without rates yields one row with both columns null.
    """
    has_duplicate_keys = "size(array_distinct(map_keys(rates))) < size(rates)"
    return (
        responses.selectExpr(
            "*",
            f"if({has_duplicate_keys}, reverse(map_keys(rates)), NULL) AS backwards",
        )
        .selectExpr("*", "posexplode_outer(rates) AS (entry, currency, quote)")
        .filter(
            "backwards IS NULL OR array_position(backwards, currency) + entry = size(backwards)"
        )
        .drop("rates", "backwards", "entry")
    )


def extract_raw_quotes(messages: DataFrame) -> DataFrame:
    """Extract the raw quotes from messages, including quotes for untraded currencies."""
    return (
        explode_quotes(decode_responses(messages))
        .filter("currency IS NOT NULL")
        .select("msg_offset", "status_code", "datetime", "base", "currency", "quote")
    )


def parse_feed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten queue messages into raw quotes for backfilling newly traded currencies."""
    return extract_raw_quotes(Dataset(spark, data_dir).messages)
