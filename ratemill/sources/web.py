"""Fetch responses from the feed's web API on the executors."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from http import HTTPStatus
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, date_sub, lit, replace, udf

from ratemill.functions.times import to_utc_ntz, to_millisecond_text
from ratemill.session import get_settings_by_prefix
from ratemill.sources.beats import heartbeat_stream
from ratemill.sources.scratch import materialize

# Spark redacts the values of settings with "secret" in their name from its logs.
HEADERS_PREFIX = "spark.ratemill.feed.secret."
DAY_PLACEHOLDER = "{date}"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Client:
    """HTTP client that retries transient failures with exponential backoff."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    attempts: int = 3
    first_pause_seconds: float = 1
    timeout_seconds: float = 10

    def get(self, url: str) -> bytes | None:
        """Return the last response body, even for an HTTP error, or None if none was received."""
        request, body = Request(url), None
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        for attempt in range(self.attempts):
            if attempt:
                sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                body, is_final = self._send(request)
            except (OSError, HTTPException) as error:
                log.warning("no answer from %s: %s", request.host, type(error).__name__)
            else:
                if is_final:
                    break
        return body

    def _send(self, request: Request) -> tuple[bytes, bool]:
        """Return the response body and whether it is final (a success or non-retryable error)."""
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.read(), True
        except HTTPError as error:
            is_rate_limited = error.code == HTTPStatus.TOO_MANY_REQUESTS
            is_server_error = error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
            return error.read(), not (is_rate_limited or is_server_error)


@dataclass(frozen=True)
class WebFeed:
    """Web API source. Failed requests are filtered out and counted instead of failing the job."""

    spark: SparkSession
    client: Client = field(default_factory=Client)
    connections: int = 4

    @classmethod
    def of_session(cls, spark: SparkSession) -> "WebFeed":
        """Create a feed with headers (e.g. API keys) from ``spark.ratemill.feed.secret.<name>``."""
        return cls(spark, Client(get_settings_by_prefix(spark, HEADERS_PREFIX)))

    def poll(self, url: str) -> DataFrame:
        """Return a stream with one response per micro-batch, keyed by the batch timestamp."""
        now = to_utc_ntz(current_timestamp())
        return heartbeat_stream(self.spark).select(
            col("value").alias("msg_offset"),
            now.alias("msg_time"),
            to_millisecond_text(now).cast("binary").alias("msg_key"),
            self._answer(lit(url)).alias("msg_value"),
        )

    def history(self, url: str, end: date, days_back: int) -> DataFrame:
        """Fetch ``end`` and the preceding ``days_back`` days, substituting each for ``{date}``.

        Responses are materialized eagerly, so rereading them sends no further requests.
        """
        if DAY_PLACEHOLDER not in url:
            raise ValueError(
                f"the address must hold {DAY_PLACEHOLDER} where the day belongs"
            )
        day = date_sub(lit(end), col("id").cast("int"))
        request_url = replace(lit(url), lit(DAY_PLACEHOLDER), day.cast("string"))
        return materialize(
            self.spark.range(days_back + 1, numPartitions=self.connections).select(
                col("id").alias("fetch_id"),
                day.alias("snapshot_date"),
                to_utc_ntz(current_timestamp()).alias("fetched_at"),
                self._answer(request_url).cast("string").alias("body"),
            )
        )

    def _answer(self, url: Column) -> Column:
        return udf(self.client.get, "binary", useArrow=True).asNondeterministic()(url)
