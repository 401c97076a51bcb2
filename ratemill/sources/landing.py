"""Landing zone readers (one raw response per file), for clusters without access to the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, xxhash64

from ratemill.functions.times import to_utc_ntz, to_millisecond_text

_SAVED_AT = "_metadata.file_modification_time"


def read_saved_history(spark: SparkSession, path: str) -> DataFrame:
    """Read history responses from partition folders such as ``snapshot_date=2024-03-31``.

    Partition pruning lets a backfill read only the requested dates.
    """
    files = spark.read.schema("body string, snapshot_date date").text(
        path, wholetext=True
    )
    return files.select(
        xxhash64("_metadata.file_path").alias("fetch_id"),
        "snapshot_date",
        to_utc_ntz(_SAVED_AT).alias("fetched_at"),
        "body",
    )


def stream_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Stream response files as messages with unchanged payloads, keyed by modification time."""
    saved_at = to_utc_ntz(_SAVED_AT)
    return spark.readStream.text(path, wholetext=True).select(
        unix_micros(_SAVED_AT).alias("msg_offset"),
        saved_at.alias("msg_time"),
        to_millisecond_text(saved_at).cast("binary").alias("msg_key"),
        col("value").cast("binary").alias("msg_value"),
    )
