"""Default job parameters. Each can be overridden by the job's arguments."""

from datetime import date, datetime

DEAL_UNITS = 1_000_000
TRIGGER_INTERVAL = "10 seconds"

# As-of times for an exported dataset's stored tables, before and after its queue is ingested.
STORED_CLOCK = datetime(2024, 3, 31, 12, 30)
QUEUE_CLOCK = datetime(2024, 4, 2, 12, 30)

BACKFILL_END = date(2024, 3, 31)
BACKFILL_DAYS = 1461

# Train/test split: models are trained on data before this time and evaluated on the rest.
HOLDOUT_START = datetime(2024, 3, 25)
