"""Row identifiers and batch timestamps for enablement rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_uuid() -> Column:
    """A random version-4 UUID per row, as lower-case text (Spark's ``uuid()``)."""
    return F.expr("uuid()")


def batch_timestamp(now: dt.datetime | None = None) -> Column:
    """One local timestamp, without zone, for every row of a batch.

    The time is taken once on the driver, so all rows and all tasks agree even
    when a task is retried later.
    """
    now = (now or dt.datetime.now()).replace(tzinfo=None)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
