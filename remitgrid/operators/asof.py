"""As-of join: for each row the latest event up to its time, without pairing rows and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, event_id: str) -> DataFrame:
    """``rows`` with ``event_id``, the latest event of equal ``keys`` not after ``time``, or null.

    Ties go to the highest id. Rows and events go through one ordered pass per key and day, so
    a key with many of them spreads over tasks; what earlier days leave behind is one event
    per key and day. Missing keys match nothing.
    """
    day, whole = F.to_date(time).alias("_day"), F.struct(F.col(time).alias("at"), F.col(event_id).alias("id"))
    known = " and ".join(f"`{key}` is not null" for key in keys)
    events = events.where(known).select(*keys, day, whole.alias("_event"))
    kept = rows.select("*", day)
    days = events.groupBy(*keys, "_day").agg(F.max("_event").alias("_last"))
    days = days.unionByName(kept.select(*keys, "_day").distinct(), allowMissingColumns=True).groupBy(*keys, "_day").agg(F.max("_last").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "_day", F.last("_last", ignorenulls=True).over(before).alias("_last")).where("_last is not null")
    # What was carried into a day counts as an event of that day.
    events = events.unionByName(carried.withColumnRenamed("_last", "_event"))
    both = kept.select(*keys, "_day", F.col(time).alias("_at"), F.struct(*rows.columns).alias("_row")).unionByName(
        events.select(*keys, "_day", F.col("_event.at").alias("_at"), "_event"), allowMissingColumns=True
    )
    # At equal times events come first.
    in_time = Window.partitionBy(*keys, "_day").orderBy("_at", F.col("_row").isNotNull(), "_event.id")
    found = both.withColumn("_found", F.last("_event.id", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where("_row is not null").select("_row.*", F.when(F.expr(known), F.col("_found")).alias(event_id))
