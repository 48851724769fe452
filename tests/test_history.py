"""The past as landed responses tell it: as-of joins, and streams over slices in any order."""

from __future__ import annotations

import datetime as dt
import json
import random

import duckdb
from remitgrid.operators.asof import latest_before

START = dt.datetime(2026, 1, 1)


def test_latest_before_equals_a_search_through_all_events(spark):
    chance = random.Random(4)

    def moments(n):
        return [(chance.choice(["a", "b", None]), START + dt.timedelta(hours=6 * chance.randrange(40)), i) for i in range(n)]

    rows, events = moments(120), moments(60)
    found = latest_before(
        spark.createDataFrame(rows, "key string, at timestamp_ntz, row int"), spark.createDataFrame(events, "key string, at timestamp_ntz, event int"), ["key"], "at", "event"
    )

    def latest(key, at):
        known = [(t, i) for k, t, i in events if k == key and key is not None and t <= at]
        return max(known)[1] if known else None

    assert sorted((r.row, r.event) for r in found.collect()) == [(i, latest(key, at)) for key, at, i in rows]
