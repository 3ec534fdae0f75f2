"""Event-time windows over several micro-batches: closing, late rows, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from mercata.streaming import visits as streams


def _windows(spark, out):
    rows = streams.read_batch_table(spark, out, schema=streams.WINDOW_TABLE_SCHEMA).collect()
    return sorted((int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.last_action,
                   r.total_duration) for r in rows)


def test_replayed_batch_replaces_its_rows(spark, tmp_path):
    out = str(tmp_path / "table")
    write = streams.batch_table_writer(out)
    batch = spark.range(3).withColumn("v", F.col("id") * 2)
    write(batch, 7)
    write(batch, 7)
    write(batch.limit(1), 8)
    assert streams.read_batch_table(spark, out).count() == 4
