"""Streams that load the visit topic into tables without losing or doubling a visit.

Every micro-batch writes into folders that carry its batch id, and looks only at what
earlier batches wrote. A batch that runs again after a failure therefore finds the same
state and replaces its own files, so the tables come out as if it had run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercata.operators import visits as ops
from mercata.sources.tables import read_if_exists

_BATCH = T.StructField("batch_id", T.LongType())
_PLACE = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType())]

VISITS_SCHEMA = T.StructType([
    T.StructField("visit_time", T.TimestampType()), T.StructField("country", T.StringType()),
    T.StructField("last_action", T.StringType()), T.StructField("duration", T.DoubleType()),
    T.StructField("digest", T.StringType()), T.StructField("visit_day", T.DateType()), _BATCH])
#: Records set aside, with the place that they came from.
ASIDE_SCHEMA = T.StructType([*_PLACE, T.StructField("offset", T.LongType()),
                             T.StructField("value", T.BinaryType()), _BATCH])
PROGRESS_SCHEMA = T.StructType([*_PLACE, T.StructField("ms", T.LongType()), _BATCH])
LATE_TOTALS_SCHEMA = T.StructType([
    T.StructField("window_ms", T.LongType()), T.StructField("last_action", T.StringType()),
    T.StructField("visits", T.LongType()), T.StructField("total_duration", T.DoubleType()),
    T.StructField("late_visits", T.LongType()), T.StructField("late_duration", T.DoubleType()),
    _BATCH])


def read_part(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that these streams write; empty before the first batch."""
    table = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def _write(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def _start(records: DataFrame, checkpoint: str, step, trigger: dict | None) -> StreamingQuery:
    return (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
            .trigger(**(trigger or {"availableNow": True})).start())


def load_visits(records: DataFrame, path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Load each visit once into ``path/visits``; unreadable records go to ``path/rejects``.

    Producers send a visit again when they get no answer. Such records have equal values and
    so fall on the same day, however far apart they arrive. The table is partitioned by
    day, and a batch is compared only with the days that it brings visits of; no state
    grows with the topic.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        decoded = ops.decode(batch, "topic", "partition", "offset", "value").withColumn(
            "ms", ops.readable_millis())
        _write(decoded.where("ms is null").select("topic", "partition", "offset", "value"),
               f"{path}/rejects", batch_id)
        visits = decoded.where("ms is not null").select(
            F.timestamp_millis("ms").alias("visit_time"), "country", "last_action",
            ops.duration_number().alias("duration"), F.sha2("value", 256).alias("digest"),
            F.date_from_unix_date(F.floor(F.col("ms") / 86_400_000).cast("int")).alias("visit_day")
        ).dropDuplicates(["digest"])
        days = [r[0] for r in visits.select("visit_day").distinct().collect()]
        known = (read_part(spark, f"{path}/visits", VISITS_SCHEMA)
                 .where(F.col("visit_day").isin(days) & (F.col("batch_id") < batch_id)))
        _write(visits.join(known.select("visit_day", "digest"), ["visit_day", "digest"], "left_anti"),
               f"{path}/visits", batch_id, "visit_day")
        batch.unpersist()

    return _start(records, checkpoint, step, trigger)


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    return read_part(spark, f"{path}/visits", VISITS_SCHEMA).select(
        "visit_time", "country", "last_action", "duration")


def total_with_late(records: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Total visits per window and action, on time and late; late records go to ``path/late``.

    The stream must bring each topic partition in order of offset. The highest event time of
    every partition is kept in ``path/progress`` and carried from batch to batch, so it
    does not matter how the topic is split into batches.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        progress = read_part(spark, f"{path}/progress", PROGRESS_SCHEMA).where(
            F.col("batch_id") < batch_id)
        latest = progress.groupBy("topic", "partition").agg(F.max("ms").alias("ms"))
        timed = (ops.decode(batch, "topic", "partition", "offset", "value")
                 .withColumn("ms", ops.readable_millis()).where("ms is not null"))
        marked = ops.marked_late(timed, latest).persist()
        _write(marked.groupBy("topic", "partition").agg(F.max("ms").alias("ms")),
               f"{path}/progress", batch_id)
        _write(marked.where("late").select("topic", "partition", "offset", "value"),
               f"{path}/late", batch_id)
        duration, late = ops.duration_number(), F.col("late")
        _write(marked.groupBy("window_ms", "last_action").agg(
            F.count_if(~late).alias("visits"),
            F.sum(F.when(~late, duration)).alias("total_duration"),
            F.count_if(late).alias("late_visits"),
            F.sum(F.when(late, duration)).alias("late_duration")), f"{path}/totals", batch_id)
        marked.unpersist()

    return _start(records, checkpoint, step, trigger)


def read_late_totals(spark: SparkSession, path: str) -> DataFrame:
    """One row per window and action over all batches."""
    sums = ("visits", "total_duration", "late_visits", "late_duration")
    return (read_part(spark, f"{path}/totals", LATE_TOTALS_SCHEMA)
            .groupBy("window_ms", "last_action").agg(*(F.sum(c).alias(c) for c in sums))
            .select(F.timestamp_millis("window_ms").alias("window_start"), "last_action", *sums))
