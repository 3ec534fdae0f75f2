"""Structured Streaming jobs over the website-visit topic.

Each job takes a streaming DataFrame of topic records (``key``, ``value``,
...), a checkpoint folder and a trigger, starts one streaming query and
returns it. Every query keeps its own checkpoint, so a restart resumes after
the last committed micro-batch.

Table sinks go through ``foreachBatch`` and write each micro-batch under its
batch id with dynamic partition overwrite: a batch replayed after a failure
replaces the rows it wrote before instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercata.operators import visits as ops
from mercata.sources.topics import DirectoryTopics, KafkaTopics

CART_TOPIC = "spark.streaming.carts.abandoned"
WINDOW = "5 seconds"
WATERMARK = "5 seconds"

# Rows of a window table, as written by :func:`window_totals`.
WINDOW_TABLE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("last_action", T.StringType()),
    T.StructField("total_duration", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

# Rows of a running-count table, as written by :func:`running_counts`.
COUNT_TABLE_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("last_action", T.StringType()),
    T.StructField("visits", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def batch_table_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<n>/``.

    A replayed batch overwrites its own folder, so it replaces its rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def read_batch_table(spark: SparkSession, path: str, latest_only: bool = False,
                     schema: T.StructType | None = None) -> DataFrame:
    """Rows written by :func:`batch_table_writer`, without the batch id.

    With ``latest_only`` only the newest batch is returned (for sinks whose
    every batch holds the complete result). ``schema`` (with ``batch_id``)
    lets a table whose batches were all empty read as empty.
    """
    table = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    if latest_only:
        latest = table.agg(F.max("batch_id").alias("batch_id"))
        table = table.join(latest, "batch_id", "left_semi")
    return table.drop("batch_id")


def cart_feed(records: DataFrame, topics: DirectoryTopics | KafkaTopics, checkpoint: str,
              topic: str = CART_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Publish every shopping-cart visit as one comma-separated line, without a key."""
    lines = ops.cart_lines(ops.decode(records))
    return _trigger(topics.write_stream(lines, topic, checkpoint), trigger).start()


def running_counts(records: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep a running count of visits per country and last action.

    The counts live in the streaming state store (restored from the
    checkpoint on restart); each micro-batch writes the complete, small
    table of counts.
    """
    counts = (ops.decode(records).groupBy("country", "last_action")
              .agg(F.count(F.lit(1)).alias("visits")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_table_writer(path)))
    return _trigger(writer, trigger).start()


def window_totals(records: DataFrame, path: str, checkpoint: str,
                  time_column: Column | None = None, window: str = WINDOW,
                  watermark: str = WATERMARK, trigger: dict | None = None) -> StreamingQuery:
    """Sum visit duration per tumbling window and last action, emitting closed windows.

    ``time_column`` defaults to processing time (each micro-batch's start
    time); pass an event-time column to window on when visits happened. The
    watermark closes a window ``watermark`` after the latest time seen,
    frees its state and drops rows that arrive for it later. In append mode
    each window is written once, after it closes.
    """
    decoded = ops.decode(records)
    if time_column is None:
        timed = decoded.withColumn("window_time", F.current_timestamp())
    else:
        timed = decoded.withColumn("window_time", time_column).where(
            F.col("window_time").isNotNull())
    totals = (timed.withWatermark("window_time", watermark)
              .groupBy(F.window("window_time", window).alias("w"), "last_action")
              .agg(F.sum(ops.duration_number()).alias("total_duration"))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "last_action", "total_duration"))
    writer = (totals.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_table_writer(path)))
    return _trigger(writer, trigger).start()


#: Rows of a table of abandoned carts, as written by :func:`abandoned_carts`.
CART_TABLE_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("last_cart", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


def abandoned_carts(visits: DataFrame, path: str, checkpoint: str, gap: str = "30 minutes",
                    watermark: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Find visitors who left with something in the cart, as soon as their session is over.

    ``visits`` has ``visitor_id``, ``visit_time`` and ``last_action``, whose case doesn't
    matter. A session is a run of one visitor's visits, each less than ``gap`` after the
    one before. It is written if no payment page follows its last cart visit, once the
    watermark shows that no visit can lengthen it any more. Only open sessions are kept in
    the state. Visits without visitor or time drop out; repeated ones change nothing.
    """
    action = F.upper("last_action")
    within = f"{gap} -1 microseconds"  # a session window also takes a visit at its very end
    sessions = (visits.where("visitor_id is not null and visit_time is not null")
                .withWatermark("visit_time", watermark)
                .groupBy("visitor_id", F.session_window("visit_time", within).alias("session"))
                .agg(F.max("visit_time").alias("session_end"),
                     F.max(F.when(action == ops.CART_ACTION, F.col("visit_time"))).alias("last_cart"),
                     F.max(F.when(action == ops.PAYMENT_ACTION, F.col("visit_time"))).alias("paid"))
                .where("last_cart is not null and (paid is null or paid < last_cart)")
                .select("visitor_id", F.col("session.start").alias("session_start"), "session_end",
                        "last_cart"))
    writer = (sessions.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_table_writer(path)))
    return _trigger(writer, trigger).start()


def event_time() -> Column:
    """Event time of a decoded visit: ``visit_date`` read as epoch milliseconds."""
    return F.timestamp_millis(ops.event_millis())


def tap(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
        callback: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Hand every decoded visit to a sink as it arrives.

    By default each micro-batch is written to ``path`` under its batch id;
    ``callback`` replaces that with any ``foreachBatch`` function, such as
    one that shows the rows on a console.
    """
    writer = (ops.decode(records).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(callback or batch_table_writer(path)))
    return _trigger(writer, trigger).start()


def fanout(records: DataFrame, topics: DirectoryTopics | KafkaTopics, out_root: str,
           trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Feed one visit stream to three queries at once: a tap, the cart topic and window totals.

    Each query has its own checkpoint under ``out_root`` and reads the
    source independently, so one failing does not stop the others.
    """
    return {
        "tap": tap(records, f"{out_root}/tap", f"{out_root}/checkpoints/tap", trigger),
        "carts": cart_feed(records, topics, f"{out_root}/checkpoints/carts", trigger=trigger),
        "windows": window_totals(records, f"{out_root}/windows",
                                 f"{out_root}/checkpoints/windows", trigger=trigger),
    }


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
