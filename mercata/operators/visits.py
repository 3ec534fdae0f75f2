"""Website visits: topic records decoded into visit fields, feeds and totals.

A record's value is UTF-8 JSON with ``visitDate`` (epoch milliseconds as
text), ``country``, ``lastAction`` and ``duration``. These transforms work on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.text import decimal_number
from mercata.functions.dates import floor_epoch_millis
from mercata.functions.messages import delimited_line, with_visit_fields

CART_ACTION = "SHOPPING_CART"
PAYMENT_ACTION = "PAYMENT_PAGE"


def decode(records: DataFrame, *keep: str) -> DataFrame:
    """The four visit fields as text; a value that is not a JSON object gives NULLs."""
    return with_visit_fields(records, "visit_date", "country", "last_action", "duration", keep=keep)


#: Milliseconds from the epoch that still fit a timestamp's microseconds.
MOST_MILLIS = (2 ** 63 - 1) // 1000


def event_millis() -> Column:
    """Event time as epoch milliseconds; NULL when ``visit_date`` is no integer or no timestamp."""
    millis = F.col("visit_date").try_cast("bigint")
    return F.when(millis.between(-MOST_MILLIS, MOST_MILLIS), millis)


def duration_number() -> Column:
    """Duration as a number; NULL for text that is not one."""
    return decimal_number(F.col("duration"))


#: Epoch milliseconds of the year 10000, from which on a visit counts as unreadable.
YEAR_10000 = 253_402_300_800_000


def readable_millis() -> Column:
    """``visit_date`` as epoch milliseconds if it is made of digits and before the year 10000."""
    millis = F.when(F.col("visit_date").rlike(r"\A[0-9]+\z"), F.col("visit_date").try_cast("bigint"))
    return F.when(millis < YEAR_10000, millis)


def marked_late(records: DataFrame, latest: DataFrame, window_ms: int = 5_000,
                delay_ms: int = 5_000, block: int = 100_000) -> DataFrame:
    """Records with ``window_ms`` start of their window, and whether they are ``late``.

    ``records`` has ``topic``, ``partition``, ``offset`` and the event time ``ms``. A record
    is late if its window ended ``delay_ms`` or more before the highest event time of a
    lower offset in its partition. ``latest`` (``topic``, ``partition``, ``ms``) holds the
    highest ones before these records.

    The running highest time is taken within blocks of offsets first and then over the
    blocks, so a busy partition is spread over many tasks.
    """
    keys = ["topic", "partition"]
    records = records.withColumn("_block", F.floor(F.col("offset") / block))
    blocks = records.groupBy(*keys, "_block").agg(F.max("ms").alias("_high"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.join(latest.withColumnRenamed("ms", "_latest"), keys, "left")
              .select(*keys, "_block", F.greatest(F.max("_high").over(earlier), "_latest")
                      .alias("_before")))
    lower = (Window.partitionBy(*keys, "_block").orderBy("offset")
             .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("ms") - F.pmod("ms", F.lit(window_ms))
    highest = F.greatest(F.max("ms").over(lower), "_before")
    return (records.join(blocks, [*keys, "_block"])
            .withColumn("late", F.coalesce(start + window_ms + delay_ms <= highest, F.lit(False)))
            .withColumn("window_ms", start).drop("_block", "_before"))


def cart_lines(visits: DataFrame) -> DataFrame:
    """Cart visits as one comma-separated line each, NULL fields printed as ``null``."""
    return (visits.where(F.col("last_action") == F.lit(CART_ACTION))
            .select(delimited_line(F.col("visit_date"), F.col("country"),
                                   F.col("last_action"), F.col("duration")).alias("value")))


def hourly_action_totals(visits: DataFrame) -> DataFrame:
    """Visits and total duration per one-hour event-time window and last action."""
    hour_ms = 3_600_000
    start_ms = floor_epoch_millis(event_millis(), hour_ms)
    return (visits.where(event_millis().isNotNull())
            .groupBy(F.timestamp_millis(start_ms).alias("window_start"), "last_action")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.sum(duration_number()).alias("total_duration"))
            .select("window_start",
                    (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "last_action", "visits", "total_duration"))


def duration_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of duration per last action.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches after the shuffle, so a hot action costs no more than others.
    Its rank error is at most group size / ``accuracy``.
    """
    d = duration_number()
    q = F.percentile_approx(d, [0.5, 0.95], accuracy)
    return (visits.where(d.isNotNull())
            .groupBy("last_action")
            .agg(F.count(d).alias("visits"), q.alias("q"))
            .select("last_action", "visits", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p95")))


def event_time(visits: DataFrame) -> DataFrame:
    """Visits with a usable event time, as a ``timestamp`` column ``event_time``."""
    return (visits.where(event_millis().isNotNull())
            .withColumn("event_time", F.timestamp_millis(event_millis())))


def abandoned_cart_sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visit sessions per country that reached the cart with no payment step after it.

    A session is a run of a country's visits, in event-time order, with no
    gap of ``gap_minutes`` or more; it ends ``gap_minutes`` after its last
    visit. Visits are first aggregated per country and time slot of width
    ``gap_minutes``: two visits in one slot are less than a gap apart, so a
    slot never spans two sessions. Sessions are then cut between slots,
    with a window over one country's slots, which holds one row per slot in
    use, however many visits a hot country has. The aggregation is partial
    before the shuffle, so no task ever holds a country's raw visits.
    """
    gap_ms = gap_minutes * 60_000
    ms = event_millis()
    slots = (visits.where(ms.isNotNull())
             .groupBy("country", F.floor(ms / F.lit(gap_ms)).alias("slot"))
             .agg(F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"),
                  F.count(F.lit(1)).alias("visits"),
                  F.max(F.when(F.col("last_action") == CART_ACTION, ms)).alias("cart_ms"),
                  F.max(F.when(F.col("last_action") == PAYMENT_ACTION, ms)).alias("pay_ms")))
    by_time = Window.partitionBy("country").orderBy("slot")
    starts = (F.col("first_ms") - F.lag("last_ms").over(by_time)) >= F.lit(gap_ms)
    numbered = (slots.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("starts").over(
                    by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    sessions = (numbered.groupBy("country", "session")
                .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                     F.sum("visits").alias("visits"), F.max("cart_ms").alias("cart_ms"),
                     F.max("pay_ms").alias("pay_ms")))
    return (sessions.where(F.col("cart_ms").isNotNull()
                           & (F.col("pay_ms").isNull() | (F.col("pay_ms") < F.col("cart_ms"))))
            .select("country",
                    F.timestamp_millis("first_ms").alias("session_start"),
                    F.timestamp_millis(F.col("last_ms") + F.lit(gap_ms)).alias("session_end"),
                    "visits", F.timestamp_millis("cart_ms").alias("last_cart")))
