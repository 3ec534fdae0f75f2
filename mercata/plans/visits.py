"""Website-visit jobs over the ``visit_messages`` topic records.

Batch jobs read the records as a table. Streaming jobs read the same table
as a file stream, run it to the end with an ``availableNow`` trigger and
return what their sinks hold afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators import visits as ops
from mercata.sources.tables import read_table, stream_table
from mercata.sources.topics import DirectoryTopics
from mercata.streaming import visit_tables
from mercata.streaming import visits as streams
from mercata.workspace import run_dir

TABLE = "visit_messages"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def visit_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode(_records(spark, data_dir))


def visit_hourly_action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_action_totals(ops.decode(_records(spark, data_dir)))


def visit_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duration_quantiles(ops.decode(_records(spark, data_dir)))


def visit_abandoned_cart_sessions(spark: SparkSession, data_dir: str,
                                  gap_minutes: int = 30) -> DataFrame:
    return ops.abandoned_cart_sessions(ops.decode(_records(spark, data_dir)), gap_minutes)


def visit_cart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the cart feed twice on one checkpoint and read the cart topic.

    The second run starts from the committed offsets and adds nothing, as a
    restart after a clean stop should.
    """
    root = run_dir(spark, "visit-carts")
    topics = DirectoryTopics(f"{root}/topics")
    for _ in range(2):
        q = streams.cart_feed(stream_table(spark, data_dir, TABLE), topics,
                              f"{root}/checkpoint")
        streams.run_to_end(q)
    return (topics.read(spark, streams.CART_TOPIC)
            .select(F.col("value").cast("string").alias("value")))


def visit_country_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running visit counts per country and last action after the whole topic streamed."""
    root = run_dir(spark, "visit-counts")
    for _ in range(2):
        q = streams.running_counts(stream_table(spark, data_dir, TABLE), f"{root}/counts",
                                   f"{root}/checkpoint")
        streams.run_to_end(q)
    return streams.read_batch_table(spark, f"{root}/counts", latest_only=True,
                                    schema=streams.COUNT_TABLE_SCHEMA)


def visit_table_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The topic loaded into a table of visits, each once; the second run finds nothing new."""
    root = path or run_dir(spark, "visit-table")
    for _ in range(2):
        streams.run_to_end(visit_tables.load_visits(stream_table(spark, data_dir, TABLE), root,
                                                    f"{root}/checkpoint"))
    return visit_tables.read_visits(spark, root)


def visit_late_totals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Visits and durations per five-second window and last action, on time and late."""
    root = path or run_dir(spark, "visit-late-totals")
    for _ in range(2):
        streams.run_to_end(visit_tables.total_with_late(stream_table(spark, data_dir, TABLE), root,
                                                        f"{root}/checkpoint"))
    return visit_tables.read_late_totals(spark, root)


# Expected-result SQL (DuckDB dialect, over views named after the raw tables) that
# states what the jobs above return; tests compare each job with its SQL.

DECODED_VISITS_SQL = """
WITH raw AS (SELECT try(decode(value)) AS t FROM visit_messages),
obj AS (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM raw),
visits AS (
  SELECT json_extract_string(j, '$.visitDate') AS visit_date,
         json_extract_string(j, '$.country') AS country,
         json_extract_string(j, '$.lastAction') AS last_action,
         json_extract_string(j, '$.duration') AS duration
  FROM obj),
timed AS (
  SELECT *, CASE WHEN regexp_matches(visit_date, '^-?[0-9]+$')
                 THEN TRY_CAST(visit_date AS BIGINT) END AS ms,
         TRY_CAST(duration AS DOUBLE) AS d
  FROM visits)
"""

VISIT_DECODE_SQL = DECODED_VISITS_SQL + """
SELECT visit_date, country, last_action, duration FROM visits
"""

VISIT_CART_FEED_SQL = DECODED_VISITS_SQL + """
SELECT coalesce(visit_date, 'null') || ',' || coalesce(country, 'null') || ','
       || coalesce(last_action, 'null') || ',' || coalesce(duration, 'null') AS value
FROM visits WHERE last_action = 'SHOPPING_CART'
"""

VISIT_COUNTRY_ACTION_COUNTS_SQL = DECODED_VISITS_SQL + """
SELECT country, last_action, count(*) AS visits FROM visits GROUP BY 1, 2
"""

VISIT_HOURLY_ACTION_TOTALS_SQL = DECODED_VISITS_SQL + """
SELECT to_timestamp(CAST(floor(ms / 3600000) AS BIGINT) * 3600) AS window_start,
       to_timestamp(CAST(floor(ms / 3600000) AS BIGINT) * 3600 + 3600) AS window_end,
       last_action, count(*) AS visits, sum(d) AS total_duration
FROM timed WHERE ms IS NOT NULL GROUP BY 1, 2, 3
"""

_READABLE = "regexp_full_match(visit_date, '[0-9]+') AND ms < 253402300800000"

VISIT_TABLE_LOAD_SQL = DECODED_VISITS_SQL.replace(
    "FROM visit_messages", "FROM (SELECT DISTINCT value FROM visit_messages)") + f"""
SELECT epoch_ms(ms) AS visit_time, country, last_action, d AS duration FROM timed WHERE {_READABLE}
"""

VISIT_LATE_TOTALS_SQL = DECODED_VISITS_SQL.replace(
    "SELECT try(decode(value)) AS t", 'SELECT topic, "partition", "offset", try(decode(value)) AS t'
).replace("END AS j FROM raw", 'END AS j, topic, "partition", "offset" FROM raw').replace(
    "AS duration\n", 'AS duration, topic, "partition", "offset"\n') + f""",
marked AS (
  SELECT last_action, d, ms - ms % 5000 AS start,
         coalesce(ms - ms % 5000 + 10000 <= max(ms) OVER (
           PARTITION BY topic, "partition" ORDER BY "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM timed WHERE {_READABLE})
SELECT epoch_ms(start) AS window_start, last_action, count(*) FILTER (NOT late) AS visits,
       sum(d) FILTER (NOT late) AS total_duration, count(*) FILTER (late) AS late_visits,
       sum(d) FILTER (late) AS late_duration
FROM marked GROUP BY 1, 2
"""
