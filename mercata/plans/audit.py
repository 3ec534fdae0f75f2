"""Audit trail jobs over the ``audit_changes`` feed.

The daily flow keeps the feed's inserts, publishes each document in a JSON
envelope to the feed topic, reads the topic back as one batch, decodes the
events, counts one day's events per product, screen and action, stores the
summary in a new table and publishes each summary row to a dated topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.operators import audit as ops
from mercata.operators import document_history as history
from mercata.sources import files, jdbc
from mercata.sources.tables import read_if_exists, read_table
from mercata.sources.topics import DirectoryTopics, KafkaTopics
from mercata.workspace import run_dir, unique_name

FEED_TOPIC = "audit-eventlog"


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_changes")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode_inserted_documents(_changes(spark, data_dir))


def audit_insert_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.insert_envelopes(_changes(spark, data_dir))


def audit_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decode_envelopes(ops.insert_envelopes(_changes(spark, data_dir)))


def audit_daily_summary(spark: SparkSession, data_dir: str,
                        day: str = "2024-01-15") -> DataFrame:
    return ops.daily_summary(_events(spark, data_dir), day)


def audit_summary_messages(spark: SparkSession, data_dir: str,
                           day: str = "2024-01-15") -> DataFrame:
    return ops.summary_messages(ops.daily_summary(_events(spark, data_dir), day))


def audit_summary_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.summary_all_days(_events(spark, data_dir))


def audit_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_users_approx(_events(spark, data_dir))


def audit_product_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_board(_events(spark, data_dir))


DOCUMENT_SCHEMA = ("document_id bigint, cluster_time timestamp, change_id string, "
                   "deleted boolean, full_document string")


def read_documents(spark: SparkSession, table_path: str) -> DataFrame:
    """The document table as it is after all merges, one row per document id."""
    return ops.latest_documents(spark.read.schema(DOCUMENT_SCHEMA)
                                .option("recursiveFileLookup", "true").parquet(table_path))


def merge_into(spark: SparkSession, table_path: str, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the document table at ``table_path``.

    A merge only adds files, with the latest new change of each document, and
    readers take the latest one of all. So its cost follows the changes and not
    the table, and no file is ever replaced: a merge that fails midway loses
    nothing, and running it again leaves the same documents. Returns the
    table as it is afterwards.
    """
    ops.merge_changes(None, changes).write.mode("append").parquet(table_path)
    return read_documents(spark, table_path)


def compact_documents(spark: SparkSession, table_path: str, compacted_path: str) -> DataFrame:
    """Write the document table to a new folder with one row per document.

    Reads get slower with every merge, so now and then go on with a compacted copy.
    """
    files.write_parquet(read_documents(spark, table_path), compacted_path)
    return read_documents(spark, compacted_path)


def audit_document_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current audit-log collection after applying the whole feed, one row per document.

    The feed is merged into an empty document table, then merged again; the
    second merge changes nothing, and the table after it is returned.
    """
    table = f"{run_dir(spark, 'audit-documents')}/documents"
    changes = _changes(spark, data_dir)
    merge_into(spark, table, changes)
    return ops.current_documents(merge_into(spark, table, changes))


def extend_history(spark: SparkSession, table_path: str, changes: DataFrame) -> DataFrame:
    """Add a batch of changes to the history at ``table_path`` and return all versions.

    The table holds the states of the documents by day. Only states that it lacks are
    added, so the same changes again write nothing, and changes may arrive late or out of
    order: versions are told apart when they are read.
    """
    schema = T.StructType.fromDDL(history.STATE_SCHEMA)
    new = history.missing_states(read_if_exists(spark, table_path, schema), history.states(changes))
    files.append_partitioned(new, table_path, "change_day")
    return history.versions(spark.read.schema(schema).parquet(table_path))


def audit_document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the audit-log documents after the whole feed, which is applied twice."""
    table = f"{run_dir(spark, 'audit-history')}/states"
    changes = _changes(spark, data_dir)
    extend_history(spark, table, changes)
    return extend_history(spark, table, changes)


def audit_events_by_type(spark: SparkSession, data_dir: str,
                         event_type: str = "ORDER") -> DataFrame:
    current = ops.current_documents(ops.merge_changes(None, _changes(spark, data_dir)))
    return ops.events_by_type(current, event_type)


def summary_topic(day: str) -> str:
    return f"{day}-eventlog-summary"


def publish_daily_summary(spark: SparkSession, changes: DataFrame,
                          topics: DirectoryTopics | KafkaTopics, table: str | jdbc.Table,
                          day: str | None = None) -> DataFrame:
    """Publish one day's audit summary to ``<day>-eventlog-summary`` and a new table.

    ``table`` is a Parquet path or a database table. ``day`` defaults to
    today (UTC) and is read once, for both the filter and the topic name.
    Each run publishes the changes to a feed topic of its own and counts only
    that, so another day or a repeated run never counts events twice. The job
    fails if the table exists, before it publishes a summary. The summary is
    computed once: its topic is fed from the stored table.
    """
    day = day or dt.datetime.now(dt.timezone.utc).date().isoformat()
    envelopes = ops.insert_envelopes(changes)
    feed_topic = unique_name(FEED_TOPIC)
    topics.write(envelopes.select(F.col("document_id").cast("string").alias("key"), "value"),
                 feed_topic)
    feed = topics.read(spark, feed_topic).select(F.col("value").cast("string").alias("value"))
    summary = ops.daily_summary(ops.decode_envelopes(feed), day)
    if isinstance(table, jdbc.Table):
        jdbc.write(summary, table.db, table.name, mode="errorifexists")
        stored = jdbc.lowercase_columns(jdbc.read_table(spark, table.db, table.name))
    else:
        files.write_parquet(summary, table, mode="errorifexists")
        stored = spark.read.parquet(table)
    topics.write(ops.summary_messages(stored), summary_topic(day))
    return stored


def audit_daily_publish(spark: SparkSession, data_dir: str,
                        day: str = "2024-01-15") -> DataFrame:
    root = run_dir(spark, "audit-publish")
    return publish_daily_summary(spark, _changes(spark, data_dir),
                                 DirectoryTopics(f"{root}/topics"), f"{root}/summary", day)


# Expected-result SQL (DuckDB dialect, over views named after the raw tables) that
# states what the jobs above return; tests compare each job with its SQL.

_DECODED_INSERTS = """
WITH ins AS (
  SELECT CASE WHEN json_valid(full_document) AND json_type(full_document) = 'OBJECT'
              THEN full_document END AS j
  FROM audit_changes WHERE operation_type = 'insert'),
events AS (
  SELECT json_extract_string(j, '$.type') AS type,
         json_extract_string(j, '$.created_at') AS created_at,
         json_extract_string(j, '$.details.type') AS details_type,
         json_extract_string(j, '$.details.name') AS name,
         json_extract_string(j, '$.details.action') AS action,
         json_extract_string(j, '$.details.userId') AS user_id,
         json_extract_string(j, '$.details.productId') AS product_id
  FROM ins)
"""

AUDIT_ENVELOPE_DECODE_SQL = _DECODED_INSERTS + """
SELECT type, created_at, details_type, name, action, user_id, product_id FROM events
"""

AUDIT_DAILY_SUMMARY_SQL = _DECODED_INSERTS + """
SELECT product_id, name, action, count(*) AS count FROM events
WHERE substring(created_at, 1, 10) = '2024-01-15'
GROUP BY 1, 2, 3
"""

AUDIT_DAILY_PUBLISH_SQL = AUDIT_DAILY_SUMMARY_SQL

AUDIT_SUMMARY_ALL_DAYS_SQL = _DECODED_INSERTS + """
SELECT TRY_CAST(substring(created_at, 1, 10) AS DATE) AS day, product_id, name, action,
       count(*) AS count
FROM events
WHERE regexp_matches(substring(created_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND TRY_CAST(substring(created_at, 1, 10) AS DATE) IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

AUDIT_PRODUCT_BOARD_SQL = _DECODED_INSERTS + """
, daily AS (
  SELECT TRY_CAST(substring(created_at, 1, 10) AS DATE) AS day, product_id,
         count(*) FILTER (WHERE type = 'PAGE') AS visits,
         count(*) FILTER (WHERE type = 'ORDER') AS purchases
  FROM events
  WHERE regexp_matches(substring(created_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND TRY_CAST(substring(created_at, 1, 10) AS DATE) IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1, 2)
SELECT day, product_id, visits, purchases,
       CAST(rank() OVER (PARTITION BY day ORDER BY visits DESC) AS INT) AS visit_rank,
       CAST(rank() OVER (PARTITION BY day ORDER BY purchases DESC) AS INT) AS purchase_rank,
       day = min(day) OVER (PARTITION BY product_id) AS is_new
FROM daily
"""

_CURRENT_DOCUMENTS = """
WITH ranked AS (
  SELECT document_id, full_document, cluster_time, operation_type,
         row_number() OVER (PARTITION BY document_id ORDER BY cluster_time DESC, change_id DESC) AS rn
  FROM audit_changes),
cur AS (SELECT document_id, full_document, cluster_time FROM ranked
        WHERE rn = 1 AND operation_type <> 'delete')
"""

AUDIT_DOCUMENT_MERGE_SQL = _CURRENT_DOCUMENTS + """
SELECT document_id, full_document, cluster_time FROM cur
"""

AUDIT_DOCUMENT_HISTORY_SQL = """
WITH settled AS (
  SELECT document_id, cluster_time, operation_type = 'delete' AS gone,
         CASE WHEN operation_type <> 'delete' THEN full_document END AS full_document
  FROM audit_changes
  QUALIFY row_number() OVER (PARTITION BY document_id, cluster_time ORDER BY change_id DESC) = 1),
compared AS (
  SELECT *, lag(gone, 1, true) OVER w AS was_gone, lag(full_document) OVER w AS text_before
  FROM settled WINDOW w AS (PARTITION BY document_id ORDER BY cluster_time)),
spans AS (
  SELECT document_id, full_document, gone, cluster_time AS valid_from,
         lead(cluster_time) OVER (PARTITION BY document_id ORDER BY cluster_time) AS valid_to
  FROM compared
  WHERE gone <> was_gone OR (NOT gone AND full_document IS DISTINCT FROM text_before))
SELECT document_id, full_document, valid_from, valid_to FROM spans WHERE NOT gone
"""

AUDIT_EVENTS_BY_TYPE_SQL = _CURRENT_DOCUMENTS + """
, docs AS (
  SELECT document_id,
         CASE WHEN json_valid(full_document) AND json_type(full_document) = 'OBJECT'
              THEN full_document END AS j
  FROM cur)
SELECT document_id, json_extract_string(j, '$.type') AS type,
       json_extract_string(j, '$.created_at') AS created_at,
       json_extract_string(j, '$.details.name') AS name,
       json_extract_string(j, '$.details.action') AS action,
       json_extract_string(j, '$.details.userId') AS user_id,
       json_extract_string(j, '$.details.productId') AS product_id
FROM docs WHERE json_extract_string(j, '$.type') = 'ORDER'
"""
