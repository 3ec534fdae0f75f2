"""Server-log jobs over ``server_log_lines`` (one row per line of a spooled file)."""

from __future__ import annotations

import socket

from pyspark.sql import DataFrame, SparkSession

from mercata.operators import logs as ops
from mercata.operators.log_events import assemble_events, read_lines
from mercata.sources.files import write_parquet
from mercata.sources.tables import read_table, stream_table
from mercata.streaming import logs as streams
from mercata.streaming.visits import run_to_end
from mercata.workspace import run_dir

TABLE = "server_log_lines"

#: Files that one batch of a collection takes at most; the next batch goes on from there.
FILES_PER_BATCH = 1000


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def log_line_parse(spark: SparkSession, data_dir: str,
                   quarantine_dir: str | None = None) -> DataFrame:
    """Access records of the logs; other lines go to a quarantine folder with path and line number."""
    lines = _lines(spark, data_dir)
    (ops.quarantined_lines(lines).write.mode("errorifexists")
     .parquet(quarantine_dir or f"{run_dir(spark, 'log-quarantine')}/lines"))
    return ops.parse_access_lines(lines)


def log_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_status_counts(ops.parse_access_lines(_lines(spark, data_dir)))


def log_top_clients(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_clients(ops.parse_access_lines(_lines(spark, data_dir)), k)


def log_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_error_rates(ops.parse_access_lines(_lines(spark, data_dir)))


def log_collection(spark: SparkSession, data_dir: str, host: str | None = None) -> DataFrame:
    """Collect the spooled lines into central storage, twice on one checkpoint.

    The second run finds nothing new, so the store holds every line once.
    Returns the collected events with their ingest headers.
    """
    host = host or socket.gethostname()
    root = run_dir(spark, "log-collection")
    for _ in range(2):
        events = stream_table(spark, data_dir, TABLE,
                              max_files_per_trigger=FILES_PER_BATCH).select("path", "line")
        run_to_end(streams.collect(events, host, f"{root}/store", f"{root}/checkpoint"))
    return streams.read_collected(spark, f"{root}/store")


def log_events(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """The events of all text files under ``folder``; their lines are first kept in ``staging``."""
    write_parquet(read_lines(spark, folder), staging)
    return assemble_events(spark.read.parquet(staging))


# Expected-result SQL (DuckDB dialect, over views named after the raw tables) that
# states what the jobs above return; tests compare each job with its SQL.

_ACCESS_RECORDS = r"""
WITH rec AS (
  SELECT path, line_no,
         regexp_extract(line, '(?s)^(\S+) \S+ \S+ \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-)(.*)$',
                        ['client', 'time_text', 'method', 'url', 'protocol', 'status', 'bytes', 'rest']) AS m
  FROM server_log_lines
  WHERE regexp_full_match(line, '(?s)^(\S+) \S+ \S+ \[([^\]]*)\] "(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-)(.*)$')),
records AS (
  SELECT path, line_no, m.client AS client, m.time_text AS time_text, m.method AS method,
         m.url AS url, CAST(m.status AS INTEGER) AS status,
         CASE WHEN m.bytes = '-' THEN NULL ELSE TRY_CAST(m.bytes AS BIGINT) END AS bytes
  FROM rec)
"""

LOG_LINE_PARSE_SQL = _ACCESS_RECORDS + """
SELECT path, line_no, client, time_text, method, url, status, bytes FROM records
"""

LOG_HOURLY_STATUS_COUNTS_SQL = _ACCESS_RECORDS + r"""
, hours AS (
  SELECT timezone('UTC', date_trunc('hour', TRY_CAST(time_text AS TIMESTAMP))) AS hour, status, bytes
  FROM records
  WHERE regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?'))
SELECT hour, status, count(*) AS requests, sum(bytes) AS bytes
FROM hours WHERE hour IS NOT NULL GROUP BY 1, 2
"""

LOG_TOP_CLIENTS_SQL = _ACCESS_RECORDS + """
, counts AS (SELECT client, count(*) AS requests FROM records GROUP BY client)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client ASC) AS INTEGER) AS rank, client,
       requests
FROM counts QUALIFY rank <= 10
"""

LOG_ERROR_RATES_SQL = _ACCESS_RECORDS + r"""
, hours AS (
  SELECT timezone('UTC', date_trunc('hour', TRY_CAST(time_text AS TIMESTAMP))) AS hour, status
  FROM records
  WHERE regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?'))
SELECT hour, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 499)
        + count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM hours WHERE hour IS NOT NULL GROUP BY 1
"""
