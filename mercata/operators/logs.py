"""Web-server access logs: parse lines, quarantine the rest, count requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.dates import iso_local_to_utc_hour

# An access record: client, two fields without spaces, a bracketed time, a
# quoted "method path protocol" request, a three-digit status and a byte
# count (digits or a hyphen), then anything (the referrer and user agent of
# the combined format, or nothing).
ACCESS_RECORD = (r'(?s)^(\S+) \S+ \S+ \[([^\]]*)\] "(\S+) (\S+) (\S+)" '
                 r'([0-9]{3}) ([0-9]+|-)(.*)$')

# The matched fields rearranged so that only the last may hold spaces:
# client, method, url, status, bytes, then the bracketed time.
_FIELDS_LAST_TIME = "$1 $3 $4 $6 $7 $2"


def _with_match(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_is_record", F.col("line").rlike(ACCESS_RECORD))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Access records with their fields, keyed by file path and line number.

    A record line is matched once to test it and once to pull its fields:
    the fields are rewritten into one space-separated text with the time
    (the only field that may hold spaces) last, and split at most five
    times.
    """
    parts = F.split(F.regexp_replace("line", ACCESS_RECORD, _FIELDS_LAST_TIME), " ", 6)
    return (_with_match(lines).where(F.col("_is_record"))
            .select("path", "line_no", parts.alias("p"))
            .select("path", "line_no", F.col("p")[0].alias("client"),
                    F.col("p")[5].alias("time_text"), F.col("p")[1].alias("method"),
                    F.col("p")[2].alias("url"), F.col("p")[3].try_cast("int").alias("status"),
                    F.when(F.col("p")[4] != "-", F.col("p")[4]).try_cast("bigint")
                    .alias("bytes")))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not access records, with their file path and line number."""
    return (_with_match(lines).where(~F.col("_is_record"))
            .select("path", "line_no", "line"))


def hourly_status_counts(records: DataFrame) -> DataFrame:
    """Requests and bytes per UTC hour and status; unparseable times drop out."""
    return (records.select(iso_local_to_utc_hour(F.col("time_text")).alias("hour"),
                           "status", "bytes")
            .where(F.col("hour").isNotNull())
            .groupBy("hour", "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes")))


def top_clients(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with most requests, ties by client text, ranked from 1.

    Counts are aggregated first (partially, before the shuffle); the top
    ``k`` are then taken with a bounded per-partition sort, so only ``k``
    rows per partition reach the final step.
    """
    counts = records.groupBy("client").agg(F.count(F.lit(1)).alias("requests"))
    top = counts.orderBy(F.desc("requests"), F.asc("client")).limit(k)
    w = Window.orderBy(F.desc("requests"), F.asc("client"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client", "requests")


def with_ingest_headers(lines: DataFrame, host: str) -> DataFrame:
    """Tag each event with the collecting host and its ingest time."""
    return lines.withColumns({"host": F.lit(host), "ingest_time": F.current_timestamp()})


def hourly_error_rates(records: DataFrame) -> DataFrame:
    """Per UTC hour: requests, client errors (4xx), server errors (5xx) and the error share."""
    hour = iso_local_to_utc_hour(F.col("time_text"))
    status = F.col("status")
    return (records.select(hour.alias("hour"), "status").where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
                 F.count(F.when(status.between(500, 599), 1)).alias("server_errors"))
            .withColumn("error_rate",
                        (F.col("client_errors") + F.col("server_errors")) / F.col("requests")))
