"""Every version of each document in a change feed, with the time span in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a document is like from ``cluster_time`` on; ``change_day`` is that time's UTC day.
STATE_SCHEMA = ("document_id bigint, cluster_time timestamp, change_id string, deleted boolean, "
                "full_document string, change_day date")
_CHANGE = ["document_id", "cluster_time", "change_id"]


def states(changes: DataFrame) -> DataFrame:
    """The state that each change leaves its document in."""
    deleted = F.col("operation_type") == F.lit("delete")
    days = F.floor(F.unix_seconds("cluster_time") / 86400).cast("int")
    return changes.select(*_CHANGE, deleted.alias("deleted"),
                          F.when(~deleted, F.col("full_document")).alias("full_document"),
                          F.date_from_unix_date(days).alias("change_day"))


def missing_states(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Those of the ``incoming`` states that aren't ``stored`` yet.

    Only the stored days that the incoming states fall on are read, and of those no texts.
    """
    if stored is None:
        return incoming
    first, last = incoming.agg(F.min("change_day"), F.max("change_day")).first()
    known = stored.where(F.col("change_day").between(first, last)).select(*_CHANGE)
    return incoming.join(known, _CHANGE, "left_anti")


def versions(stored: DataFrame) -> DataFrame:
    """(document_id, full_document, valid_from, valid_to), one row per version.

    Of several changes of a document at one time the one with the highest ``change_id``
    counts. A change that leaves the text as it was starts no version. ``valid_to`` is NULL
    while a version is current. Every step looks at neighbouring changes of a document only,
    so all of them share one shuffle and one sort.
    """
    document = "OVER (PARTITION BY document_id ORDER BY cluster_time, change_id)"
    settled = (stored.selectExpr("*", f"lead(cluster_time) {document} AS next_time")
               .where("next_time IS NULL OR next_time > cluster_time"))
    changed = settled.selectExpr(
        "*", f"lag(deleted, 1, true) {document} AS was_absent",
        f"lag(full_document) {document} AS text_before").where(
        "CASE WHEN deleted OR was_absent THEN deleted <> was_absent "
        "ELSE NOT (full_document <=> text_before) END")
    return (changed.selectExpr("document_id", "full_document", "cluster_time AS valid_from",
                               f"lead(cluster_time) {document} AS valid_to", "deleted")
            .where("NOT deleted").drop("deleted"))
