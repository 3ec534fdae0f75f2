"""Audit trail: a change feed of audit-log documents, decoded and summarised per day.

The feed holds one row per change (insert, update, replace, delete) with the
full document as JSON text. Inserts are wrapped in the JSON envelope a
change-feed connector publishes; decoding reads the envelope and then the
document inside it. Identifiers keep their stored form, leading spaces
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.dates import leading_iso_date
from mercata.functions.messages import (envelope_payload, json_fields, keyed_json, object_field,
                                        wrap_string_envelope)

def insert_envelopes(changes: DataFrame) -> DataFrame:
    """Insert changes only, each full document wrapped in a JSON envelope.

    Redelivered inserts stay, as a connector would publish them again.
    """
    return (changes.where(F.col("operation_type") == F.lit("insert"))
            .select("document_id", wrap_string_envelope(F.col("full_document")).alias("value")))


def _decode_documents(df: DataFrame, doc_json, *keep: str) -> DataFrame:
    """Decoded event fields of a JSON document column, all as text.

    The document is parsed once for its top-level fields and its small
    ``details`` object once more, each by a generator, so later filters on
    the fields never evaluate a parse again.
    """
    top = df.select(*keep, doc_json.alias("_document")).select(
        *keep, "_document", json_fields(F.col("_document"), "type", "created_at", "details")
        .alias("type", "created_at", "_details"))
    top = top.withColumn("_details", object_field(F.col("_document"), "details", F.col("_details")))
    return top.select(*keep, "type", "created_at",
                      json_fields(F.col("_details"), "type", "name", "action", "userId",
                                  "productId")
                      .alias("details_type", "name", "action", "user_id", "product_id"))


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Event type, creation time and the nested screen, action, user and product."""
    return _decode_documents(envelopes, envelope_payload(F.col("value")))


def decode_inserted_documents(changes: DataFrame) -> DataFrame:
    """The events of the feed's inserts, read straight from their stored documents.

    Gives the same rows as :func:`decode_envelopes` over
    :func:`insert_envelopes` (an envelope's payload is the document
    verbatim) without writing and re-reading the envelope JSON.
    """
    return _decode_documents(changes.where(F.col("operation_type") == F.lit("insert")),
                             F.col("full_document"))


def daily_summary(events: DataFrame, day: str = "2024-01-15") -> DataFrame:
    """Events of one creation day counted per product, screen and action.

    The day test compares the leading ``yyyy-MM-dd`` of ``created_at`` with
    ``day``; undated or unparseable events drop out.
    """
    return (events.where(F.substring("created_at", 1, 10) == F.lit(day))
            .groupBy("product_id", "name", "action")
            .agg(F.count(F.lit(1)).alias("count")))


def summary_all_days(events: DataFrame) -> DataFrame:
    """Event counts per creation day, product, screen and action over the whole feed."""
    return (events.select(leading_iso_date(F.col("created_at")).alias("day"),
                          "product_id", "name", "action")
            .where(F.col("day").isNotNull())
            .groupBy("day", "product_id", "name", "action")
            .agg(F.count(F.lit(1)).alias("count")))


def distinct_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and estimated distinct users per creation day (HyperLogLog++)."""
    return (events.select(leading_iso_date(F.col("created_at")).alias("day"), "user_id")
            .where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_users")))


def summary_messages(summary: DataFrame) -> DataFrame:
    """Each summary row as a message keyed by screen name, the row as JSON."""
    return keyed_json(summary.select(F.col("product_id").alias("productId"), "name", "action",
                                     "count"), F.col("name"))


def product_board(events: DataFrame) -> DataFrame:
    """Visits and purchases of each product and creation day, with their ranks on that day.

    ``is_new`` marks the first day of a product. The ranks see one row per product and day.
    """
    return (events.select(leading_iso_date(F.col("created_at")).alias("day"), "product_id", "type")
            .where("day IS NOT NULL AND product_id IS NOT NULL")
            .groupBy("day", "product_id")
            .agg(F.count_if(F.coalesce(F.col("type") == "PAGE", F.lit(False))).alias("visits"),
                 F.count_if(F.coalesce(F.col("type") == "ORDER", F.lit(False))).alias("purchases"))
            .selectExpr("*", "rank() OVER (PARTITION BY day ORDER BY visits DESC) AS visit_rank",
                        "rank() OVER (PARTITION BY day ORDER BY purchases DESC) AS purchase_rank",
                        "day = min(day) OVER (PARTITION BY product_id) AS is_new"))


def _change_order():
    return F.struct("cluster_time", "change_id")


def merge_changes(target: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Apply changes to a document table as upserts and deletes.

    The target holds one row per document id with the change that last
    touched it (``cluster_time``, ``change_id``), its document and a
    ``deleted`` flag. Each id keeps whichever of its stored row and its new
    changes is latest by cluster time, then change id. Deleted documents stay
    as tombstones, so applying the same changes again leaves the target
    unchanged. The latest-per-id choice is a ``max`` over a struct, which
    aggregates partially before the shuffle.
    """
    incoming = changes.select(
        "document_id", "cluster_time", "change_id",
        (F.col("operation_type") == F.lit("delete")).alias("deleted"),
        F.when(F.col("operation_type") != F.lit("delete"), F.col("full_document"))
        .alias("full_document"))
    return latest_documents(incoming if target is None else
                            target.select(*incoming.columns).unionByName(incoming))


def latest_documents(stored: DataFrame) -> DataFrame:
    """The latest row of each document id, of rows laid out like a document table."""
    latest = (stored.groupBy("document_id")
              .agg(F.max(F.struct(_change_order().alias("order"), "deleted",
                                  "full_document")).alias("last")))
    return latest.select(
        "document_id",
        F.col("last.order.cluster_time").alias("cluster_time"),
        F.col("last.order.change_id").alias("change_id"),
        F.col("last.deleted").alias("deleted"),
        F.col("last.full_document").alias("full_document"))


def current_documents(target: DataFrame) -> DataFrame:
    """The live documents of a merged target: one row per id not deleted."""
    return (target.where(~F.col("deleted"))
            .select("document_id", "full_document", "cluster_time"))


def events_by_type(documents: DataFrame, event_type: str = "ORDER") -> DataFrame:
    """Current documents whose event type equals ``event_type`` exactly."""
    decoded = _decode_documents(documents, F.col("full_document"), "document_id")
    return (decoded.where(F.col("type") == F.lit(event_type))
            .select("document_id", "type", "created_at", "name", "action", "user_id",
                    "product_id"))
