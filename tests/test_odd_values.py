"""Values and files that are easily misread, lost or counted twice. All rows are made up."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import functions as F

from mercata.functions import dates, messages
from mercata.functions.text import decimal_number
from mercata.operators import audit, sales, visits
from mercata.streaming import logs


def test_only_one_complete_json_object_decodes(spark):
    good = '{"visitDate": "1", "country": "X", "lastAction": "FAQ", "duration": 3}'
    rows = [(good,), (" " + good,), (good + " trailing",), (good + good,), (good[:-1],), ("[1]",),
            (good + ',"b":2',), (good + ',"end":1}',), (good + "}",), (good + ',"v":{}',)]
    got = messages.with_visit_fields(spark.createDataFrame(rows, "value string"), "d", "c", "a", "n",
                                     keep=("value",)).collect()
    assert [r.value for r in got if r.c == "X"] == [good, " " + good]
    assert len(got) == len(rows)


def test_numbers_keep_their_digits(spark):
    texts = ["12.50", "1e3", "-0", "0.10", "484008", "12345678901234567890123", '"7.50"', "null"]
    rows = [(f'{{"x": {{"duration": 9.90}}, "note": "\\"duration\\": 1.0", "duration": {t}}}',)
            for t in texts]
    got = messages.with_visit_fields(spark.createDataFrame(rows, "value string"), "d", "c", "a", "n")
    assert [r.n for r in got.collect()] == [*texts[:-2], "7.50", None]


def test_details_that_are_text_are_no_object(spark):
    docs = spark.createDataFrame(
        [("insert", '{"type": "A", "details": {"name": "B"}} x'),
         ("insert", r'{"type": "A", "details": "{\"name\": \"B\"}"}'),
         ("insert", '{"type": "A", "details": {"name": "C"}}')],
        "operation_type string, full_document string")
    assert [r.name for r in audit.decode_inserted_documents(docs).collect()] == [None, None, "C"]


def test_numbers_are_written_out_in_decimal(spark):
    texts = ["12", "-1.5", "1e3", ".5", "12d", "5D", "0x1p3", "NaN", "Infinity", ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        decimal_number(F.col("t")).alias("n")).collect()
    assert [r.n for r in got] == [12.0, -1.5, 1000.0, 0.5] + [None] * 6


def test_times_outside_the_timestamp_range_are_unusable(spark):
    got = spark.createDataFrame([("9223372036854775800",), ("1714521600000",)],
                                "visit_date string").select(visits.event_millis().alias("ms"))
    assert [r.ms for r in got.collect()] == [None, 1714521600000]


def test_log_hours_ignore_the_session_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2024-03-10T02:30:00",)], "t string").select(
            F.unix_seconds(dates.iso_local_to_utc_hour(F.col("t"))).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == 1710036000  # 02:00 UTC


def test_envelope_of_a_missing_document_has_a_payload(spark):
    changes = spark.createDataFrame([("insert", 1, None)],
                                    "operation_type string, document_id long, full_document string")
    value = json.loads(audit.insert_envelopes(changes).first().value)
    assert set(value) == {"schema", "payload"} and value["payload"] is None


def test_the_two_draws_share_no_stream(spark):
    rows = spark.range(0, 400, 1, 4).select(F.col("id").alias("orderid"),
                                            F.lit(1e9).alias("saleamount"))
    got = sales.random_sale_scaling(rows).collect()
    draws = {round(r.draw * 1e9) for r in got}
    assert not draws & {round(r.rand_sale_amount) for r in got}


def test_a_late_old_log_file_is_collected_once(spark, tmp_path):
    spool = tmp_path / "spool"
    spool.mkdir()

    def run() -> list[str]:
        logs.collect(logs.spool_text_stream(spark, str(spool)), "host", str(tmp_path / "store"),
                     str(tmp_path / "checkpoint")).awaitTermination()
        return sorted(r.line for r in logs.read_collected(spark, str(tmp_path / "store")).collect())

    (spool / "new.log").write_text("new\n")
    assert run() == ["new"]
    (spool / "old.log").write_text("old\n")
    past = time.time() - 10 * 86400
    os.utime(spool / "old.log", (past, past))
    assert run() == ["new", "old"]
    assert run() == ["new", "old"]
