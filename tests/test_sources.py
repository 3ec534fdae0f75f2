"""Sources and sinks: temp views, databases, topics and spooled text files."""

from __future__ import annotations

import json
import os
import uuid

from mercata.operators import audit as audit_ops
from mercata.sources import catalog
from mercata.streaming import logs as log_streams
from mercata.streaming.visits import run_to_end

ID = '"id"'  # Spark creates quoted lower-case column names in Derby
DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_query_view_takes_named_parameters(spark, sf001):
    stock = spark.read.parquet(f"{sf001}/item_stock.parquet")
    got = catalog.query_view(stock, "stock_rows",
                             "SELECT count(*) AS n FROM stock_rows WHERE warehouse_id = :w",
                             {"w": "no such warehouse"}).collect()
    assert got[0].n == 0


def test_spooled_text_files_are_collected_once(spark, tmp_path):
    spool = tmp_path / "spool"
    spool.mkdir()
    # Made-up log files; one holds a blank line.
    (spool / "web-1.log").write_text('10.0.0.5 - - [2024-05-01T00:00:01] "GET / HTTP/1.1" 200 5\n\nx\n')
    (spool / "web-2.log").write_text("line one\nline two\n")
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    for _ in range(2):
        events = log_streams.spool_text_stream(spark, str(spool))
        run_to_end(log_streams.collect(events, "host-a", store, ckpt, max_lines_per_file=2))
    got = log_streams.read_collected(spark, store).collect()
    assert sorted(r.line for r in got) == sorted(
        ['10.0.0.5 - - [2024-05-01T00:00:01] "GET / HTTP/1.1" 200 5', "", "x", "line one",
         "line two"])
    assert {os.path.basename(r.path) for r in got} == {"web-1.log", "web-2.log"}
    text = spark.read.text(f"{store}/lines").count()
    assert text == 5
    parts = [f for f in os.listdir(f"{store}/lines/batch=0") if f.endswith(".txt")]
    assert len(parts) >= 3


def test_envelope_round_trip(spark):
    # Made-up change rows: one insert and one delete.
    rows = [("c1", "insert", 1, '{"type": "ORDER", "details": null}'), ("c2", "delete", 2, None)]
    changes = spark.createDataFrame(rows, "change_id string, operation_type string, "
                                          "document_id long, full_document string")
    (env,) = audit_ops.insert_envelopes(changes).collect()
    (dec,) = audit_ops.decode_envelopes(audit_ops.insert_envelopes(changes)).collect()
    assert json.loads(env.value)["payload"] == rows[0][3]
    assert dec.type == "ORDER" and dec.name is None


def test_attached_year_directories_form_one_table(spark, sf001, tmp_path):
    from pyspark.sql import types as T
    sales_rows = spark.read.parquet(f"{sf001}/sales_all_years.parquet").select(
        "rowid", "saleamount", "yr")
    years = {}
    for yr in (2019, 2020):
        folder = str(tmp_path / f"sales_{yr}")
        sales_rows.where(f"yr = {yr}").drop("yr").write.parquet(folder)
        years[yr] = folder
    schema = T.StructType([T.StructField("rowid", T.LongType()),
                           T.StructField("saleamount", T.DoubleType()),
                           T.StructField("yr", T.IntegerType())])
    catalog.declare_partitioned_table(spark, "sales_attached_test", schema, ["yr"],
                                      str(tmp_path / "table"))
    table = catalog.attach_partitions(spark, "sales_attached_test", "yr", years)
    got = {r.yr: r.n for r in table.groupBy("yr").count().withColumnRenamed("count", "n")
           .collect()}
    want = {r.yr: r.n for r in sales_rows.where("yr IN (2019, 2020)").groupBy("yr").count()
            .withColumnRenamed("count", "n").collect()}
    assert got == want


def test_reformatting_a_csv_table_rereads_the_same_files(spark, tmp_path):
    from mercata.operators.listing import LISTING_CSV_OPTIONS, LISTING_HEADER, LISTING_SCHEMA
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up listing file: one name holds a comma inside quotes.
    (folder / "a.csv").write_text(
        LISTING_HEADER + "\n"
        + '"Lumpra, Inc",UBIHA,16.54,$53.2M,53249650,2010,Health Care,Insurance,n/a\n'
        + "Pralo Corp,QQKGA,1.5,n/a,n/a,n/a,Finance,Steel,\n")
    before = os.listdir(folder)
    table = catalog.declare_csv_table(spark, "listing_reformat_test", LISTING_SCHEMA,
                                      str(folder), {"header": "true", "quote": "'"})
    assert {r.name for r in table.collect()} == {'"Lumpra', "Pralo Corp"}
    table = catalog.reformat_csv_table(spark, "listing_reformat_test", dict(LISTING_CSV_OPTIONS))
    rows = {r.name: r for r in table.collect()}
    assert set(rows) == {"Lumpra, Inc", "Pralo Corp"}
    assert rows["Lumpra, Inc"].ipoyear == 2010 and rows["Pralo Corp"].marketcapamount is None
    assert os.listdir(folder) == before
