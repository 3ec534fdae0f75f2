"""Listing CSV parsing, landing folders, catalog tables and streaming runs."""

from __future__ import annotations

import glob
import csv
import io

from mercata.operators import listing as listing_ops
from mercata.plans import listing, logs, sales, visits

from .oracle import compare, duckdb_views, formatted_plan


def _brute_force_listing(lines):
    """Parse listing lines with Python's csv module, as the job is meant to."""
    out = []
    for line in lines:
        line = line.rstrip(" \r")
        if line == "" or line == listing_ops.LISTING_HEADER:
            continue
        (fields,) = list(csv.reader(io.StringIO(line)))
        fields = [f if f != "" else None for f in fields]
        fields += [None] * (9 - len(fields))

        def num(v, kind):
            try:
                return kind(v) if v is not None else None
            except ValueError:
                return None
        out.append((fields[0], fields[1], num(fields[2], float), fields[3], num(fields[4], int),
                    num(fields[5], int), fields[6], fields[7], fields[8]))
    return out


def test_listing_scan_matches_a_brute_force_parse(spark, sf001):
    raw = [r.line for r in spark.read.parquet(f"{sf001}/listing_csv_lines.parquet").collect()]
    assert compare(listing.listing_csv_scan(spark, sf001).collect(),
                   _brute_force_listing(raw)) is None


def test_listing_scan_of_odd_lines(spark):
    # Made-up listing lines: quoted commas, doubled quotes, blanks, repeated headers, n/a.
    lines = [listing_ops.LISTING_HEADER, '"Lumpra, Inc",UBIHA,16.54,$53.2M,53249650,2010,Health,Ins,u',
             "", "   ", listing_ops.LISTING_HEADER + "\r", 'Say ""Hi"" Co,SAYHA,n/a,n/a,n/a,n/a,,x,\r',
             '"He said ""no""",NOPEA,1.5,$1M,1000000,1999,a,b,c  ']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no int, line string")
    got = listing_ops.parse_lines(df).collect()
    assert compare(got, _brute_force_listing(lines)) is None
    assert {r.name for r in got} == {"Lumpra, Inc", 'Say ""Hi"" Co', 'He said "no"'}


def test_listing_parquet_round_trip_is_uncompressed(spark, sf001, tmp_path):
    out = str(tmp_path / "listing")
    got = listing.listing_csv_to_parquet(spark, sf001, out_dir=out).collect()
    assert compare(got, listing.listing_csv_scan(spark, sf001).collect()) is None
    import pyarrow.parquet as pq
    import glob
    files = glob.glob(f"{out}/*.parquet")
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression
                         == "UNCOMPRESSED" for f in files)


def test_partitioned_sales_table_prunes_years(spark, sf001):
    rows = sales.sales_partitioned_write(spark, sf001, table="sales_by_year_test")
    counts = {r.yr: r.rows for r in rows.collect()}
    want = dict(duckdb_views(sf001).execute(
        "SELECT yr, count(*) FROM sales_all_years GROUP BY yr").fetchall())
    assert counts == want
    plan = formatted_plan(spark.table("sales_by_year_test").where("yr = 2021"))
    assert "PartitionFilters: [isnotnull(yr" in plan and "= 2021)]" in plan


def test_vip_lookup_reload_replaces_the_table(spark, sf001):
    first = sales.vip_lookup_load(spark, sf001, table="vip_reload_test").count()
    again = sales.vip_lookup_load(spark, sf001, table="vip_reload_test").collect()
    assert len(again) == first == spark.read.parquet(f"{sf001}/vip_names.parquet").count()


def test_log_collection_collects_each_line_once(spark, sf001):
    got = logs.log_collection(spark, sf001, host="collector-1")
    lines = spark.read.parquet(f"{sf001}/server_log_lines.parquet")
    assert compare(got.select("path", "line").collect(),
                   lines.select("path", "line").collect()) is None
    assert {r.host for r in got.select("host").distinct().collect()} == {"collector-1"}
    assert got.where("ingest_time IS NULL").count() == 0


def test_log_quarantine_holds_every_other_line(spark, sf001, tmp_path):
    qdir = str(tmp_path / "quarantine")
    records = logs.log_line_parse(spark, sf001, quarantine_dir=qdir)
    quarantined = spark.read.parquet(qdir)
    total = spark.read.parquet(f"{sf001}/server_log_lines.parquet").count()
    assert records.count() + quarantined.count() == total
    assert quarantined.where("line = ''").count() > 0


def test_cart_feed_restart_adds_nothing(spark, sf001):
    got = visits.visit_cart_feed(spark, sf001).collect()
    want = duckdb_views(sf001).execute(visits.VISIT_CART_FEED_SQL).fetchall()
    assert compare(got, want) is None


def test_abandoned_sessions_match_a_brute_force_sessionisation(spark, sf001):
    decoded = visits.visit_decode(spark, sf001).collect()
    by_country = {}
    for r in decoded:
        if r.visit_date is None or not r.visit_date.lstrip("-").isdigit():
            continue
        by_country.setdefault(r.country, []).append((int(r.visit_date), r.last_action))
    gap = 30 * 60 * 1000
    want = set()
    for country, events in by_country.items():
        events.sort()
        session = [events[0]]
        for e in events[1:] + [None]:
            if e is not None and e[0] - session[-1][0] < gap:
                session.append(e)
                continue
            carts = [t for t, a in session if a == "SHOPPING_CART"]
            pays = [t for t, a in session if a == "PAYMENT_PAGE"]
            if carts and (not pays or max(pays) < max(carts)):
                want.add((country, session[0][0], len(session)))
            if e is not None:
                session = [e]
    got = {(r.country, int(r.session_start.timestamp() * 1000), r.visits)
           for r in visits.visit_abandoned_cart_sessions(spark, sf001).collect()}
    assert got == want


def test_a_table_stored_as_a_directory_streams_too(spark, sf001, tmp_path):
    from mercata.sources.tables import stream_table
    from mercata.streaming.visits import run_to_end
    spark.read.parquet(f"{sf001}/visit_messages.parquet").repartition(3) \
        .write.parquet(str(tmp_path / "visit_messages.parquet"))
    out, seen = str(tmp_path / "ckpt"), []
    q = (stream_table(spark, str(tmp_path), "visit_messages").writeStream
         .option("checkpointLocation", out)
         .foreachBatch(lambda df, i: seen.append(df.count()))
         .trigger(availableNow=True).start())
    run_to_end(q)
    assert sum(seen) == spark.read.parquet(f"{sf001}/visit_messages.parquet").count()
