"""Loads that may run again, streams in any number of batches, and key ranges, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercata.operators import log_events
from mercata.plans import logs, sales
from mercata.sources.tables import read_table
from mercata.streaming import visits

from .oracle import compare

NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _record(offset: int, seconds: float, partition: int = 0, action: str = "FAQ",
            value: bytes | None = None) -> tuple:
    made = json.dumps({"visitDate": str(1714521600000 + int(seconds * 1000)), "lastAction": action,
                       "duration": 10}).encode()
    return None, value or made, "visits", partition, offset, NOW


def test_carts_are_found_across_restarts(spark, tmp_path):
    schema = "visitor_id long, visit_time timestamp, last_action string"

    def at(minutes: float, visitor: int | None, action: str) -> tuple:
        return visitor, NOW + dt.timedelta(minutes=minutes), action

    batches = [[at(0, 1, "shopping_cart"), at(0, 2, "SHOPPING_CART"), at(5, None, "SHOPPING_CART"),
                at(0, 3, "SHOPPING_CART")],
               [at(29, 1, "FAQ"), at(30, 2, "PAYMENT_PAGE"), at(20, 3, "PAYMENT_PAGE")],
               [at(600, 9, "FAQ")]]
    out, topic = str(tmp_path / "out"), str(tmp_path / "visits")
    for batch in batches:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(topic)
        visits.run_to_end(visits.abandoned_carts(spark.readStream.schema(schema).parquet(topic), out,
                                                 str(tmp_path / "checkpoint")))
    got = visits.read_batch_table(spark, out, schema=visits.CART_TABLE_SCHEMA)
    ends = got.select("visitor_id", ((F.unix_seconds("session_end") - int(NOW.timestamp())) / 60)
                      .alias("minutes")).collect()
    # Visitor 2 came back after 30 minutes exactly, which is another session.
    assert sorted(map(tuple, ends)) == [(1, 29.0), (2, 0.0)]


def test_events_are_the_same_however_files_are_cut(spark, tmp_path):
    lines = ["  first line of the file"]
    for i in range(3000):
        lines += [f"event {i}", *(f"\tat frame {j} é" for j in range(i % 7))] + [""] * (i % 11 == 0)
    folder = tmp_path / "files" / "path=one.log"
    folder.mkdir(parents=True)
    (folder / "part").write_text("\n".join(lines) + "\n\r \n")
    want = []
    for number, line in enumerate([*lines, "\r "], 1):
        if line[:1] in (" ", "\t") and want:
            want[-1][1].append(line)
        else:
            want.append((number, [line]))
    want = [("one.log", first, len(part), "\n".join(part)) for first, part in want]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for i, splits in enumerate([1, 50]):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 + (1 << 17) // splits))
            read = log_events.read_lines(spark, str(tmp_path / "files"))
            assert splits == 1 or read.select("block").distinct().count() > 20
            got = logs.log_events(spark, str(tmp_path / "files"), str(tmp_path / f"lines{i}"))
            assert sorted(map(tuple, got.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_cube_of_yearly_loads_equals_one_of_all_rows(spark, sf001, tmp_path):
    def exact(cube):
        return [tuple(r)[:-1] for r in cube.collect()]

    lines = read_table(spark, sf001, "sales_all_years")
    got = sales.sales_cube_refresh(spark, sf001, str(tmp_path / "cube"))
    once = sales.history.cube_of_shares(sales.history.cube_shares(lines))
    assert compare(exact(got), exact(once)) is None
    orders = {(r.order_month, r.category, r.grp): r.n for r in sales.ops.clean_lines(lines).cube(
        F.col("ordermonthyear").alias("order_month"), F.col("productcategory").alias("category")).agg(
            F.grouping_id().alias("grp"), F.count_distinct("orderid").alias("n")).collect()}
    for r in got.collect():
        n = orders[r.order_month, r.category, r.grp]
        assert abs(r.approx_orders - n) <= max(1, 0.05 * n)
    # Loading a year again replaces its share, and reads no other year.
    only = lines.where("yr = 2021")
    assert compare(exact(sales.refresh_cube(only, 2021, str(tmp_path / "cube"))), exact(once)) is None


def test_a_second_clean_load_changes_nothing(spark, sf001, tmp_path):
    data, path = str(tmp_path / "data"), str(tmp_path / "clean")
    lines = read_table(spark, sf001, "sales_all_years")
    # Made up: some lines also stand under the year before their order.
    misplaced = lines.where("rowid % 100 = 0").withColumn("yr", (F.col("yr") - 1).cast("int"))
    lines.union(misplaced).write.parquet(f"{data}/sales_all_years.parquet")
    read_table(spark, sf001, "company_listing").write.parquet(f"{data}/company_listing.parquet")
    first = sales.sales_clean_load(spark, data, path).collect()
    assert compare(first, sales.sales_clean_load(spark, sf001, f"{path}-other").collect()) is None
    assert compare(sales.sales_clean_load(spark, data, path).collect(), first) is None
    rejects = spark.read.parquet(f"{path}/rejects").select(*lines.columns)
    assert compare(rejects.collect(), misplaced.distinct().collect()) is None
