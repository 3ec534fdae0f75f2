"""Sales jobs whose results are random, approximate or open: checked by their laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mercata.operators import sales as ops
from mercata.plans import sales

from .oracle import duckdb_views


def test_random_sale_scaling_laws(spark, sf001):
    rows = sales.random_sale_scaling(spark, sf001, seed=7).collect()
    total = spark.read.parquet(f"{sf001}/sales_all_years.parquet").count()
    assert len(rows) == total
    assert all(0 <= r.draw < 1 for r in rows)
    for r in rows:
        if r.saleamount is None:
            assert r.rand_sale_amount is None
        else:
            assert abs(r.rand_sale_amount) <= math.ceil(abs(r.saleamount))
    assert abs(sum(r.draw for r in rows) / len(rows) - 0.5) < 0.01
    ratios = [r.rand_sale_amount / r.saleamount for r in rows if r.saleamount]
    assert abs(sum(ratios) / len(ratios) - 0.5) < 0.02


def test_year_preview_is_a_sub_multiset_of_the_year(spark, sf001):
    preview = sales.sales_year_preview(spark, sf001, yr=2021, n=100).collect()
    year = (spark.read.parquet(f"{sf001}/sales_all_years.parquet").where("yr = 2021")
            .select("rowid", "orderid", "orderdate", "companyname", "productkey", "saleamount",
                    "yr").collect())
    assert len(preview) == min(100, len(year))
    pool = {}
    for r in year:
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in preview:
        assert pool.get(tuple(r), 0) > 0
        pool[tuple(r)] -= 1


def test_year_preview_returns_the_whole_year_when_small(spark, sf001):
    got = sales.sales_year_preview(spark, sf001, yr=2021, n=10 ** 9).count()
    assert got == spark.read.parquet(f"{sf001}/sales_all_years.parquet").where("yr = 2021").count()


def test_distinct_orders_estimate_within_five_percent(spark, sf001):
    got = {r.companyname: r.approx_orders
           for r in sales.sales_distinct_orders_approx(spark, sf001).collect()}
    exact = dict(duckdb_views(sf001).execute(
        "SELECT companyname, count(DISTINCT orderid) FROM sales_all_years "
        "WHERE NOT (rowid IS NULL AND orderdate IS NULL) GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for name, n in exact.items():
        if n == 0:
            assert got[name] == 0
        else:
            assert abs(got[name] - n) / n <= 0.05, (name, got[name], n)


def test_cube_levels_each_add_up_to_the_grand_total(spark, sf001):
    rows = sales.sales_cube(spark, sf001).collect()
    grand = [r.total_sales for r in rows if r.grp == 3]
    assert len(grand) == 1
    for level in (0, 1, 2):
        total = sum(r.total_sales or 0 for r in rows if r.grp == level)
        assert math.isclose(total, grand[0], rel_tol=1e-9)


def test_semi_join_never_multiplies_rows(spark):
    # Made-up rows: the VIP list repeats a name and holds one that differs only in case.
    sales_rows = spark.createDataFrame(
        [(1, 10, "2021-01-05", "Acme", "A", 5.0), (1, 10, "2021-01-05", "Acme", "A", 5.0),
         (2, 11, "2021-01-06", "acme", "B", 7.0), (None, None, None, "Acme", None, None)],
        "rowid long, orderid long, orderdate string, companyname string, "
        "productcategory string, saleamount double",
    ).withColumn("orderdate", F.col("orderdate").cast("date"))
    vips = spark.createDataFrame([("Acme",), ("Acme",), ("Other",)], "name string")
    got = ops.vip_sales_rows(sales_rows, vips).collect()
    assert sorted(r.rowid or 0 for r in got) == [0, 1, 1]
    cat = {(r.companyname, r.productcategory): (r.order_count, r.total_sales)
           for r in ops.vip_category_sales(sales_rows, vips).collect()}
    assert cat == {("Acme", "A"): (1, 10.0), ("Acme", None): (0, None)}


def test_client_sales_counts_orders_once_and_amounts_per_listing_copy(spark):
    # Made-up rows: one client listed twice identically, one order with two lines.
    sales_rows = spark.createDataFrame(
        [(1, 10, "2021-01-05", "Acme", 5.0), (2, 10, "2021-01-05", "Acme", 3.0),
         (3, 11, "2021-01-06", "Acme", None)],
        "rowid long, orderid long, orderdate string, companyname string, saleamount double",
    ).withColumn("orderdate", F.col("orderdate").cast("date"))
    listing = spark.createDataFrame(
        [("$1B", 1000, "Acme", 2000, "ACME"), ("$1B", 1000, "Acme", 2000, "ACME")],
        "marketcaplabel string, marketcapamount long, name string, ipoyear int, symbol string")
    (row,) = ops.client_sales(sales_rows, listing).collect()
    assert (row.order_count, row.total_sales) == (2, 16.0)
    (count,) = ops.client_join_count(sales_rows, listing).collect()
    assert (count.rows_before, count.rows_after) == (3, 6)
