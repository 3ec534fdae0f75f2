"""Sales over time: a cube kept up to date year by year, and how long companies stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.operators.sales import clean_lines

#: Binary logarithm of the registers of an order sketch; its error is about 0.8%.
SKETCH = 14


def cube_shares(sales: DataFrame) -> DataFrame:
    """What sales lines add to the cube, per order month and category, in mergeable form.

    Distinct orders are held as a sketch, since their numbers can't be added up.
    """
    return (clean_lines(sales)
            .groupBy(F.col("ordermonthyear").alias("order_month"),
                     F.col("productcategory").alias("category"))
            .agg(F.count("*").alias("lines"), F.sum("saleamount").alias("total_sales"),
                 F.count("saleamount").alias("amounts"),
                 F.hll_sketch_agg("orderid", SKETCH).alias("orders")))


def cube_of_shares(shares: DataFrame) -> DataFrame:
    """The sales cube at all subtotal levels, from the shares of any number of loads."""
    cube = shares.cube("order_month", "category").agg(
        F.grouping_id().cast("int").alias("grp"), F.sum("lines").alias("lines"),
        F.sum("total_sales").alias("total_sales"), F.sum("amounts").alias("amounts"),
        F.hll_union_agg("orders").alias("orders"))
    return cube.where("lines > 0").select(
        "order_month", "category", "grp", "lines", "total_sales",
        F.try_divide("total_sales", "amounts").alias("mean_sale"),
        F.coalesce(F.hll_sketch_estimate("orders"), F.lit(0)).alias("approx_orders"))


def company_retention(sales: DataFrame) -> DataFrame:
    """How many companies of each starting quarter order in the quarters after it.

    Companies are told apart by name without regard to case and outer spaces. Sales are
    summed per company and quarter first, so a company with very many lines is one row a
    quarter from there on.
    """
    company = F.btrim(F.lower("companyname"))
    quarters = (clean_lines(sales).where("orderdate is not null and companyname is not null")
                .groupBy(company.alias("company"), F.trunc("orderdate", "quarter").alias("quarter"))
                .agg(F.sum("saleamount").alias("amount")))
    first = F.min("quarter").over(Window.partitionBy("company"))
    later = (F.months_between("quarter", "cohort") / 3).cast("int")
    retained = (quarters.withColumn("cohort", first)
                .groupBy("cohort", later.alias("quarters_later"))
                .agg(F.count("*").alias("companies"), F.sum("amount").alias("total_sales")))
    # All companies of a cohort order in its first quarter.
    size = F.max(F.when(F.col("quarters_later") == 0, F.col("companies"))).over(
        Window.partitionBy("cohort"))
    return retained.select("cohort", "quarters_later", "companies",
                           (F.col("companies") / size).alias("share"), "total_sales")
