"""Sales warehouse jobs over the raw tables in a data folder.

Each job takes ``(spark, data_dir)``, reads ``sales_all_years`` (and the
listing or VIP tables where it needs them) and returns the result
DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.operators import client_names
from mercata.operators import sales as ops
from mercata.operators import sales_history as history
from mercata.sources import catalog, files
from mercata.sources.tables import read_if_exists, read_table
from mercata.workspace import run_dir, unique_name


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_all_years")


def _clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_listing")


def _vips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vip_names")


def monthly_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_sales_stats(_sales(spark, data_dir))


def monthly_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_category_stats(_sales(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str, yr: int = 2021) -> DataFrame:
    return ops.product_sales(_sales(spark, data_dir), yr)


def product_sales_having(spark: SparkSession, data_dir: str, yr: int = 2021,
                         threshold: float = 100000) -> DataFrame:
    return ops.product_sales_having(_sales(spark, data_dir), yr, threshold)


def sales_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_grouping_sets(_sales(spark, data_dir))


def sales_grouping_sets_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_grouping_sets_id(_sales(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_cube(_sales(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_rollup(_sales(spark, data_dir))


def avg_project_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_project_duration(_sales(spark, data_dir))


def region_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.region_what_if(_sales(spark, data_dir))


def client_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.client_composite_keys(_clients(spark, data_dir))


def sales_quote_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quote_amounts(_sales(spark, data_dir))


def wage_margin_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.wage_margin_bounds(_sales(spark, data_dir))


def random_sale_scaling(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return ops.random_sale_scaling(_sales(spark, data_dir), seed)


def sales_project_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.project_durations(_sales(spark, data_dir))


def sales_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.month_ends(_sales(spark, data_dir))


def sales_size_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.size_buckets(_sales(spark, data_dir))


def sales_year_preview(spark: SparkSession, data_dir: str, yr: int = 2021,
                       n: int = 100) -> DataFrame:
    return ops.year_preview(_sales(spark, data_dir), yr, n)


def sales_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.projection(_sales(spark, data_dir))


def sales_date_range(spark: SparkSession, data_dir: str, yr: int = 2021,
                     start: str = "2021-03-01", end: str = "2021-06-30") -> DataFrame:
    return ops.date_range(_sales(spark, data_dir), yr, start, end)


def sales_client_join_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.client_join_count(_sales(spark, data_dir), _clients(spark, data_dir))


def client_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.client_sales(_sales(spark, data_dir), _clients(spark, data_dir))


def vip_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vip_sales_rows(_sales(spark, data_dir), _vips(spark, data_dir))


def vip_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vip_category_sales(_sales(spark, data_dir), _vips(spark, data_dir))


def vip_client_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.vip_client_sales(_sales(spark, data_dir), _vips(spark, data_dir),
                                _clients(spark, data_dir))


def sales_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.exact_duplicates(_sales(spark, data_dir))


def sales_distinct_orders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_orders_approx(_sales(spark, data_dir))


def sales_partitioned_write(spark: SparkSession, data_dir: str,
                            table: str | None = None) -> DataFrame:
    """Load every sales line into a table partitioned by year and count each year's rows.

    The table is declared with the input's column types and ``yr`` as its
    partition column, so each year is its own directory and a filter on
    ``yr`` reads only that directory. Loading does not clean: header lines
    and repeats are stored like any row.
    """
    sales = _sales(spark, data_dir)
    name = table or unique_name("sales_all_years")
    schema = T.StructType([f for f in sales.schema.fields if f.name != "yr"]
                          + [T.StructField("yr", T.IntegerType())])
    catalog.declare_partitioned_table(spark, name, schema, ["yr"],
                                      run_dir(spark, "sales-table"))
    catalog.insert_into(sales, name, partition_by=["yr"])
    return (spark.table(name).groupBy("yr").agg(F.count(F.lit(1)).alias("rows")))


def vip_lookup_load(spark: SparkSession, data_dir: str, table: str = "vip_clients") -> DataFrame:
    """Replace the VIP lookup table with the names of ``vip_names`` and read it back."""
    return catalog.load_lookup_table(spark, table, _vips(spark, data_dir),
                                     run_dir(spark, "vip-lookup"))


def sales_clean_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the sales lines cleaned into ``path/sales``, one directory per year, and read them.

    Lines under a wrong year or without order date go to ``path/rejects`` with all their
    columns. Loading again replaces every year by the same rows.
    """
    root, sales = path or run_dir(spark, "clean-sales"), _sales(spark, data_dir)
    lines = client_names.distinct_lines(sales)
    good = client_names.with_listed_names(lines.where(client_names.in_its_year()),
                                          _clients(spark, data_dir))
    files.append_partitioned(good, f"{root}/sales", "yr", mode="overwrite")
    files.append_partitioned(lines.where(~client_names.in_its_year()), f"{root}/rejects", "yr",
                             mode="overwrite")
    table = read_if_exists(spark, f"{root}/sales", sales.schema)
    return (good if table is None else table).select(
        "rowid", "orderid", "orderdate", "companyname", "productkey", "saleamount", "yr")


def sales_client_matches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Sales of each listed client over all similar spellings; those are kept in ``path``."""
    sales, path = _sales(spark, data_dir), path or run_dir(spark, "client-spellings")
    spellings = client_names.client_spellings(sales, _clients(spark, data_dir))
    files.write_parquet(spellings, path)
    return client_names.client_match_totals(sales, spark.read.parquet(path))


def refresh_cube(sales: DataFrame, yr: int, path: str) -> DataFrame:
    """Put one year's sales into the stored cube, in place of the year's former share.

    Only that year's lines are read, and what earlier years have stored.
    """
    spark = sales.sparkSession
    shares = history.cube_shares(sales.where(F.col("yr") == yr)).withColumn("yr", F.lit(yr))
    files.append_partitioned(shares, f"{path}/shares", "yr", mode="overwrite")
    stored = read_if_exists(spark, f"{path}/shares", shares.schema)
    files.write_parquet(history.cube_of_shares(shares if stored is None else stored),
                        f"{path}/cube", mode="overwrite")
    return spark.read.parquet(f"{path}/cube")


def sales_cube_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The stored sales cube after each year's sales have arrived, one year after another."""
    sales, path = _sales(spark, data_dir), path or run_dir(spark, "sales-cube")
    years = sorted(row.yr for row in sales.select("yr").distinct().collect())
    cube = history.cube_of_shares(history.cube_shares(sales.limit(0)))
    for yr in years:
        cube = refresh_cube(sales, yr, path)
    return cube


def sales_company_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.company_retention(_sales(spark, data_dir))


# Expected-result SQL (DuckDB dialect, over views named after the raw tables) that
# states what the jobs above return; tests compare each job with its SQL.

_REAL_LINES = "NOT (rowid IS NULL AND orderdate IS NULL)"

MONTHLY_SALES_STATS_SQL = f"""
SELECT ordermonthyear AS order_month, count(*) AS order_count, sum(saleamount) AS total_sales,
       avg(saleamount) AS avg_sales, min(saleamount) AS min_sales, max(saleamount) AS max_sales
FROM sales_all_years WHERE {_REAL_LINES} AND ordermonthyear IS NOT NULL
GROUP BY 1 ORDER BY 1 DESC
"""

MONTHLY_CATEGORY_STATS_SQL = f"""
SELECT ordermonthyear AS order_month, productcategory AS category, count(*) AS order_count,
       sum(saleamount) AS total_sales, avg(saleamount) AS avg_sales,
       min(saleamount) AS min_sales, max(saleamount) AS max_sales
FROM sales_all_years WHERE {_REAL_LINES} AND ordermonthyear IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_SALES_SQL = f"""
SELECT productcategory, productsubcategory, productkey, sum(saleamount) AS total_sales
FROM sales_all_years WHERE yr = 2021 AND {_REAL_LINES}
GROUP BY 1, 2, 3
"""

PRODUCT_SALES_HAVING_SQL = f"""
SELECT productcategory, productsubcategory, productkey, sum(saleamount) AS total_sales
FROM sales_all_years WHERE yr = 2021 AND {_REAL_LINES}
GROUP BY 1, 2, 3 HAVING sum(saleamount) > 100000
"""

SALES_GROUPING_SETS_SQL = f"""
SELECT ordermonthyear AS order_month, productcategory AS category, sum(saleamount) AS total_sales
FROM sales_all_years WHERE {_REAL_LINES}
GROUP BY GROUPING SETS ((ordermonthyear), (productcategory))
"""

SALES_GROUPING_SETS_ID_SQL = f"""
SELECT ordermonthyear AS order_month, productcategory AS category,
       CAST(grouping(ordermonthyear, productcategory) AS INTEGER) AS grp,
       sum(saleamount) AS total_sales
FROM sales_all_years WHERE {_REAL_LINES}
GROUP BY GROUPING SETS ((ordermonthyear, productcategory), (ordermonthyear), (productcategory))
"""

SALES_CUBE_SQL = f"""
SELECT ordermonthyear AS order_month, productcategory AS category,
       CAST(grouping(ordermonthyear, productcategory) AS INTEGER) AS grp,
       sum(saleamount) AS total_sales
FROM sales_all_years WHERE {_REAL_LINES}
GROUP BY CUBE (ordermonthyear, productcategory)
"""

SALES_ROLLUP_SQL = f"""
SELECT ordermonthyear AS order_month, productcategory AS category,
       CAST(grouping(ordermonthyear, productcategory) AS INTEGER) AS grp,
       sum(saleamount) AS total_sales
FROM sales_all_years WHERE {_REAL_LINES}
GROUP BY ROLLUP (ordermonthyear, productcategory)
"""

AVG_PROJECT_DURATION_SQL = f"""
SELECT productcategory, productsubcategory, CAST(year(orderdate) AS INTEGER) AS y,
       CAST(month(orderdate) AS INTEGER) AS m, avg(projectcompletedate - orderdate) AS duration
FROM sales_all_years WHERE {_REAL_LINES}
GROUP BY 1, 2, 3, 4 ORDER BY 3, 4
"""

REGION_WHAT_IF_SQL = f"""
SELECT CASE WHEN lower(region) IN ('west', 'south') THEN 'Southwest' ELSE region END AS new_region,
       CAST(year(orderdate) AS INTEGER) AS y, sum(saleamount) AS total_sales
FROM sales_all_years WHERE {_REAL_LINES}
GROUP BY 1, 2
"""

CLIENT_COMPOSITE_KEYS_SQL = r"""
WITH p AS (
  SELECT name, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS stripped,
         CASE WHEN regexp_matches(summaryquote, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\s]+')
              THEN regexp_extract(summaryquote, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\s]+([^?#]*)', 1)
         END AS path
  FROM company_listing)
SELECT name, stripped, path, substring(path, 9, 4) AS symbol_fixed,
       CASE WHEN strpos(path, '/') > 0 AND strpos(substring(path, strpos(path, '/') + 1), '/') > 0
            THEN substring(path, strpos(path, '/') + strpos(substring(path, strpos(path, '/') + 1), '/') + 1, 4)
            ELSE substring(path, 1, 4) END AS symbol_after_slash,
       stripped || '-' || substring(path, 9, 4) AS cust_key
FROM p
"""

SALES_QUOTE_AMOUNTS_SQL = """
SELECT orderid, orderdate, quantity, rate, discountpct,
       quantity * rate * (1 - discountpct) AS quote_amt,
       round(quantity * rate * (1 - discountpct)) AS quote_amt_round
FROM sales_all_years
"""

WAGE_MARGIN_BOUNDS_SQL = """
SELECT rowid, wagemargin, CAST(floor(wagemargin) AS BIGINT) AS wage_margin_floor,
       CAST(ceil(wagemargin) AS BIGINT) AS wage_margin_ceil
FROM sales_all_years
"""

SALES_PROJECT_DURATIONS_SQL = """
SELECT orderid, orderdate, projectcompletedate,
       CAST(projectcompletedate - orderdate AS INTEGER) AS duration
FROM sales_all_years
"""

SALES_MONTH_ENDS_SQL = """
SELECT DISTINCT last_day(orderdate) AS month_end, orderdate
FROM sales_all_years WHERE orderdate IS NOT NULL
"""

SALES_SIZE_BUCKETS_SQL = """
SELECT orderid, saleamount,
       CASE WHEN saleamount > 5000 THEN 1 ELSE 0 END AS large_sale,
       CASE WHEN saleamount > 5000 THEN 'large' WHEN saleamount > 1000 THEN 'medium'
            ELSE 'small' END AS sales_size
FROM sales_all_years
"""

SALES_PROJECTION_SQL = """
SELECT orderdate AS order_date, saleamount AS sales, rowid AS row_num FROM sales_all_years
"""

SALES_DATE_RANGE_SQL = f"""
SELECT rowid, orderid, orderdate, companyname, saleamount
FROM sales_all_years
WHERE yr = 2021 AND {_REAL_LINES} AND orderdate BETWEEN DATE '2021-03-01' AND DATE '2021-06-30'
"""

SALES_CLIENT_JOIN_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM sales_all_years WHERE {_REAL_LINES}) AS rows_before,
       (SELECT count(*) FROM sales_all_years s JOIN company_listing c ON s.companyname = c.name
        WHERE {_REAL_LINES}) AS rows_after
"""

CLIENT_SALES_SQL = f"""
SELECT c.marketcaplabel, c.marketcapamount, c.name, c.ipoyear, c.symbol,
       count(DISTINCT s.orderid) AS order_count, sum(s.saleamount) AS total_sales
FROM sales_all_years s JOIN company_listing c ON s.companyname = c.name
WHERE {_REAL_LINES}
GROUP BY 1, 2, 3, 4, 5 ORDER BY 2 DESC
"""

VIP_SALES_ROWS_SQL = """
SELECT rowid, orderid, orderdate, companyname, productcategory, saleamount
FROM sales_all_years
WHERE companyname IN (SELECT name FROM vip_names)
"""

VIP_CATEGORY_SALES_SQL = """
SELECT companyname, productcategory, count(DISTINCT orderid) AS order_count,
       sum(saleamount) AS total_sales
FROM sales_all_years
WHERE companyname IN (SELECT name FROM vip_names)
GROUP BY 1, 2
"""

VIP_CLIENT_SALES_SQL = """
SELECT s.companyname, s.productcategory, c.marketcaplabel, c.marketcapamount, c.ipoyear,
       c.symbol, count(DISTINCT s.orderid) AS order_count, sum(s.saleamount) AS total_sales
FROM (SELECT * FROM sales_all_years
      WHERE companyname IN (SELECT name FROM vip_names)) s
JOIN company_listing c ON s.companyname = c.name
GROUP BY 1, 2, 3, 4, 5, 6
"""

SALES_EXACT_DUPLICATES_SQL = f"""
SELECT rowid, orderid, copies FROM (
  SELECT *, count(*) AS copies FROM sales_all_years WHERE {_REAL_LINES} GROUP BY ALL)
WHERE copies > 1
"""

SALES_PARTITIONED_WRITE_SQL = """
SELECT yr, count(*) AS rows FROM sales_all_years GROUP BY yr
"""

VIP_LOOKUP_LOAD_SQL = """
SELECT name FROM vip_names
"""

_STRIPPED = "regexp_replace(lower({}), '[^a-z0-9]', '', 'g')"

SALES_CLEAN_LOAD_SQL = f"""
WITH listed AS (
  SELECT {_STRIPPED.format("name")} AS key, min(name) AS name FROM company_listing
  GROUP BY 1 HAVING count(DISTINCT name) = 1 AND key <> ''),
lines AS (SELECT DISTINCT * FROM sales_all_years WHERE {_REAL_LINES})
SELECT rowid, orderid, orderdate, coalesce(listed.name, companyname) AS companyname, productkey,
       saleamount, yr
FROM lines LEFT JOIN listed ON key = {_STRIPPED.format("companyname")}
WHERE year(orderdate) = yr
"""

SALES_CLIENT_MATCHES_SQL = f"""
WITH lines AS (SELECT * FROM sales_all_years WHERE {_REAL_LINES}),
pieces AS (
  SELECT name, key, list_distinct([key[i:i + 2] FOR i IN range(1, length(key) - 1)]) AS pieces
  FROM (SELECT name, {_STRIPPED.format("name")} AS key FROM (
          SELECT companyname AS name FROM lines UNION SELECT name FROM company_listing))
  WHERE length(key) >= 3),
pairs AS (
  SELECT a.name AS companyname, b.name AS client,
         len(list_intersect(a.pieces, b.pieces)) AS shared,
         shared / (len(a.pieces) + len(b.pieces) - shared) AS similarity
  FROM pieces a JOIN pieces b ON list_has_any(a.pieces, b.pieces)
  WHERE a.name IN (SELECT companyname FROM lines) AND b.name IN (SELECT name FROM company_listing)),
best AS (
  SELECT companyname, client FROM pairs WHERE similarity >= 0.7
  QUALIFY row_number() OVER (PARTITION BY companyname
                             ORDER BY similarity DESC, client <> companyname, client) = 1)
SELECT client, count(DISTINCT companyname) AS spellings, count(DISTINCT orderid) AS order_count,
       sum(saleamount) AS total_sales
FROM lines JOIN best USING (companyname) GROUP BY client
"""

SALES_COMPANY_RETENTION_SQL = f"""
WITH quarters AS (
  SELECT trim(lower(companyname)) AS company, date_trunc('quarter', orderdate) AS quarter,
         sum(saleamount) AS amount
  FROM sales_all_years WHERE {_REAL_LINES} AND orderdate IS NOT NULL AND companyname IS NOT NULL
  GROUP BY 1, 2),
cohorts AS (SELECT *, min(quarter) OVER (PARTITION BY company) AS cohort FROM quarters),
sizes AS (SELECT cohort, count(DISTINCT company) AS size FROM cohorts GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort,
       CAST(date_diff('quarter', cohort, quarter) AS INTEGER) AS quarters_later,
       count(*) AS companies, count(*) / any_value(size) AS share, sum(amount) AS total_sales
FROM cohorts JOIN sizes USING (cohort) GROUP BY 1, 2
"""
