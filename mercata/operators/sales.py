"""Sales warehouse analytics over yearly sales lines and the client listing.

All transforms take the raw sales DataFrame (as loaded, header lines
included) and return a DataFrame. Header lines are lines of the CSV header
read as data: their ``rowid`` and ``orderdate`` are both NULL.

Joins are equi-joins on company name. Sales are pre-aggregated to one row per
company (and order, where distinct orders are needed) before they meet the
listing, so a company holding a large share of all lines shuffles as a
handful of partial rows instead of all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.dates import month_end
from mercata.functions.text import (absolute_url_path, fixed_position_symbol, stripped_name,
                                    symbol_after_second_slash)

LARGE_SALE = 5000
MEDIUM_SALE = 1000
# Regions merged into one in the what-if view, compared lower-cased.
MERGED_REGIONS = ("west", "south")
MERGED_REGION_NAME = "Southwest"


def not_header() -> Column:
    """True for real sales lines, false for header lines read as data."""
    return ~(F.col("rowid").isNull() & F.col("orderdate").isNull())


def clean_lines(sales: DataFrame) -> DataFrame:
    return sales.where(not_header())


def _amount_stats(prefix_count: str = "order_count") -> list[Column]:
    amount = F.col("saleamount")
    return [
        F.count(F.lit(1)).alias(prefix_count),
        F.sum(amount).alias("total_sales"),
        F.avg(amount).alias("avg_sales"),
        F.min(amount).alias("min_sales"),
        F.max(amount).alias("max_sales"),
    ]


def monthly_sales_stats(sales: DataFrame) -> DataFrame:
    """Row count and sale amount statistics per order month, newest first."""
    return (clean_lines(sales)
            .where(F.col("ordermonthyear").isNotNull())
            .groupBy(F.col("ordermonthyear").alias("order_month"))
            .agg(*_amount_stats())
            .orderBy(F.desc("order_month")))


def monthly_category_stats(sales: DataFrame) -> DataFrame:
    """Row count and sale amount statistics per order month and product category."""
    return (clean_lines(sales)
            .where(F.col("ordermonthyear").isNotNull())
            .groupBy(F.col("ordermonthyear").alias("order_month"),
                     F.col("productcategory").alias("category"))
            .agg(*_amount_stats()))


def product_sales(sales: DataFrame, yr: int = 2021) -> DataFrame:
    """Total sales per product for one year (the year filter prunes partitions)."""
    return (sales.where(F.col("yr") == F.lit(yr))
            .where(not_header())
            .groupBy("productcategory", "productsubcategory", "productkey")
            .agg(F.sum("saleamount").alias("total_sales")))


def product_sales_having(sales: DataFrame, yr: int = 2021,
                         threshold: float = 100000) -> DataFrame:
    """Products whose total sales for the year are strictly above ``threshold``."""
    return product_sales(sales, yr).where(F.col("total_sales") > F.lit(threshold))


def _month_category(sales: DataFrame) -> DataFrame:
    return clean_lines(sales).select(
        F.col("ordermonthyear").alias("order_month"),
        F.col("productcategory").alias("category"),
        F.col("saleamount"))


def sales_grouping_sets(sales: DataFrame) -> DataFrame:
    """Totals by month and, separately, by category; no grand total."""
    return (_month_category(sales)
            .groupingSets([["order_month"], ["category"]], "order_month", "category")
            .agg(F.sum("saleamount").alias("total_sales")))


def _labelled_totals(grouped) -> DataFrame:
    return grouped.agg(F.grouping_id().cast("int").alias("grp"),
                       F.sum("saleamount").alias("total_sales")).select(
        "order_month", "category", "grp", "total_sales")


def sales_grouping_sets_id(sales: DataFrame) -> DataFrame:
    """Totals per month and category, per month and per category, labelled by level.

    ``grp`` follows the SQL standard: bit set where a column is rolled up,
    month the higher bit (0 both, 1 month only, 2 category only).
    """
    return _labelled_totals(_month_category(sales).groupingSets(
        [["order_month", "category"], ["order_month"], ["category"]],
        "order_month", "category"))


def sales_cube(sales: DataFrame) -> DataFrame:
    """Totals at all four subtotal levels of month and category."""
    return _labelled_totals(_month_category(sales).cube("order_month", "category"))


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Totals per month and category, per month, and overall."""
    return _labelled_totals(_month_category(sales).rollup("order_month", "category"))


def project_durations(sales: DataFrame) -> DataFrame:
    """Days from order to project completion for each line (negative if earlier)."""
    return sales.select("orderid", "orderdate", "projectcompletedate",
                        F.datediff("projectcompletedate", "orderdate").alias("duration"))


def avg_project_duration(sales: DataFrame) -> DataFrame:
    """Mean completion days per category, subcategory, order year and month."""
    return (clean_lines(sales)
            .groupBy("productcategory", "productsubcategory",
                     F.year("orderdate").alias("y"), F.month("orderdate").alias("m"))
            .agg(F.avg(F.datediff("projectcompletedate", "orderdate")).alias("duration"))
            .orderBy("y", "m"))


def merged_region(region: Column) -> Column:
    """``Southwest`` for west or south in any case; other regions unchanged."""
    return (F.when(F.lower(region).isin(*MERGED_REGIONS), F.lit(MERGED_REGION_NAME))
            .otherwise(region))


def region_what_if(sales: DataFrame) -> DataFrame:
    """Total sales per year after merging the west and south regions."""
    return (clean_lines(sales)
            .groupBy(merged_region(F.col("region")).alias("new_region"),
                     F.year("orderdate").alias("y"))
            .agg(F.sum("saleamount").alias("total_sales")))


def quote_amounts(sales: DataFrame) -> DataFrame:
    """Quoted amount ``quantity * rate * (1 - discount)``, raw and rounded half away from zero."""
    amt = F.col("quantity") * F.col("rate") * (F.lit(1) - F.col("discountpct"))
    return sales.select("orderid", "orderdate", "quantity", "rate", "discountpct",
                        amt.alias("quote_amt"), F.round(amt, 0).alias("quote_amt_round"))


def wage_margin_bounds(sales: DataFrame) -> DataFrame:
    """Wage margin rounded down and up to whole numbers."""
    wm = F.col("wagemargin")
    return sales.select("rowid", "wagemargin",
                        F.floor(wm).cast("bigint").alias("wage_margin_floor"),
                        F.ceil(wm).cast("bigint").alias("wage_margin_ceil"))


def random_sale_scaling(sales: DataFrame, seed: int = 42,
                        draw: Column | None = None,
                        scale_draw: Column | None = None) -> DataFrame:
    """A uniform draw per line and the sale amount scaled by a second, independent draw.

    Draws default to seeded ``rand``; callers who need values that do not
    depend on partitioning can pass their own draw columns. Each partition draws with
    the seed plus its number, so the two seeds lie further apart than any such number.
    """
    draw = draw if draw is not None else F.rand(seed)
    scale_draw = scale_draw if scale_draw is not None else F.rand(seed + (1 << 40))
    return sales.select("orderid", "saleamount", draw.alias("draw"),
                        F.round(F.col("saleamount") * scale_draw, 0).alias("rand_sale_amount"))


def month_ends(sales: DataFrame) -> DataFrame:
    """The last day of the month for every distinct order date."""
    return (sales.select("orderdate").where(F.col("orderdate").isNotNull()).distinct()
            .select(month_end(F.col("orderdate")).alias("month_end"), "orderdate"))


def size_buckets(sales: DataFrame) -> DataFrame:
    """A large-sale flag and a small / medium / large bucket per line (NULL is small)."""
    amount = F.col("saleamount")
    return sales.select(
        "orderid", "saleamount",
        F.when(amount > LARGE_SALE, 1).otherwise(0).alias("large_sale"),
        F.when(amount > LARGE_SALE, "large").when(amount > MEDIUM_SALE, "medium")
        .otherwise("small").alias("sales_size"))


def year_preview(sales: DataFrame, yr: int = 2021, n: int | None = 100) -> DataFrame:
    """Any ``n`` rows of one year's partition, unordered (all of them when ``n`` is None)."""
    rows = sales.where(F.col("yr") == F.lit(yr)).select(
        "rowid", "orderid", "orderdate", "companyname", "productkey", "saleamount", "yr")
    return rows.limit(n) if n is not None else rows


def projection(sales: DataFrame) -> DataFrame:
    """Every line with order date, amount and row number under new names."""
    return sales.alias("s").select(F.col("s.orderdate").alias("order_date"),
                                   F.col("s.saleamount").alias("sales"),
                                   F.col("s.rowid").alias("row_num"))


def date_range(sales: DataFrame, yr: int = 2021, start: str = "2021-03-01",
               end: str = "2021-06-30") -> DataFrame:
    """One year's lines with ``start <= orderdate <= end``, header lines removed."""
    return (sales.where(F.col("yr") == F.lit(yr))
            .where(not_header())
            .where(F.col("orderdate").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select("rowid", "orderid", "orderdate", "companyname", "saleamount"))


def client_join_count(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Sales line count before and after an inner join to the listing on company name.

    Both sides are first reduced to a count per name, so the join meets one
    row per company on each side however skewed the sales are.
    """
    per_company = (clean_lines(sales).groupBy("companyname")
                   .agg(F.count(F.lit(1)).alias("lines")))
    per_name = clients.groupBy("name").agg(F.count(F.lit(1)).alias("listed"))
    joined = (per_company.join(per_name, per_company["companyname"] == per_name["name"], "left")
              .select("lines", F.coalesce(F.col("listed"), F.lit(0)).alias("listed")))
    return joined.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum(F.col("lines") * F.col("listed")), F.lit(0)).cast("bigint")
        .alias("rows_after"))


_CLIENT_COLUMNS = ("marketcaplabel", "marketcapamount", "name", "ipoyear", "symbol")


def _orders_per_company(sales: DataFrame, *extra_keys: str) -> DataFrame:
    """One row per company, extra keys and order: the order's summed amount.

    Distinct-order counts and totals are both recoverable from this, and it
    is much smaller than the lines whenever orders have several lines. The
    NULL order, if any, keeps its amounts but is not counted as an order.
    """
    return (sales.groupBy("companyname", *extra_keys, "orderid")
            .agg(F.sum("saleamount").alias("order_total")))


def _order_measures() -> list[Column]:
    return [F.count("orderid").alias("order_count"),
            F.sum(F.col("order_total") * F.col("copies")).alias("total_sales")]


def _listing_with_copies(clients: DataFrame) -> DataFrame:
    """The listing's client columns, identical rows folded into a copy count.

    A sales line joined to two identical listing rows counts twice in a
    total but once as an order; the copy count keeps both right.
    """
    return clients.groupBy(*_CLIENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def client_sales(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Distinct orders and total sales per listed client, largest market cap first."""
    orders = _orders_per_company(clean_lines(sales))
    listing = _listing_with_copies(clients)
    return (orders.join(listing, orders["companyname"] == listing["name"], "inner")
            .groupBy(*_CLIENT_COLUMNS)
            .agg(*_order_measures())
            .orderBy(F.desc("marketcapamount")))


def _vip_lines(sales: DataFrame, vips: DataFrame) -> DataFrame:
    """Every row whose company name equals a VIP's, at most once however often that is listed."""
    return sales.join(vips.select(F.col("name").alias("companyname")), "companyname", "left_semi")


def vip_sales_rows(sales: DataFrame, vips: DataFrame) -> DataFrame:
    """Sales lines whose company is a VIP; a VIP listed twice does not double them."""
    return _vip_lines(sales, vips).select("rowid", "orderid", "orderdate", "companyname",
                                          "productcategory", "saleamount")


def vip_category_sales(sales: DataFrame, vips: DataFrame) -> DataFrame:
    """Distinct orders and total sales per VIP company and product category."""
    return (_vip_lines(sales, vips)
            .groupBy("companyname", "productcategory")
            .agg(F.count_distinct("orderid").alias("order_count"),
                 F.sum("saleamount").alias("total_sales")))


def vip_client_sales(sales: DataFrame, vips: DataFrame, clients: DataFrame) -> DataFrame:
    """VIP sales per company and category with the listing's market cap, IPO year and symbol."""
    orders = _orders_per_company(_vip_lines(sales, vips), "productcategory")
    listing = _listing_with_copies(clients)
    keys = ["companyname", "productcategory", "marketcaplabel", "marketcapamount",
            "ipoyear", "symbol"]
    return (orders.join(listing, orders["companyname"] == listing["name"], "inner")
            .groupBy(*keys).agg(*_order_measures()))


def exact_duplicates(sales: DataFrame) -> DataFrame:
    """Lines that occur more than once as identical rows, with their copy count."""
    return (clean_lines(sales).groupBy(*sales.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("rowid", "orderid", "copies"))


def distinct_orders_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per company (HyperLogLog++, relative error ``rsd``)."""
    return (clean_lines(sales).groupBy("companyname")
            .agg(F.approx_count_distinct("orderid", rsd).alias("approx_orders")))


def client_composite_keys(clients: DataFrame, position: int = 9, length: int = 4) -> DataFrame:
    """A customer key per listed client: normalised name, a hyphen and the quote-URL symbol.

    The symbol is cut from the URL path at a fixed position (the default
    assumes an eight-character ``/symbol/`` prefix); the cut after the second
    slash is returned beside it for comparison.
    """
    stripped = stripped_name(F.col("name"))
    path = absolute_url_path(F.col("summaryquote"))
    fixed = fixed_position_symbol(path, position, length)
    return clients.select(
        "name", stripped.alias("stripped"), path.alias("path"), fixed.alias("symbol_fixed"),
        symbol_after_second_slash(path, length).alias("symbol_after_slash"),
        F.concat(stripped, F.lit("-"), fixed).alias("cust_key"))
