"""Bring sales and the client listing together although company names are spelled differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.text import stripped_name
from mercata.operators.sales import clean_lines


def in_its_year() -> Column:
    """True for a sales line whose order date lies in the year that it was loaded under."""
    return F.coalesce(F.year("orderdate") == F.col("yr"), F.lit(False))


def distinct_lines(sales: DataFrame) -> DataFrame:
    """Sales lines without header lines, and each of several identical lines once."""
    return clean_lines(sales).distinct()


def with_listed_names(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """``sales`` with company names spelled as in the listing, where only one name fits.

    Names fit if they are equal in lower case without anything but ASCII letters and
    digits. A name that is listed as it stands either is the only one that fits, or stays.
    """
    listed = (clients.select("name", stripped_name(F.col("name")).alias("_key")).where("_key <> ''")
              .groupBy("_key").agg(F.min("name").alias("_only"), F.max("name").alias("_other"))
              .where("_only = _other").select("_key", "_only"))
    names = F.coalesce("_only", "companyname").alias("companyname")
    return (sales.withColumn("_key", stripped_name(F.col("companyname"))).join(listed, "_key", "left")
            .select(*(names if c == "companyname" else c for c in sales.columns)))


def _pieces(key: Column, size: int = 3) -> Column:
    """The distinct pieces of ``size`` characters of a text that is at least as long."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(key) - (size - 1)),
                                        lambda at: F.substring(key, at, F.lit(size))))


def similar_keys(left: DataFrame, right: DataFrame, percent: int = 70) -> DataFrame:
    """(a, b, shared, together) for stripped names of which ``percent`` in 100 pieces are shared.

    Both inputs have one column ``key`` of distinct names. Of n pieces, two similar names
    share at least t of n, so they share one of the n - t + 1 rarest as well. Only those are
    joined, which keeps frequent pieces such as "inc" from bringing everything together.
    """
    sides = [side.where(F.length("key") >= 3).select("key", _pieces(F.col("key")).alias("pieces"))
             for side in (left, right)]
    counts = (sides[0].union(sides[1]).select(F.explode("pieces").alias("piece"))
              .groupBy("piece").agg(F.count("*").alias("n")))

    def rarest(side: DataFrame) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct("n", "piece")))
        size = F.size("pieces")
        kept = size - F.ceil(size * percent / 100).cast("int") + 1
        return (side.select("key", F.explode("pieces").alias("piece")).join(counts, "piece")
                .groupBy("key").agg(ordered.alias("pieces"))
                .select("key", F.col("pieces.piece").alias("pieces"),
                        F.explode(F.slice("pieces.piece", 1, kept)).alias("piece")))

    a, b = (rarest(side).alias(name) for side, name in zip(sides, "ab"))
    near = (F.size("a.pieces") * 100 >= F.size("b.pieces") * percent) & (
        F.size("b.pieces") * 100 >= F.size("a.pieces") * percent)
    shared = F.size(F.array_intersect("a.pieces", "b.pieces"))
    pairs = a.join(b, F.expr("a.piece = b.piece")).where(near).select(
        F.col("a.key").alias("a"), F.col("b.key").alias("b"), shared.alias("shared"),
        (F.size("a.pieces") + F.size("b.pieces") - shared).alias("together"))
    return pairs.where(F.col("shared") * 100 >= F.col("together") * percent).distinct()


def client_spellings(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """(companyname, client, similarity): the listed name that each company name is most like.

    Of equally similar names the one that equals the company name is taken, else the first
    in code point order. Names that are like none give no row.
    """
    companies = (clean_lines(sales).select("companyname").where("companyname is not null").distinct()
                 .withColumn("a", stripped_name(F.col("companyname"))))
    listed = clients.select("name").distinct().withColumn("b", stripped_name(F.col("name")))
    pairs = similar_keys(companies.select(F.col("a").alias("key")).distinct(),
                         listed.select(F.col("b").alias("key")).distinct())
    best = F.max(F.col("shared") / F.col("together")).over(Window.partitionBy("a"))
    closest = (pairs.select("a", "b", (F.col("shared") / F.col("together")).alias("similarity"),
                            best.alias("best")).where("similarity = best"))
    choice = F.min(F.struct(F.col("name") != F.col("companyname"), "name", "similarity"))
    return (companies.join(closest, "a").join(listed, "b").groupBy("companyname")
            .agg(choice.alias("choice"))
            .select("companyname", F.col("choice.name").alias("client"), "choice.similarity"))


def client_match_totals(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """Spellings, distinct orders and total sales of each client over all its spellings.

    Sales are summed per company name and order before they meet the clients.
    """
    orders = (clean_lines(sales).groupBy("companyname", "orderid")
              .agg(F.sum("saleamount").alias("amount")))
    return (orders.join(spellings, "companyname").groupBy("client").agg(
        F.count_distinct("companyname").alias("spellings"),
        F.count_distinct("orderid").alias("order_count"), F.sum("amount").alias("total_sales")))
