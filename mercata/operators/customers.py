"""Nested customer records: structs, maps of addresses and arrays of orders.

Flattening uses generators (``explode``) inside one task per input split, so
it needs no shuffle; only the aggregates and the duplicate grouping shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.text import collapsed_name
from mercata.workspace import cut_lineage


def survey_optin(customers: DataFrame) -> DataFrame:
    """Each customer's survey e-mail preference (NULL if any level above is NULL)."""
    return customers.select("id", "name",
                            F.col("email_preferences.categories.surveys").alias("surveys"))


def by_shipping_zip(customers: DataFrame, zip_code: str = "40417") -> DataFrame:
    """Customers whose ``shipping`` address has zip code ``zip_code``."""
    shipping = F.col("addresses").getItem("shipping")
    return customers.where(shipping.getField("zip_code") == F.lit(zip_code)).select("id", "name")


def first_order(customers: DataFrame) -> DataFrame:
    """Each customer's order at array position 0 (NULL when there is none)."""
    first = F.get(F.col("orders"), 0)
    return customers.select("id", "name",
                            first.getField("order_id").alias("first_order_id"),
                            first.getField("order_date").alias("first_order_date"))


def orders_flat(customers: DataFrame) -> DataFrame:
    """One row per order of each customer; customers without orders give none."""
    return (customers.select(F.col("id").alias("customer_id"),
                             F.col("name").alias("customer_name"),
                             F.explode("orders").alias("o"))
            .select("customer_id", "customer_name",
                    F.col("o.order_id").alias("order_id")))


def order_items(customers: DataFrame) -> DataFrame:
    """One row per ordered item with ``price * qty``; no totals per order."""
    return (customers.select(F.col("id").alias("customer_id"),
                             F.col("name").alias("customer_name"),
                             F.explode("orders").alias("o"))
            .select("customer_id", "customer_name", F.col("o.order_id").alias("order_id"),
                    F.explode("o.items").alias("i"))
            .select("customer_id", "customer_name", "order_id",
                    F.col("i.name").alias("item_name"), F.col("i.price").alias("price"),
                    F.col("i.qty").alias("qty"),
                    (F.col("i.price") * F.col("i.qty")).alias("total_amount")))


def addresses_flat(customers: DataFrame) -> DataFrame:
    """One row per address entry, with its label."""
    return (customers.select(F.col("id").alias("customer_id"),
                             F.explode("addresses").alias("address_type", "a"))
            .select("customer_id", "address_type", F.col("a.city").alias("city"),
                    F.col("a.state").alias("state"), F.col("a.zip_code").alias("zip_code")))


def distinct_item_names(customers: DataFrame) -> DataFrame:
    """Distinct item names over all orders, compared exactly."""
    return (customers.select(F.explode("orders").alias("o"))
            .select(F.explode("o.items").alias("i"))
            .select(F.col("i.name").alias("name"))
            .distinct())


def orders_by_address(customers: DataFrame, word: str = "widget") -> DataFrame:
    """Distinct orders and amount of items matching ``word`` per customer and address.

    Every matching item pairs with every address entry of its customer, so
    two equal entries count an item's amount twice but its order once.
    """
    items = (customers.select("name", "addresses", F.explode("orders").alias("o"))
             .select("name", "addresses", F.col("o.order_id").alias("order_id"),
                     F.explode("o.items").alias("i"))
             .where(F.lower(F.col("i.name")).contains(word.lower())))
    paired = items.select("name", "order_id", "i",
                          F.explode("addresses").alias("address_type", "a"))
    return (paired.groupBy(F.col("name").alias("cust_name"),
                           F.col("a.city").alias("cust_city"),
                           F.col("a.state").alias("cust_state"),
                           F.col("a.zip_code").alias("cust_zip"))
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum(F.col("i.price") * F.col("i.qty")).alias("order_amount")))


def basket_pairs(customers: DataFrame) -> DataFrame:
    """Items that are ordered together: orders with both, and their lift over chance.

    Item names are compared in lower case without outer spaces and count once per
    order. Pairs are formed inside each order, in the task that reads it.
    """
    names = F.transform("o.items", lambda item: F.trim(F.lower(item["name"])))
    baskets = (customers.select(F.explode("orders").alias("o"))
               .select(F.array_sort(F.array_distinct(F.filter(names, lambda n: F.length(n) > 0)))
                       .alias("items"))
               .where(F.size("items") > 0))
    n_orders = baskets.count()
    item = (baskets.select(F.explode("items").alias("item")).groupBy("item")
            .agg(F.count(F.lit(1)).cast("double").alias("n")))
    with_later = F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 2, F.size("items")),
        lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    pairs = (baskets.select(F.explode(F.flatten(with_later)).alias("pair")).select("pair.*")
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders")))
    return (pairs.join(item.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a")
            .join(item.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b")
            .select("item_a", "item_b", "orders",
                    (F.col("orders") * n_orders / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def _link_keys(customers: DataFrame) -> DataFrame:
    """(id, key) pairs: a customer links to everyone sharing one of its keys."""
    name_key = collapsed_name(F.col("name"))
    ship = F.col("addresses").getItem("shipping")
    addr_ok = (ship.getField("city").isNotNull() & ship.getField("state").isNotNull()
               & ship.getField("zip_code").isNotNull())
    by_name = (customers.where(name_key.isNotNull())
               .select("id", F.struct(F.lit(0).alias("kind"), name_key.alias("a"),
                                      F.lit(None).cast("string").alias("b"),
                                      F.lit(None).cast("string").alias("c")).alias("key")))
    by_addr = (customers.where(addr_ok)
               .select("id", F.struct(F.lit(1).alias("kind"), ship.getField("city").alias("a"),
                                      ship.getField("state").alias("b"),
                                      ship.getField("zip_code").alias("c")).alias("key")))
    return by_name.unionByName(by_addr)


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group customers linked by equal normalised names or equal shipping addresses.

    Groups are connected components of the links, over the bipartite graph
    of customers and keys. Every customer carries a label, initially its own
    id, that only ever drops to another id of its group. Each round:

    1. every key takes the smallest label of its members, and every
       customer the smallest label offered by its keys;
    2. a customer that other customers point at also takes the smallest
       label offered to any of them, so an improvement reaches all of
       them through their shared parent;
    3. every customer then jumps to its label's label, which shortens
       label chains, so long chains of links settle in a few rounds
       instead of one round per link (6 rounds instead of 30 on a
       5,000-customer sample).

    Nothing is paired within a key: a key shared by many customers costs one
    partial aggregate, not a quadratic number of pairs. Each round's labels
    are checkpointed to the shared folder with a flag for the labels that
    dropped, so the plan stays short, a lost executor recomputes at most one
    round, and the stop test reads the checkpoint without a shuffle. When no
    label drops, every customer holds the smallest id of its group.
    """
    members = cut_lineage(_link_keys(customers))
    labels = cut_lineage(customers.select("id", F.col("id").alias("label"),
                                          F.lit(True).alias("dropped")))
    while True:
        active = labels.select("id", "label")
        key_label = (members.join(active, "id").groupBy("key")
                     .agg(F.min("label").alias("key_label")))
        offered = (members.join(key_label, "key").groupBy("id")
                   .agg(F.min("key_label").alias("offer")))
        with_offer = active.join(offered, "id", "left")
        # A parent adopts the smallest label offered to any customer that points at it.
        parent_offer = (with_offer.where(F.col("offer") < F.col("label"))
                        .groupBy(F.col("label").alias("id"))
                        .agg(F.min("offer").alias("child_offer")))
        hooked = (with_offer.join(parent_offer, "id", "left")
                  .select("id", F.col("label").alias("old"),
                          F.least("label", F.coalesce("offer", "label"),
                                  F.coalesce("child_offer", "label")).alias("label")))
        parents = hooked.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = (hooked.join(parents, "label", "left")
                  .select("id", "old", F.least("label", F.coalesce("grand", "label")).alias("label")))
        labels = cut_lineage(jumped.select("id", "label",
                                           (F.col("label") < F.col("old")).alias("dropped")))
        if labels.where("dropped").isEmpty():
            break
    return labels.select("id", F.col("label").alias("group_id"))
