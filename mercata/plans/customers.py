"""Customer-record jobs over ``customer_profiles`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.operators import customers as ops
from mercata.sources.tables import read_table


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_profiles")


def customer_survey_optin(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.survey_optin(_customers(spark, data_dir))


def customers_by_shipping_zip(spark: SparkSession, data_dir: str,
                              zip_code: str = "40417") -> DataFrame:
    return ops.by_shipping_zip(_customers(spark, data_dir), zip_code)


def customer_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_order(_customers(spark, data_dir))


def customer_orders_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orders_flat(_customers(spark, data_dir))


def customer_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.order_items(_customers(spark, data_dir))


def customer_addresses_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.addresses_flat(_customers(spark, data_dir))


def distinct_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_item_names(_customers(spark, data_dir))


def orders_by_address(spark: SparkSession, data_dir: str, word: str = "widget") -> DataFrame:
    return ops.orders_by_address(_customers(spark, data_dir), word)


def customer_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.basket_pairs(_customers(spark, data_dir))


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_groups(_customers(spark, data_dir))


# Expected-result SQL (DuckDB dialect, over views named after the raw tables) that
# states what the jobs above return; tests compare each job with its SQL.

CUSTOMER_SURVEY_OPTIN_SQL = """
SELECT id, name, email_preferences.categories.surveys AS surveys FROM customer_profiles
"""

CUSTOMERS_BY_SHIPPING_ZIP_SQL = """
SELECT id, name FROM customer_profiles WHERE addresses['shipping'].zip_code = '40417'
"""

CUSTOMER_FIRST_ORDER_SQL = """
SELECT id, name, orders[1].order_id AS first_order_id, orders[1].order_date AS first_order_date
FROM customer_profiles
"""

CUSTOMER_ORDERS_FLAT_SQL = """
SELECT c.id AS customer_id, c.name AS customer_name, u.o.order_id AS order_id
FROM customer_profiles c, unnest(c.orders) AS u(o)
"""

CUSTOMER_ORDER_ITEMS_SQL = """
SELECT c.id AS customer_id, c.name AS customer_name, u.o.order_id AS order_id,
       v.i.name AS item_name, v.i.price AS price, v.i.qty AS qty,
       CAST(v.i.price * v.i.qty AS DECIMAL(23, 2)) AS total_amount
FROM customer_profiles c, unnest(c.orders) AS u(o), unnest(u.o.items) AS v(i)
"""

CUSTOMER_ADDRESSES_FLAT_SQL = """
SELECT c.id AS customer_id, u.e.key AS address_type, u.e.value.city AS city,
       u.e.value.state AS state, u.e.value.zip_code AS zip_code
FROM customer_profiles c, unnest(map_entries(c.addresses)) AS u(e)
"""

DISTINCT_ITEM_NAMES_SQL = """
SELECT DISTINCT v.i.name AS name
FROM customer_profiles c, unnest(c.orders) AS u(o), unnest(u.o.items) AS v(i)
"""

ORDERS_BY_ADDRESS_SQL = """
SELECT c.name AS cust_name, a.e.value.city AS cust_city, a.e.value.state AS cust_state,
       a.e.value.zip_code AS cust_zip, count(DISTINCT u.o.order_id) AS order_count,
       CAST(sum(v.i.price * v.i.qty) AS DECIMAL(33, 2)) AS order_amount
FROM customer_profiles c, unnest(c.orders) AS u(o), unnest(u.o.items) AS v(i),
     unnest(map_entries(c.addresses)) AS a(e)
WHERE contains(lower(v.i.name), 'widget')
GROUP BY 1, 2, 3, 4
"""

CUSTOMER_BASKET_PAIRS_SQL = """
WITH numbered AS (
  SELECT row_number() OVER () AS id, u.o AS o FROM customer_profiles c, unnest(c.orders) AS u(o)),
items AS (
  SELECT DISTINCT id, trim(lower(v.i.name), ' ') AS item
  FROM numbered, unnest(numbered.o.items) AS v(i) WHERE trim(lower(v.i.name), ' ') <> ''),
counts AS (SELECT item, count(*) AS n FROM items GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders
  FROM items a JOIN items b ON a.id = b.id AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, orders,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT id) FROM items) / (ca.n * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.item = item_a JOIN counts cb ON cb.item = item_b
"""

CUSTOMER_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE keys AS (
  SELECT id, 'n:' || regexp_replace(regexp_replace(lower(name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS k
  FROM customer_profiles WHERE name IS NOT NULL
  UNION ALL
  SELECT id, 'a:' || addresses['shipping'].city || chr(1) || addresses['shipping'].state || chr(1)
         || addresses['shipping'].zip_code
  FROM customer_profiles
  WHERE addresses['shipping'].city IS NOT NULL AND addresses['shipping'].state IS NOT NULL
    AND addresses['shipping'].zip_code IS NOT NULL),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(id, g) AS (
  SELECT id, id FROM customer_profiles
  UNION
  SELECT e.dst, r.g FROM reach r JOIN edges e ON e.src = r.id)
SELECT id, min(g) AS group_id FROM reach GROUP BY id
"""
