"""Catalog tables: declared, partitioned and lookup tables in the session catalog.

Tables are external: their files live at a location the caller chooses (on
a cluster, a shared folder), so dropping a table never removes data that a
caller did not ask to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_partitioned_table(spark: SparkSession, name: str, schema: T.StructType,
                              partition_by: list[str], location: str,
                              fmt: str = "parquet") -> None:
    """Declare an external table with its column types, partitioned by ``partition_by``."""
    spark.sql(f"CREATE TABLE {_quote(name)} ({_ddl_columns(schema)}) USING {fmt} "
              f"PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)}) "
              f"LOCATION {_sql_text(location)}")


def attach_partitions(spark: SparkSession, name: str, column: str,
                      locations: dict[object, str]) -> DataFrame:
    """Attach existing directories as partitions of a declared partitioned table.

    ``locations`` maps a partition value (such as a year) to the folder that
    already holds its files; nothing is copied.
    """
    for value, location in locations.items():
        literal = _sql_text(value) if isinstance(value, str) else str(value)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS PARTITION "
                  f"({_quote(column)} = {literal}) LOCATION {_sql_text(location)}")
    return spark.table(name)


def insert_into(df: DataFrame, name: str, overwrite: bool = False,
                partition_by: list[str] | None = None) -> None:
    """Insert ``df`` into a declared table, matching columns by name.

    With ``partition_by`` the rows are first rebalanced on the table's
    partition columns, so each partition directory gets few files and
    adaptive execution splits a partition that holds a large share of rows.
    """
    table_cols = df.sparkSession.table(name).columns
    rows = df.select(*table_cols)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.insertInto(name, overwrite=overwrite)


def load_lookup_table(spark: SparkSession, name: str, rows: DataFrame, location: str,
                      fmt: str = "parquet") -> DataFrame:
    """Replace a lookup table: drop it if it exists, create it and fill it with ``rows``."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({_ddl_columns(rows.schema)}) "
              f"USING {fmt} LOCATION {_sql_text(location)}")
    insert_into(rows, name)
    return spark.table(name)


def declare_csv_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                      options: dict[str, str]) -> DataFrame:
    """Declare a table over CSV files with a schema and reader options."""
    opts = ", ".join(f"{_sql_text(k)} {_sql_text(v)}" for k, v in options.items())
    spark.sql(f"CREATE TABLE {_quote(name)} ({_ddl_columns(schema)}) USING csv "
              f"OPTIONS ({opts}) LOCATION {_sql_text(location)}")
    return spark.table(name)


def reformat_csv_table(spark: SparkSession, name: str, options: dict[str, str]) -> DataFrame:
    """Change how a declared CSV table's text is read, without rewriting its files.

    The new reader options (quote, separator, null marker ...) are stored on
    the table; the files stay as they are.
    """
    props = ", ".join(f"{_sql_text(k)}={_sql_text(v)}" for k, v in options.items())
    spark.sql(f"ALTER TABLE {_quote(name)} SET SERDEPROPERTIES ({props})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def query_view(df: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Name ``df`` as a temporary view and run ``sql`` over it.

    Values go in through named parameters (``:name`` in ``sql``), never by
    pasting text into the statement.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=args or {})
