"""Company listing CSV: raw lines parsed into the declared client table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.functions.text import decimal_number

# The header line of a listing file, in column order.
LISTING_HEADER = "Name,Symbol,LastSale,MarketCapLabel,MarketCapAmount,IPOyear,Sector,Industry,SummaryQuote"

# The declared client table.
LISTING_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("lastsale", T.DoubleType()),
    T.StructField("marketcaplabel", T.StringType()),
    T.StructField("marketcapamount", T.LongType()),
    T.StructField("ipoyear", T.IntegerType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("summaryquote", T.StringType()),
])

# CSV dialect of the listing files: comma separated, double-quoted fields,
# a doubled quote inside quotes standing for one quote.
LISTING_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "header": "true"}


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def typed_columns(text: DataFrame, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """Cast text columns to ``schema``; text that is not a number becomes NULL."""
    def typed(field: T.StructField):
        value = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            return decimal_number(value).alias(field.name)
        return value.try_cast(field.dataType).alias(field.name)

    return text.select(*map(typed, schema.fields))


def parse_lines(lines: DataFrame, schema: T.StructType = LISTING_SCHEMA,
                header: str = LISTING_HEADER) -> DataFrame:
    """Parse raw CSV lines into ``schema``.

    Trailing spaces and carriage returns are removed first; blank lines and
    header lines, wherever they occur, are dropped. Fields are split with the
    built-in CSV parser (quotes, commas inside quotes, doubled quotes), empty
    fields are NULL, and numeric columns that do not hold a number are NULL.
    """
    cleaned = F.regexp_replace(F.col("line"), r"[ \r]+$", "")
    text_schema = _text_schema(schema)
    options = {"sep": LISTING_CSV_OPTIONS["sep"], "quote": LISTING_CSV_OPTIONS["quote"],
               "escape": LISTING_CSV_OPTIONS["escape"], "mode": "PERMISSIVE"}
    parsed = (lines.select(cleaned.alias("line"))
              .where((F.col("line") != "") & (F.col("line") != F.lit(header)))
              .select(F.from_csv(F.col("line"), text_schema.simpleString(), options).alias("r"))
              .select("r.*"))
    return typed_columns(parsed, schema)
