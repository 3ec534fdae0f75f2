"""Message encodings: JSON values, keyed JSON records and delimited lines.

Every decoder here is a built-in JSON expression, so decoding stays inside
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a website-visit message, read as text so numbers keep their
# literal digits.
VISIT_FIELDS = ("visitDate", "country", "lastAction", "duration")

# The envelope a change-feed connector wraps around each document: a schema
# description and the document itself as one JSON string.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("schema", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("optional", T.BooleanType()),
    ])),
    T.StructField("payload", T.StringType()),
])

_JSON_OPTIONS = {"mode": "PERMISSIVE"}


def json_object(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` as one JSON object; anything else gives all-NULL fields."""
    return F.from_json(text, schema, _JSON_OPTIONS)


def _whole_object(text: Column) -> Column:
    """``text`` if it is one complete JSON object, else NULL.

    The parsers stop at the end of the first value. Inside a larger object, what follows
    that value or is missing from it adds keys or makes the larger one unreadable. The
    second key is a hash of the text, which the text can't foresee.
    """
    number = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"'), number, F.lit('":1}'))
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
                  & (F.json_object_keys(wrapped) == F.array(F.lit("v"), number)), text)


def _literal(text: Column, field: str, value: Column) -> Column:
    """A field's number with the digits that stand in the text, where parsing rewrote them."""
    written = F.regexp_extract_all(text, F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    same = F.filter(written, lambda number: number.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]|[eE]|^-?0$"), F.coalesce(
        F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def with_visit_fields(records: DataFrame, *names: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The four fields of a UTF-8 JSON ``value`` as text, called ``names``, beside ``keep``.

    Strings give their content, numbers their literal digits, JSON null or a missing
    field NULL; a value that is not one complete JSON object gives four NULLs. Each
    value is parsed once, by a generator, so filters on the fields cannot be pushed
    below the parse and evaluate it a second time.
    """
    text = F.col("value").cast("string")
    parsed = records.select(*keep, text.alias("_text"),
                            F.json_tuple(_whole_object(text), *VISIT_FIELDS).alias(*names))
    return parsed.select(*keep, *(_literal(F.col("_text"), field, F.col(name)).alias(name)
                                  for field, name in zip(VISIT_FIELDS, names)))


def json_fields(text: Column, *fields: str) -> Column:
    """Top-level fields of a JSON object text, as text, in one parse (a generator)."""
    return F.json_tuple(_whole_object(text), *fields)


def object_field(text: Column, field: str, value: Column) -> Column:
    """``value`` of a parsed ``field``, NULL if the text has a string there that holds JSON."""
    return F.when(text.rlike(rf'"{field}"\s*:\s*\{{'), value)


def wrap_string_envelope(payload: Column) -> Column:
    """Wrap a JSON text as ``{"schema": {"type": "string", "optional": false}, "payload": text}``."""
    return F.to_json(F.struct(
        F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional")).alias("schema"),
        payload.alias("payload"),
    ), {"ignoreNullFields": "false"})


def envelope_payload(value: Column) -> Column:
    """The payload text of an envelope built by :func:`wrap_string_envelope`."""
    return json_object(value, ENVELOPE_SCHEMA).getField("payload")


def keyed_json(df: DataFrame, key: Column) -> DataFrame:
    """Turn each row into a text ``key`` and a JSON ``value``; NULL fields are left out."""
    return df.select(key.cast("string").alias("key"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def delimited_line(*cols: Column, sep: str = ",") -> Column:
    """Join fields with ``sep``, nothing quoted, NULL printed as ``null``."""
    return F.format_string(sep.join(["%s"] * len(cols)), *cols)
