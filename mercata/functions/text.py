"""Text expressions for client names and quote URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stripped_name(name: Column) -> Column:
    """Lower-case ``name`` and keep only ASCII letters and digits."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]", "")


def collapsed_name(name: Column) -> Column:
    """Lower-case ``name``, trim it and make inner runs of white space one space."""
    trimmed = F.regexp_replace(F.lower(name), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"\s+", " ")


def absolute_url_path(url: Column) -> Column:
    """The path of an absolute URL (with scheme and host); NULL for anything else."""
    host = F.try_parse_url(url, F.lit("HOST"))
    scheme = F.try_parse_url(url, F.lit("PROTOCOL"))
    return F.when(host.isNotNull() & (host != "") & scheme.isNotNull(),
                  F.try_parse_url(url, F.lit("PATH")))


def fixed_position_symbol(path: Column, position: int = 9, length: int = 4) -> Column:
    """``length`` characters of ``path`` from 1-based ``position`` (fewer if it is short)."""
    return F.substring(path, position, length)


def symbol_after_second_slash(path: Column, length: int = 4) -> Column:
    """``length`` characters after the second slash of ``path``.

    With no second slash this is the first ``length`` characters, because the
    position of a missing slash is 0.
    """
    first = F.instr(path, "/")
    after_first = F.instr(F.substring(path, first + 1, F.length(path)), "/")
    second = F.when((first > 0) & (after_first > 0), first + after_first).otherwise(F.lit(0))
    return F.substring(path, second + 1, F.lit(length))


def decimal_number(text: Column) -> Column:
    """A decimal number written out as text; NULL for anything else.

    A plain cast would also take the type suffixes, hexadecimal forms and names of
    special values that programming languages allow.
    """
    return F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
                  text.try_cast("double"))
