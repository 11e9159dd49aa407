"""Typed views of JSON text, built on Spark's VARIANT type.

``from_json`` with a fixed schema cannot tell the string "7" from the
number 7 and silently nulls what does not fit, so request bodies and
payloads are parsed into VARIANT values and each element's JSON type is
checked explicitly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguestat.functions.columns import let

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def with_json(table: DataFrame, text: str, name: str, function: Callable[[Column], Column]) -> DataFrame:
    """Add ``name``: ``function`` of the VARIANT that the JSON in column ``text`` stands for.

    The text is parsed once per row.  ``function`` gets null when the text is
    null or anything but one JSON value.  What it returns is a stored column to
    later steps, so no filter or projection repeats the parsing.
    """
    return table.select("*", F.explode(F.array(let(whole_value(F.col(text)), function))).alias(name))


def whole_value(text: Column) -> Column:
    """JSON text to a VARIANT; null when the text is null or anything but one JSON value.

    The parser stops at the end of the first value and would let any text
    follow it.  So the text is read as the first of two items, the second
    being a digest of the text: only a text that is one whole value leaves
    exactly those two.
    """
    def check(mark: Column) -> Column:
        items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))),
                                  "$", "array<variant>")
        return let(items, lambda i: F.when((F.size(i) == 2) & (F.try_variant_get(i[1], "$", "string") == mark), i[0]))

    return let(F.md5(text), check)


def json_type(v: Column) -> Column:
    """The JSON type of a VARIANT value: 'ARRAY<...>', 'OBJECT<...>', 'STRING', ..."""
    return F.schema_of_variant(v)


def is_array(v: Column) -> Column:
    """True for a JSON array (a cast, not a walk over the whole document)."""
    return elements(v).isNotNull()


def is_object(v: Column) -> Column:
    """True for a JSON object."""
    return entries(v).isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(json_type(v).isin(*INTEGER_TYPES), F.lit(False))


def elements(v: Column) -> Column:
    """Elements of a JSON array as ARRAY<VARIANT>."""
    return F.try_variant_get(v, "$", "array<variant>")


def entries(v: Column) -> Column:
    """Members of a JSON object as MAP<STRING, VARIANT>."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def typed_elements(v: Column) -> Column:
    """Array elements as structs (t = JSON type, v = value), typed once each."""
    return F.transform(elements(v), lambda e: F.struct(json_type(e).alias("t"), e.alias("v")))


def as_text(v: Column) -> Column:
    """A string value as itself, anything else as its JSON text."""
    return F.when(is_string(v), F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def record(*cols: str | Column) -> Column:
    """One JSON object per row from the given columns, keeping null fields."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
