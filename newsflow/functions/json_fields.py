"""Strict, typed access to JSON text through Spark's VARIANT type.

``from_json`` silently turns numbers into strings; these helpers instead look at
the real JSON type of each field, tell an absent key from a JSON ``null`` and
reject text that is not exactly one JSON object (truncated text, arrays,
scalars, a byte-order mark, repeated keys or trailing content).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null.

    A bare parse would ignore content after the object. The text must parse both
    between brackets and as a field's value: whatever closes one of the two early
    breaks the other. Repeated keys and a byte-order mark make the parse fail.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.get(items, 0)
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(
        (F.size(items) == 1) & alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def field(obj: Column, key: str) -> Column:
    """The VARIANT value of ``key``; null when the key is absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def json_type(value: Column) -> Column:
    """The JSON type name of a VARIANT value (STRING, BIGINT, ARRAY<...>, VOID, ...)."""
    return F.schema_of_variant(value)


def is_present(obj: Column, key: str) -> Column:
    return field(obj, key).isNotNull()


def is_json_null(obj: Column, key: str) -> Column:
    return F.coalesce(F.is_variant_null(field(obj, key)), F.lit(False))


def is_string(obj: Column, key: str) -> Column:
    return F.coalesce(json_type(field(obj, key)) == "STRING", F.lit(False))


def string_field(obj: Column, key: str) -> Column:
    """The key's value when it is a JSON string; null when absent or of another type."""
    return F.when(is_string(obj, key), F.try_variant_get(obj, f"$.{key}", "string"))


def is_string_list(obj: Column, key: str, allow_null_items: bool = False) -> Column:
    """True when the key holds a JSON array whose items are all strings.

    With ``allow_null_items`` JSON nulls inside the array are tolerated too.
    """
    items = F.try_variant_get(obj, f"$.{key}", "array<variant>")
    if allow_null_items:
        ok = F.forall(items, lambda x: F.is_variant_null(x) | (F.schema_of_variant(x) == "STRING"))
    else:
        ok = F.forall(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.coalesce(items.isNotNull() & ok, F.lit(False))


def string_list_field(obj: Column, key: str) -> Column:
    """The key's array of strings (JSON null items kept as null); null for any other type."""
    return F.when(is_string_list(obj, key, allow_null_items=True),
                  F.try_variant_get(obj, f"$.{key}", "array<string>"))


def record_fields(obj: Column, names: list[str], list_fields: tuple[str, ...] = ("keywords",)) -> list[Column]:
    """Typed columns for a record: string fields and string-list fields, null otherwise."""
    cols = []
    for name in names:
        if name in list_fields:
            cols.append(string_list_field(obj, name).alias(name))
        else:
            cols.append(string_field(obj, name).alias(name))
    return cols


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with later filters kept above these columns.

    Catalyst pushes a filter below a projection by substituting each column
    with its defining expression; for columns built from a parsed document that
    copies the whole parse into the predicate once per use. Passing the
    row through a one-element generator stops that substitution at this point.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
