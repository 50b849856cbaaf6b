"""Strict reads from parsed JSON (Spark ``VariantType``).

Spark's variant casts are lenient: ``"18"`` reads as the int 18 and ``9`` as the string
``"9"``. Product fields must be read strictly instead - a value of the wrong JSON type is
treated as missing - so every read first checks the JSON type with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant types that come from an integral JSON number that fits in 64 bits.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_document(text: Column) -> Column:
    """A text that is one JSON document as a variant; NULL if it is not, or goes on after it.

    Spark's parser stops behind the first value. So the text is parsed as the first of two
    array items, and the second, its hash, must be there.
    """
    key = F.xxhash64(text)
    both = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), key.cast("string"), F.lit("]"))),
        "$", "array<variant>")
    whole = (F.size(both) == 2) & (F.try_variant_get(F.get(both, F.lit(1)), "$", "bigint") == key)
    return F.when(whole, F.get(both, F.lit(0)))


def json_type(v: Column) -> Column:
    """The JSON type of a variant: string, integer, number, boolean, null, array or object.

    A number written with a fraction or exponent (``3.5``, ``3.0``, ``1e3``) is 'number';
    only an integral literal is 'integer'. SQL NULL (an absent member) gives NULL.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", F.lit("string"))
        .when(s.isin(*INTEGER_TYPES), F.lit("integer"))
        .when(s.rlike(r"^DECIMAL\((19|[2-9][0-9]|1[0-9]{2}),0\)$"), F.lit("integer"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("other"))
    )


def _scalar_type(v: Column) -> Column:
    # schema_of_variant of a scalar is a short constant; of a container it is built from
    # the whole value, so callers only use this on members expected to be scalars.
    return F.schema_of_variant(v)


def is_string(v: Column) -> Column:
    return F.coalesce(_scalar_type(v) == "STRING", F.lit(False))


def as_string(v: Column) -> Column:
    """The text of a JSON string; NULL when absent, null or another type."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def is_integer(v: Column) -> Column:
    return F.coalesce(_scalar_type(v).isin(*INTEGER_TYPES), F.lit(False))


def as_bigint(v: Column) -> Column:
    """An integral JSON number as bigint; '123', 3.5 and null give NULL."""
    return F.when(is_integer(v), F.variant_get(v, "$", "bigint"))


def as_int(v: Column) -> Column:
    """An integral JSON number that fits in 32 bits."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "int"))


def as_boolean(v: Column) -> Column:
    """JSON true/false; the string 'true' gives NULL."""
    return F.when(
        F.coalesce(_scalar_type(v) == "BOOLEAN", F.lit(False)),
        F.variant_get(v, "$", "boolean"),
    )


def as_array(v: Column) -> Column:
    """The items of a JSON array as ``array<variant>``; NULL for any other type."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column, members: tuple[str, ...]) -> Column:
    """A JSON object as a struct of the named members (each a variant, NULL if absent).

    Any other JSON type - an array such as ``[]``, a string, null - gives NULL.
    """
    struct = ",".join(f"`{m}`:variant" for m in members)
    return F.try_variant_get(v, "$", f"struct<{struct}>")


def _array_of(v: Column, item_schema: str, item_type: str) -> Column:
    """A JSON array whose items all have one JSON type (no nulls); NULL otherwise.

    ``schema_of_variant`` merges the item types of an array, so one check covers every
    item; a null item merges away and is caught by comparing sizes after the cast.
    """
    items = F.try_variant_get(v, "$", f"array<{item_type}>")
    ok = F.schema_of_variant(v).isin(f"ARRAY<{item_schema}>", "ARRAY<VOID>") & (
        F.size(items) == F.size(F.array_compact(items))
    )
    return F.when(F.coalesce(ok, F.lit(False)), items)


def as_string_array(v: Column) -> Column:
    """A JSON array whose items are all strings; NULL when any item is not a string."""
    return _array_of(v, "STRING", "string")


def is_string_array(v: Column) -> Column:
    return as_string_array(v).isNotNull()


def as_bigint_array(v: Column) -> Column:
    """A JSON array whose items are all integral numbers; NULL otherwise."""
    return _array_of(v, "BIGINT", "bigint")


def _descriptions(v: Column) -> Column:
    """The 'description' member of every object in a JSON array, in order."""
    found = F.transform(as_array(v), lambda x: F.try_variant_get(x, "$.description", "variant"))
    return F.filter(found, lambda d: d.isNotNull())


def descriptions_are_strings(v: Column) -> Column:
    """True unless some item of the array has a 'description' that is not a string."""
    return F.coalesce(F.forall(_descriptions(v), lambda d: is_string(d)), F.lit(True))


def description_list(v: Column) -> Column:
    """Every item's description text, in order; an absent or non-array node gives []."""
    return F.coalesce(
        F.transform(_descriptions(v), lambda d: F.try_variant_get(d, "$", "string")),
        F.array().cast("array<string>"),
    )


def loose_integer(v: Column, kind: str) -> Column:
    """An integer, or a text of digits within spaces, that fits ``kind`` ('int' or 'bigint')."""
    text = F.trim(as_string(v))
    return F.coalesce(F.when(is_integer(v), F.try_variant_get(v, "$", kind)),
                      F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(kind)))


def loose_integer_array(v: Column) -> Column:
    """An array of which every item reads as a :func:`loose_integer`; NULL otherwise."""
    items = F.transform(as_array(v), lambda x: loose_integer(x, "bigint"))
    return F.when(F.forall(items, lambda x: x.isNotNull()), items)


def loose_boolean(v: Column) -> Column:
    """true or false, also as text in any case."""
    text = F.lower(as_string(v))
    return F.coalesce(as_boolean(v), F.when(text.isin("true", "false"), text == "true"))


def integer_text(v: Column) -> Column:
    """The digits of an integral JSON number."""
    return F.when(json_type(v) == "integer", F.variant_get(v, "$", "string"))
