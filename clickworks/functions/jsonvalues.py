"""Typed reads of parsed JSON values.

Payloads are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps
each value's JSON type, so checks such as "an integer, possibly quoted" or "a real
boolean, not the string 'true'" stay exact and run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_INTEGER = r"^-?[0-9]+\z"
_WHOLE_DECIMAL = r"^-?[0-9]+(\.0*)?\z"


def parse(text: Column) -> Column:
    """VARIANT of the JSON text, or SQL NULL when it is not valid JSON.

    The parser stops at the end of the first value. Text is one whole value if it is valid both
    inside an array and as the value of an object's member: what may follow a first value there
    differs. Objects that repeat a key are not accepted.
    """
    elements = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(member.isNotNull(), F.try_variant_get(elements, "$[0]", "variant"))


def mark_numbers(text: Column) -> Column:
    """Valid JSON text with each number as a marked string.

    Readers that return JSON text rewrite numbers (1.50 becomes 1.5, long ones lose
    digits) but leave strings alone. `unmark_numbers` restores the numbers as written.
    """
    # Every string or number is followed by its marks; control characters cannot occur in valid JSON.
    string, number = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")', r"(-?[0-9][-+.0-9eE]*+)"
    marked = F.regexp_replace(text, f"{string}|{number}", "$1\x01$2\x02")
    return F.replace(
        F.replace(F.replace(marked, F.lit("\x01\x02"), F.lit("")), F.lit("\x01"), F.lit('"\ue000')),
        F.lit("\x02"), F.lit('\ue001"'),
    )


def unmark_numbers(text: Column) -> Column:
    return F.regexp_replace(text, '"?\ue000([-+.0-9eE]+)\ue001"?', "$1")


def kind(v: Column) -> Column:
    """Upper-case JSON type name of a variant: BIGINT, DECIMAL(..), DOUBLE, STRING,
    BOOLEAN, OBJECT<..>, ARRAY<..> or VOID (JSON null); SQL NULL when absent."""
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """Variant of the member `name`; SQL NULL when absent or `v` is not an object."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def members(v: Column, *names: str) -> Column:
    """Struct of the named members, each like `field` returns it; null when `v` is not an object.

    Absent members cost nothing here, while `field` raises and catches an exception for each.
    """
    return F.try_variant_get(v, "$", f"struct<{','.join(f'{name}:variant' for name in names)}>")


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def present(v: Column) -> Column:
    """The member exists (its value may be JSON null)."""
    return v.isNotNull()


def _as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def json_integer(v: Column) -> Column:
    """The value when it is a JSON integer literal within 64 bits, else null."""
    return F.when(kind(v) == "BIGINT", _as_long(v))


def integral_number(v: Column) -> Column:
    """The value when it is a JSON number with an integral value within 64 bits."""
    t = kind(v)
    as_long = _as_long(v)
    exact = F.when(t == "BIGINT", as_long)
    decimal = F.when(
        t.startswith("DECIMAL") & F.try_variant_get(v, "$", "string").rlike(_WHOLE_DECIMAL),
        as_long,
    )
    double = F.when(
        (t == "DOUBLE") & (F.try_variant_get(v, "$", "double") == as_long.cast("double")),
        as_long,
    )
    return F.coalesce(exact, decimal, double)


def integer_or_numeric_string(v: Column) -> Column:
    """An integral JSON number, or a JSON string holding a decimal integer, as bigint."""
    text = F.try_variant_get(v, "$", "string")
    from_string = F.when(
        (kind(v) == "STRING") & text.rlike(_DECIMAL_INTEGER), text.try_cast("bigint")
    )
    return F.coalesce(integral_number(v), from_string)


def json_boolean(v: Column) -> Column:
    """The value when it is JSON true or false, else null."""
    return F.when(kind(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def json_string(v: Column) -> Column:
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def elements(v: Column) -> Column:
    """array<variant> of a JSON array, else null."""
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value; false when absent.

    Whatever converts to a number other than zero is truthy, so most values need no look at their type.
    """
    t = kind(v)
    number = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull(), F.lit(False))
        .when(number != 0, F.lit(True))
        .when(t == "VOID", F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.coalesce(number != 0, F.lit(True)))
    )


def is_numeric_zero(v: Column) -> Column:
    t = kind(v)
    numeric = (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE")
    return F.coalesce(numeric & (F.try_variant_get(v, "$", "double") == 0), F.lit(False))
