"""Typed accessors for JSON values stored as Spark variants.

Unlike schema inference, a variant preserves whether ``12`` was a number or a string.
Each ``as_*`` function accepts one JSON type and returns null for the others instead of coercing.
Numbers are parsed from their JSON text, which is several times faster than casting a variant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError

JSON_KINDS = ("null", "number", "string", "boolean", "array", "object")

# Keyed by the prefix of the type name from schema_of_variant; all other types are numeric.
_KIND_BY_TYPE = {
    "VOID": "null",
    "STRI": "string",
    "BOOL": "boolean",
    "ARRA": "array",
    "OBJE": "object",
}


def json_kind(value: Column) -> Column:
    """Return the JSON type as one of ``JSON_KINDS``, or SQL null if the value is missing."""
    kinds = F.map_from_arrays(
        F.lit(list(_KIND_BY_TYPE)), F.lit(list(_KIND_BY_TYPE.values()))
    )
    kind = F.try_element_at(kinds, F.substring(F.schema_of_variant(value), 1, 4))
    return F.when(value.isNotNull(), F.coalesce(kind, F.lit("number")))


def as_string(value: Column) -> Column:
    """Extract and unescape a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", F.to_json(value) == "true")


def as_double(value: Column) -> Column:
    """Extract a JSON number as a double."""
    # A number that overflows a double is serialized as the quoted string "Infinity".
    text = F.to_json(value)
    has_numeric_prefix = F.ascii(text).between(ord("-"), ord("9"))
    is_number = has_numeric_prefix | (F.schema_of_variant(value) == "DOUBLE")
    return F.when(is_number, F.btrim(text, F.lit('"')).cast("double"))


def as_bigint(value: Column) -> Column:
    """Extract an integral JSON number, such as ``12``, ``12.0`` or ``1e3``, that fits a bigint."""
    # Integral exact numbers serialize without a fraction; numbers with an exponent are doubles.
    text, number = F.to_json(value), as_double(value)
    is_integral_double = (F.schema_of_variant(value) == "DOUBLE") & (
        number == F.rint(number)
    )
    exact_integer = F.when(text.rlike(r"\A-?[0-9]++\z"), text.try_cast("bigint"))
    return exact_integer.when(is_integral_double, number.try_cast("bigint"))


def member(document: Column, name: str, parent_path: str = "$") -> Column:
    """Get a member by exact name from the object at ``parent_path``, or SQL null if missing."""
    if '"' in name:
        raise InvalidInputError(f"a member name cannot hold a double quote: {name}")
    return F.try_variant_get(document, f'{parent_path}["{name}"]', "variant")
