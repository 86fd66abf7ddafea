"""JSON codec of the three topics, as column expressions.

Decoding is strict: a value must be exactly one JSON object in double-quoted
JSON.  ``try_parse_json`` gives a variant whose per-field types tell strings,
integers and nulls apart (``from_json`` would coerce ``150`` and ``"150"``
alike), and wrapping the text in ``[...]`` for ``json_array_length`` rejects
trailing content after the object.  Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewatch.functions.keys import DATE_FORMAT, FLIGHT_FIELDS

# Reasons a message is rejected, in the order they are checked.
NULL_VALUE = "null_value"
MALFORMED = "malformed"
UNKNOWN_ENUM = "unknown_enum"
MISSING_KEY_FIELD = "missing_key_field"
REASONS = (NULL_VALUE, MALFORMED, UNKNOWN_ENUM, MISSING_KEY_FIELD)

# Variant type names of JSON null and JSON string values.
JSON_NULL = "VOID"
JSON_STRING = "STRING"
JSON_INTEGER = "BIGINT"

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1

# A date must be written as four-digit year, two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

FLIGHT_SCHEMA = ("struct<airline: string, src: string, dest: string, "
                 "date: date, price: int>")


def parse(value: str | Column = "value") -> Column:
    """Variant of a JSON text, or null when it is not valid JSON."""
    return F.try_parse_json(F.col(value) if isinstance(value, str) else value)


def is_single_object(value: str | Column, variant: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding blanks allowed)."""
    text = F.col(value) if isinstance(value, str) else value
    # Each closing bracket is checked with and without a second element: a text
    # that closes the array itself would hide whatever follows from one of them.
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    then_more = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT") & one_value & then_more,
                      F.lit(False))


def field_type(variant: Column, field: str) -> Column:
    """Variant type name of a top-level field; null when the field is absent."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


def field_string(variant: Column, field: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", "string")


def is_null_or(type_col: Column, *allowed: str) -> Column:
    """The field is absent, JSON null, or one of the allowed types."""
    return type_col.isNull() | type_col.isin(JSON_NULL, *allowed)


def present(type_col: Column) -> Column:
    """The field exists and is not JSON null."""
    return type_col.isNotNull() & (type_col != JSON_NULL)


def real_date(text: Column) -> Column:
    """True for a real calendar date written as yyyy-MM-dd."""
    return text.rlike(DATE_PATTERN) & F.try_to_date(text, DATE_FORMAT).isNotNull()


def int32(variant: Column, field: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", "bigint")


def encode_flight_message() -> Column:
    """JSON value of an offer message; nulls are written, never omitted."""
    return F.to_json(F.struct(*[F.col(n) for n in FLIGHT_FIELDS]),
                     {"ignoreNullFields": "false", "dateFormat": DATE_FORMAT})


def encode_request_message() -> Column:
    """JSON value of a subscription message."""
    return F.to_json(F.struct("user", "src", "dest", "date"),
                     {"ignoreNullFields": "false", "dateFormat": DATE_FORMAT})


def encode_alert_message(users: str = "users", flights: str = "flights") -> Column:
    """JSON value of an alert: exactly ``users`` and ``flights``, nulls written."""
    return F.to_json(F.struct(F.col(users).alias("users"), F.col(flights).alias("flights")),
                     {"ignoreNullFields": "false", "dateFormat": DATE_FORMAT})


def _flight_element_ok(x: Column) -> Column:
    def ftype(name: str) -> Column:
        return F.schema_of_variant(F.variant_get(x, f"$.{name}", "variant"))

    date_text = F.try_variant_get(x, "$.date", "string")
    price = F.try_variant_get(x, "$.price", "bigint")
    return (
        F.schema_of_variant(x).startswith("OBJECT")
        & is_null_or(ftype("airline"), JSON_STRING)
        & is_null_or(ftype("src"), JSON_STRING)
        & is_null_or(ftype("dest"), JSON_STRING)
        & (~present(ftype("date")) | ((ftype("date") == JSON_STRING) & real_date(date_text)))
        & (~present(ftype("price")) | ((ftype("price") == JSON_INTEGER)
                                       & price.between(INT32_MIN, INT32_MAX)))
    )


def alert_is_valid(value: str | Column, variant: Column) -> Column:
    """An alert value: one object whose ``users`` is an array of strings or
    nulls and whose ``flights`` is an array of offer objects."""
    users = F.try_variant_get(variant, "$.users", "array<variant>")
    flights = F.try_variant_get(variant, "$.flights", "array<variant>")
    users_ok = F.forall(users, lambda x: x.isNull()
                        | F.schema_of_variant(x).isin(JSON_NULL, JSON_STRING))
    flights_ok = F.forall(flights, lambda x: x.isNotNull() & _flight_element_ok(x))
    return F.coalesce(
        is_single_object(value, variant)
        & field_type(variant, "users").startswith("ARRAY")
        & field_type(variant, "flights").startswith("ARRAY")
        & users_ok & flights_ok,
        F.lit(False),
    )


def alert_users(variant: Column) -> Column:
    users = F.try_variant_get(variant, "$.users", "array<variant>")
    return F.transform(users, lambda x: F.try_variant_get(x, "$", "string"))


def alert_flights(variant: Column) -> Column:
    flights = F.try_variant_get(variant, "$.flights", "array<variant>")
    return F.transform(flights, lambda x: F.struct(
        F.try_variant_get(x, "$.airline", "string").alias("airline"),
        F.try_variant_get(x, "$.src", "string").alias("src"),
        F.try_variant_get(x, "$.dest", "string").alias("dest"),
        F.try_to_date(F.try_variant_get(x, "$.date", "string"), DATE_FORMAT).alias("date"),
        F.try_variant_get(x, "$.price", "int").alias("price"),
    ))
