"""JSON helpers built on Spark's VARIANT type.

Landed bodies are parsed once with ``try_parse_json``.  A VARIANT keeps what a
typed ``from_json`` loses: whether a key is absent or holds an explicit null,
and the JSON type of every value, so ``"12.5"`` (a string) and ``12.5`` (a
number) stay different.  Everything here is a plain Column expression, so it
runs inside whole-stage code generation next to the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names that schema_of_variant reports for JSON integer literals.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_object(body: Column) -> Column:
    """Parse ``body`` as a JSON object; NULL when it is not valid JSON or not an object.

    The leading-brace test is cheap and, together with a successful parse,
    proves the text is an object without computing the schema of the whole body.
    """
    parsed = F.try_parse_json(body)
    return F.when(body.rlike(r"^\s*\{"), parsed)


def json_field(v: Column, key: str) -> Column:
    """The VARIANT under ``key`` of object ``v``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


_TYPE_NAMES = {
    "STRING": "string",
    "BIGINT": "integer",
    "INT": "integer",
    "SMALLINT": "integer",
    "TINYINT": "integer",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}
_NUMBER_PATTERN = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def json_type(v: Column) -> Column:
    """JSON type of a VARIANT value: 'absent' for SQL NULL, else 'null', 'string',
    'integer', 'number', 'boolean', 'array' or 'object'.

    'integer' means an integer literal; a literal with a fraction or exponent,
    such as ``12.0``, is a 'number'.
    """
    names = F.create_map(*[F.lit(x) for kv in _TYPE_NAMES.items() for x in kv])
    base = F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)
    return F.when(v.isNull(), F.lit("absent")).otherwise(
        F.coalesce(F.element_at(names, base), F.lit("number"))
    )


def json_string(v: Column) -> Column:
    """The text of a JSON string value; NULL for any other type, null or absent."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_int(v: Column, spark_type: str = "bigint") -> Column:
    """An integer literal as ``spark_type``; NULL for other types or on overflow."""
    return F.when(
        F.schema_of_variant(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", spark_type)
    )


def json_number(v: Column) -> Column:
    """Any JSON number as a double; NULL for strings, booleans, null or absent."""
    return F.when(
        F.schema_of_variant(v).rlike(_NUMBER_PATTERN), F.try_variant_get(v, "$", "double")
    )
