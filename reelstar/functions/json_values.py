"""Strictly typed readers for JSON values stored as variants.

Variants preserve distinctions that ``from_json`` loses: a missing key is SQL null while a JSON null is a value,
and the number 7 differs from the string "7". A value of the wrong type is read as null without
affecting other fields or elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Maps each scalar variant type to its JSON kind.
SCALAR_KINDS = {
    "VOID": "null",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "text",
    "BOOLEAN": "other",
}


def to_variant_ddl(schema: DataType) -> str:
    """Return the DDL for ``schema``, preserving structs and arrays and replacing scalar types with variant."""
    if isinstance(schema, StructType):
        fields = ",".join(
            f"`{field.name}`:{to_variant_ddl(field.dataType)}" for field in schema
        )
        return f"struct<{fields}>"
    if isinstance(schema, ArrayType):
        return f"array<{to_variant_ddl(schema.elementType)}>"
    return "variant"


def cast_to_schema(value: Column, schema: DataType) -> Column:
    """Cast a value parsed with the DDL from :func:`to_variant_ddl` to the types in ``schema``.

    Doubles accept any JSON number, integers accept in-range numbers with no fraction or exponent,
    and strings accept only JSON strings.
    """
    if isinstance(schema, StructType):
        return struct(
            *(
                cast_to_schema(value[field.name], field.dataType).alias(field.name)
                for field in schema
            )
        )
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda element: cast_to_schema(element, schema.elementType)
        )
    return when(
        _matches_type(value, schema), try_variant_get(value, "$", schema.simpleString())
    )


def json_kind(value: Column) -> Column:
    """Classify a JSON value as 'null', 'number', 'text' or 'other' (boolean, array or object)."""
    kind_by_type = create_map(
        *(lit(item) for pair in SCALAR_KINDS.items() for item in pair)
    )
    # Detect objects and arrays with a shallow cast, since inferring their schema would traverse all nested values.
    is_object = try_variant_get(value, "$", "struct<>").isNotNull()
    is_array = try_variant_get(value, "$", "array<struct<>>").isNotNull()
    return when(is_object | is_array, "other").otherwise(
        try_element_at(kind_by_type, _variant_type(value))
    )


def _variant_type(value: Column) -> Column:
    return substring_index(schema_of_variant(value), "(", 1)


def _matches_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return _variant_type(value) == "STRING"
    if isinstance(data_type, (IntegerType, LongType)):
        return _variant_type(value) == "BIGINT"
    if isinstance(data_type, DoubleType):
        return _variant_type(value).isin(
            [name for name, kind in SCALAR_KINDS.items() if kind == "number"]
        )
    raise TypeError(f"JSON has no value of type {data_type.simpleString()}")
