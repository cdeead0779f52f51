"""Parse JSON strings into typed values without failing on malformed input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from stumpline.functions.json_values import as_integer, parse_json_strict

_FRACTION_OR_EXPONENT = "[0-9][.eE][-+]?[0-9]"


def parse_column(df: DataFrame, column: str, schema_ddl: str) -> DataFrame:
    """Replace a JSON string column with its parsed value of type ``schema_ddl``.

    Digit strings are coerced to integers. Any other value that does not match the
    schema becomes null without affecting other fields. Most documents match and need
    only Spark's streaming parser. The rest fall back to variant parsing, which is about
    three times slower but recovers from errors per value. Documents with a fraction or
    exponent also use the fallback, because the two parsers format them differently.
    """
    json_text = col(column)
    strict = from_json(
        concat(lit('{"value":'), json_text, lit("}")),
        f"value {schema_ddl}, misfit string",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "misfit"},
    )
    target_type = DataType.fromDDL(schema_ddl)
    lenient = _cast_integer_fields(
        parse_json_strict(
            json_text, _integers_to_string_type(target_type).simpleString()
        ),
        target_type,
    )
    use_strict = col("strict.misfit").isNull() & ~json_text.rlike(_FRACTION_OR_EXPONENT)
    parsed = when(use_strict, col("strict.value")).otherwise(
        coalesce(lenient, "strict.value")
    )
    return df.withColumn("strict", strict).withColumn(column, parsed).drop("strict")


def _integers_to_string_type(data_type: DataType) -> DataType:
    if isinstance(data_type, IntegralType):
        return StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(_integers_to_string_type(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _integers_to_string_type(data_type.valueType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _integers_to_string_type(f.dataType))
                for f in data_type
            ]
        )
    return data_type


def _cast_integer_fields(value: Column, data_type: DataType) -> Column:
    """Cast a value of type ``_integers_to_string_type(data_type)`` to ``data_type``."""
    if data_type == _integers_to_string_type(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _cast_integer_fields(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, item: _cast_integer_fields(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        return struct(
            *(
                _cast_integer_fields(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
        )
    return as_integer(value, data_type.simpleString())
