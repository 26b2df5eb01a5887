"""In-memory row size estimation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# Spark stores every field in a fixed-width slot, and a join's hash table adds a few more slots per row.
SLOT_BYTES = 8
ROW_OVERHEAD_BYTES = 40


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the broadcast size in bytes of a row with this schema, including strings and nested elements."""
    field_sizes = [
        _value_bytes_sql(f"`{field.name}`", field.dataType) for field in schema
    ]
    return expr(" + ".join([f"{ROW_OVERHEAD_BYTES}L", *field_sizes]))


def _all_numeric(fields: list[StructField]) -> bool:
    return all(isinstance(field.dataType, NumericType) for field in fields)


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = f"octet_length({value})"
        case StructType():
            payload_bytes = " + ".join(
                _value_bytes_sql(f"{value}.`{field.name}`", field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=NumericType()):
            payload_bytes = f"{SLOT_BYTES}L * array_size({value})"
        case ArrayType(elementType=StructType(fields=fields)) if _all_numeric(fields):
            payload_bytes = f"{SLOT_BYTES * (len(fields) + 1)}L * array_size({value})"
        case ArrayType():
            payload_bytes = f"aggregate({value}, 0L, (total, item) -> total + {_value_bytes_sql('item', data_type.elementType)})"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            payload_bytes = _value_bytes_sql(
                f"map_entries({value})", ArrayType(entry_type)
            )
        case _:
            return f"{SLOT_BYTES}L"
    return f"{SLOT_BYTES}L + coalesce({payload_bytes}, 0)"
