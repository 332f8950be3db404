"""Estimate the in-memory size of rows, which can be hundreds of times their size in a Parquet file."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        size_sql = _field_bytes_sql(f"{expr}.", data_type)
    elif isinstance(data_type, MapType):
        keys_sql = _value_bytes_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        size_sql = f"{keys_sql} + {_value_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    elif isinstance(data_type, ArrayType):
        item_sql = _value_bytes_sql("item", data_type.elementType)
        is_fixed_width = item_sql == f"{_SLOT_BYTES}L"
        size_sql = (
            f"{item_sql} * array_size({expr})"
            if is_fixed_width
            else f"aggregate({expr}, 0L, (sum, item) -> sum + {item_sql})"
        )
    else:
        return f"{_SLOT_BYTES}L"
    return f"{_SLOT_BYTES}L + coalesce({size_sql}, 0)"


def _field_bytes_sql(prefix: str, fields: StructType) -> str:
    return " + ".join(
        _value_bytes_sql(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in fields
    )


def total_bytes_sql(schema: StructType) -> str:
    """Build a SQL aggregate for the decoded size of all rows with this schema."""
    return f"coalesce(sum({_field_bytes_sql('', schema)}), 0)"
