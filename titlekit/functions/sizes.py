"""SQL expressions that estimate in-memory row sizes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

_SLOT_BYTES = 8


def estimate_row_bytes(schema: StructType) -> str:
    """Estimate row size as one fixed-width slot per field and element, plus the byte length of all strings."""
    return str(_fields_bytes("", schema))


def _fields_bytes(prefix: str, schema: StructType) -> int | str:
    sizes = [
        _value_bytes(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in schema
    ]
    return (
        sum(sizes)
        if all(isinstance(size, int) for size in sizes)
        else " + ".join(map(str, sizes))
    )


def _value_bytes(value: str, data_type: DataType) -> int | str:
    """Return a value's size as SQL, or as an int for fixed-width types so their arrays need no traversal."""
    match data_type:
        case StringType() | BinaryType() | VariantType():
            content_bytes = f"bigint(octet_length(string({value})))"
        case StructType():
            content_bytes = _fields_bytes(f"{value}.", data_type)
        case ArrayType():
            element_bytes = _value_bytes("element", data_type.elementType)
            sum_expr = (
                f"aggregate({value}, 0L, (total, element) -> total + {element_bytes})"
            )
            content_bytes = (
                f"{element_bytes}L * array_size({value})"
                if isinstance(element_bytes, int)
                else sum_expr
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _value_bytes(f"map_entries({value})", ArrayType(entry_type))
        case _:
            content_bytes = 0
    return (
        _SLOT_BYTES + content_bytes
        if isinstance(content_bytes, int)
        else f"{_SLOT_BYTES} + coalesce({content_bytes}, 0L)"
    )
