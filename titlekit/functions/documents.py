"""SQL expressions that parse JSON documents and validate them against a schema, entirely in the JVM.

Schemas are Spark types. Every struct field is a required key, and its nullability determines whether a JSON
null is allowed. ``from_json`` cannot distinguish a missing key from a null or a number from a string, so
documents are parsed into VARIANT values instead.

The functions take and return SQL strings: a schema has dozens of fields, and parsing a single SQL expression
is much faster than building thousands of ``Column`` objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StructField,
    StructType,
    VariantType,
)

from titlekit.schemas import DOUBLE, VALIDATION_ERRORS, BOOLEAN, FLOAT, LONG, STRING

# Strings accepted as booleans (case-insensitive).
_BOOLEAN_STRINGS = (
    "true",
    "false",
    "t",
    "f",
    "yes",
    "no",
    "y",
    "n",
    "on",
    "off",
    "0",
    "1",
)

# Patterns for integer and fractional literals. A 64-bit integer has at most 19 significant digits.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_NONZERO_PATTERN = r"^[^eE1-9]*[1-9]"
_OVER_19_DIGITS_PATTERN = rf"{_NONZERO_PATTERN}(\.?\d){{18}}[0.]*[1-9]"

# Any JSON object can be cast to this type without copying its contents.
_ANY_OBJECT_SCHEMA = "struct<_:array<int>>"

# Path from the schema root to a nested field: field names, with a wildcard for array elements.
FieldPath = tuple[str, ...]
_ARRAY_WILDCARD = "[]"


def parse(json_text: str) -> str:
    """Parse JSON text into the VARIANT used by this module. Return null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel, which must still be the second element after parsing.
    """
    wrapped = (
        f"try_parse_json(concat('[', {json_text}, ',', xxhash64({json_text}), ']'))"
    )
    sentinel_matches = (
        f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({json_text})"
    )
    return _let("sealed", wrapped, f"if({sentinel_matches}, sealed, NULL)")


def has_keys(json_text: str) -> str:
    """Check whether JSON text is a non-empty object. Assumes the text is well-formed."""
    return rf"""{json_text} RLIKE r'^\s*\{{\s*"'"""


@dataclass(frozen=True)
class JsonValue:
    """Reference to a JSON value: a column produced by :func:`parse` and a SQL expression for the JSON path."""

    document: str
    pointer: str = "'$[0]'"

    def key(self, name: str) -> JsonValue:
        return replace(self, pointer=f"{self.pointer} || '.{name}'")

    def item(self, index: str) -> JsonValue:
        return replace(self, pointer=f"{self.pointer} || '[' || {index} || ']'")

    def get(self, sql_type: str = "variant") -> str:
        """Extract the value as ``sql_type``. Parts that cannot be cast become null."""
        return f"try_variant_get({self.document}, {self.pointer}, '{sql_type}')"

    def is_object(self) -> str:
        return f"({self.get(_ANY_OBJECT_SCHEMA)} IS NOT NULL)"


def faults(value: JsonValue, schema: StructType, path_prefix: str | None = None) -> str:
    """Return an object's schema validation errors as an array of ``(path, problem)``, empty if it is valid.

    Paths are dot-separated keys and array indices, starting with ``path_prefix`` if given. The problem is
    'missing', 'null' or 'wrong_type'. Errors nested under an invalid value are not reported.
    """
    variant_struct = value.get(
        _map_scalars(schema, lambda _: VariantType()).simpleString()
    )
    path = (f"'{path_prefix}'",) if path_prefix else ()
    errors = _let(
        "skeleton", variant_struct, _field_errors("skeleton", value, schema, path)
    )
    entries = (
        "if(notes = '', array(), map_entries(str_to_map(substr(notes, 2), ';', '=')))"
    )
    return (
        f"CAST({_let('notes', errors, entries)} AS {VALIDATION_ERRORS.simpleString()})"
    )


def cast_to_struct(value: JsonValue, schema: StructType) -> str:
    """Cast a validated object to ``schema``, coercing numeric strings and booleans in numeric fields."""
    wider_types = {LONG: DecimalType(19, 0), FLOAT: DOUBLE}
    widened_schema = _map_scalars(
        schema, lambda data_type: wider_types.get(data_type, data_type)
    )
    return f"try_cast({value.get(widened_schema.simpleString())} AS {schema.simpleString()})"


def undeclared_paths(value: JsonValue, schema: StructType) -> str:
    """Return the distinct dotted paths of keys present in the document but not declared in the schema."""
    path_arrays = [
        _undeclared_paths_at(value, path, object_schema)
        for path, object_schema in _iter_object_schemas(schema)
    ]
    return f"array_distinct(concat({', '.join(path_arrays)}))"


def with_key(json_text: str, key: str, value_json: str) -> str:
    """Set ``key`` in a JSON object to the value parsed from ``value_json`` and return the resulting JSON text."""
    other_entries = f"map_filter(CAST(parse_json({json_text}) AS map<string, variant>), (key, _) -> key != '{key}')"
    return (
        f"to_json(map_concat({other_entries}, map('{key}', parse_json({value_json}))))"
    )


def fill_missing_keys(json_text: str, schema: StructType) -> str:
    """Return the JSON text with missing nullable keys set to null at every level of the schema."""
    return f"to_json({_fill_variant_keys(f'try_parse_json({json_text})', schema)})"


def _fill_variant_keys(variant: str, data_type: DataType, depth: int = 0) -> str:
    """Recursively add missing nullable keys to a VARIANT. Values with an unexpected structure are left unchanged."""
    child = f"part{depth}"
    key = f"key{depth}"
    entries = f"entries{depth}"
    if isinstance(data_type, ArrayType):
        items = f"try_cast({variant} AS array<variant>)"
        filled = f"transform({items}, {child} -> {_fill_variant_keys(child, data_type.elementType, depth + 1)})"
    elif isinstance(data_type, StructType):
        nested_fields = [
            field for field in data_type if any(_iter_object_schemas(field.dataType))
        ]
        nested_exprs = [
            f"if({key} = '{field.name}', {_fill_variant_keys(child, field.dataType, depth + 1)}, NULL)"
            for field in nested_fields
        ]
        existing = f"transform_values({entries}, ({key}, {child}) -> coalesce({', '.join([*nested_exprs, child])}))"
        null_defaults = ", ".join(
            f"'{field.name}', parse_json('null')"
            for field in data_type
            if field.nullable
        )
        missing = f"map_filter(map({null_defaults}), ({key}, _) -> NOT map_contains_key({entries}, {key}))"
        merged = f"map_concat({existing}, {missing})" if null_defaults else existing
        filled = _let(entries, f"try_cast({variant} AS map<string, variant>)", merged)
    else:
        return variant
    return f"coalesce(to_variant_object({filled}), {variant})"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _map_scalars(
    data_type: DataType, convert: Callable[[DataType], DataType]
) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _map_scalars(field.dataType, convert))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_map_scalars(data_type.elementType, convert))
    return convert(data_type)


def _field_errors(
    node: str, value: JsonValue, schema: StructType, path: tuple[str, ...]
) -> str:
    errors = [
        _value_errors(
            f"{node}.`{field.name}`",
            value.key(field.name),
            field.dataType,
            field.nullable,
            (*path, f"'{field.name}'"),
        )
        for field in schema
    ]
    return f"concat_ws('', {', '.join(errors)})"


def _value_errors(
    node: str,
    value: JsonValue,
    data_type: DataType,
    nullable: bool,
    path: tuple[str, ...],
) -> str:
    """Return the validation errors for a value and its children, encoded as ``;path=problem;path=problem``.

    The document is cast once to the schema's arrays and structs with VARIANT leaves, and ``node`` refers to
    the value in that result. A null array or struct is looked up in the original document to classify the error.
    """
    if isinstance(data_type, StructType):
        variant = value.get()
        is_valid = f"{node} IS NOT NULL"
        child_errors = _field_errors(node, value, data_type, path)
    elif isinstance(data_type, ArrayType):
        item = f"item{len(path)}"
        index = f"index{len(path)}"
        item_errors = _value_errors(
            item,
            value.item(index),
            data_type.elementType,
            data_type.containsNull,
            (*path, index),
        )
        variant = value.get()
        is_valid = f"{node} IS NOT NULL"
        child_errors = (
            f"concat_ws('', transform({node}, ({item}, {index}) -> {item_errors}))"
        )
    else:
        variant = node
        is_valid = _is_valid_scalar(node, data_type)
        child_errors = "NULL"
    null_error = "NULL" if nullable else "'=null'"
    problem = f"if({variant} IS NULL, '=missing', if(is_variant_null({variant}), {null_error}, '=wrong_type'))"
    return f"if({is_valid}, {child_errors}, concat(';', concat_ws('.', {', '.join(path)}), {problem}))"


def _is_valid_scalar(variant: str, data_type: DataType) -> str:
    """Check whether a VARIANT is non-null and valid for the scalar type. The common case is tested first."""
    json_type = f"schema_of_variant({variant})"
    text = f"CAST({variant} AS string)"
    if data_type == STRING:
        return f"{json_type} = 'STRING'"
    if data_type == BOOLEAN:
        is_coercible = f"if({json_type} = 'DOUBLE', double({variant}) IN (0, 1), lower({text}) IN {_BOOLEAN_STRINGS})"
        return f"{json_type} = 'BOOLEAN' OR {is_coercible}"
    is_number = f"{text} RLIKE r'{_DECIMAL_PATTERN}' AND abs(try_cast({text} AS double)) < double('inf')"
    if data_type == LONG:
        decimal_value = f"try_cast({text} AS decimal(38, 19))"
        loses_precision = f"if(exact = 0, {text} RLIKE r'{_NONZERO_PATTERN}', {text} RLIKE r'{_OVER_19_DIGITS_PATTERN}')"
        is_integer = f"exact % 1 = 0 AND try_cast(exact AS bigint) IS NOT NULL AND NOT {loses_precision}"
        return f"{json_type} IN ('BIGINT', 'BOOLEAN') OR ({is_number} AND {_let('exact', decimal_value, is_integer)})"
    if data_type == DOUBLE:
        return f"substring_index({json_type}, '(', 1) IN ('DECIMAL', 'BIGINT', 'BOOLEAN') OR ({is_number})"
    raise TypeError(f"A document model cannot hold {data_type.simpleString()}.")


def _iter_object_schemas(
    data_type: DataType, path: FieldPath = ()
) -> Iterator[tuple[FieldPath, StructType]]:
    """Recursively yield ``(path, schema)`` for every struct in ``data_type``."""
    if isinstance(data_type, ArrayType):
        yield from _iter_object_schemas(data_type.elementType, (*path, _ARRAY_WILDCARD))
    elif isinstance(data_type, StructType):
        yield path, data_type
        for field in data_type:
            yield from _iter_object_schemas(field.dataType, (*path, field.name))


def _undeclared_paths_at(
    value: JsonValue, path: FieldPath, object_schema: StructType
) -> str:
    """The paths of the undeclared keys in all objects at the end of one route."""
    sql_type = f"map<string, {_ANY_OBJECT_SCHEMA}>"
    for segment in reversed(path):
        sql_type = (
            f"array<{sql_type}>"
            if segment == _ARRAY_WILDCARD
            else f"struct<`{segment}`: {sql_type}>"
        )

    objects = f"array({value.get(sql_type)})"
    for segment in path:
        objects = (
            f"flatten(array_compact({objects}))"
            if segment == _ARRAY_WILDCARD
            else f"{objects}.`{segment}`"
        )

    actual_keys = (
        f"flatten(transform(array_compact({objects}), object -> map_keys(object)))"
    )
    declared_keys = ", ".join(f"'{name}'" for name in object_schema.names)
    prefix = "".join(f"{segment}." for segment in path if segment != _ARRAY_WILDCARD)
    return f"transform(array_except({actual_keys}, array({declared_keys})), key -> '{prefix}' || key)"
