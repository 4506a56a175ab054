"""Text clean-up and strict JSON parsing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_values,
    regexp_replace,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from skyledger.functions import ColumnOrName, as_column
from skyledger.schemas import build_schema

# Spark's parser accepts these two non-standard JSON extensions by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = "seal"


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes U+0020.

    The lookbehind keeps matching linear when the text contains a long run of internal whitespace.
    """
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def has_content(text: ColumnOrName) -> Column:
    """Return whether the text contains any character other than Unicode whitespace."""
    return as_column(text).rlike(r"(?U)\S")


def decode_utf8(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(as_column(payload).cast("string"))


def parse_json_object(text: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse text that is exactly one JSON object, returning null for anything else.

    A field with the wrong type becomes null without affecting the others. On its own, ``from_json`` ignores
    trailing content and cannot distinguish a malformed object from an empty one, so the text is parsed
    as the first element of a two-element array. The second is a sentinel containing a hash of the text,
    which the input cannot forge. It only appears at that index if the text was one complete value.
    """
    is_map = isinstance(schema, MapType)
    envelope_schema = MapType(
        StringType(),
        ArrayType(
            schema
            if is_map
            else build_schema(*schema, **{SENTINEL_FIELD: StringType()})
        ),
    )

    def parse(content: Column) -> Column:
        content_hash = xxhash64(content).cast("string")
        wrapped_json = concat(
            lit('{"values":['),
            content,
            lit(f',{{"{SENTINEL_FIELD}":"'),
            content_hash,
            lit('"}]}'),
        )

        def extract_value(arrays: Column) -> Column:
            value, sentinel = (get(get(arrays, 0), index) for index in range(2))
            return when(
                sentinel[SENTINEL_FIELD] == content_hash,
                value if is_map else value.dropFields(SENTINEL_FIELD),
            )

        return evaluate_once(
            map_values(from_json(wrapped_json, envelope_schema, STRICT_JSON)),
            extract_value,
        )

    return evaluate_once(as_column(text), parse)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return transform(array(value), func)[0]
