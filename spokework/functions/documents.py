"""Strict parsing of stored JSON responses."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: Column) -> Column:
    """Check whether the entire text is exactly one JSON value. Never returns null.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    parsed as the first element of a two-element array that ends with a random sentinel.
    """
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]'))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def parse_json_array(text: Column, path: str, schema: StructType) -> Column:
    """Parse the array at a JSON path into `schema` structs; null if the path has no array.

    Values outside the path are not type-checked. An element that does not match the schema gets
    null fields without affecting the other elements.
    """

    def parse_array(array_json: Column) -> Column:
        per_element = F.transform(
            F.from_json(array_json, "array<string>"),
            lambda element: F.from_json(element, schema),
        )
        whole_array = F.from_json(array_json, ArrayType(schema))
        return F.when(array_json.startswith("["), F.coalesce(whole_array, per_element))

    return F.transform(F.array(F.get_json_object(text, path)), parse_array)[0]
