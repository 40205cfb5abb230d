"""Parsing of JSON documents that may be truncated or have an unexpected schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def valid_json(text: ColumnOrName) -> Column:
    """Return the text if it is exactly one complete JSON value, otherwise null.

    ``from_json`` partially parses truncated documents and ignores trailing content after a complete one. Parsing the
    text as the only element of an array detects both cases.
    """
    wrapped = F.concat(F.lit('{"values": ['), text, F.lit('], "closed": true}'))
    parsed = F.from_json(
        wrapped,
        "values array<string>, closed boolean, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )
    is_complete = F.forall(
        F.array(parsed),
        lambda document: document["closed"]
        & document["_corrupt_record"].isNull()
        & (F.size(document["values"]) == 1),
    )
    return F.when(is_complete, column(text))


def extract_first_json_object(document: ColumnOrName, array_field: str) -> Column:
    """Return the first element of a top-level array field as a JSON string; null unless it is an object."""
    elements = F.get_json_object(document, f"$.{array_field}")
    is_object = elements.startswith("[{")
    return F.when(is_object, F.get_json_object(document, f"$.{array_field}[0]"))


def object_fields(text: ColumnOrName) -> Column:
    """Return a JSON object's fields as ``(name, text)`` structs in document order; ``text`` is null for non-strings."""

    def to_field_struct(entry: Column) -> Column:
        is_string = F.schema_of_variant(entry["value"]) == "STRING"
        return F.struct(
            entry["key"].alias("name"),
            F.when(is_string, entry["value"].cast("string")).alias("text"),
        )

    return F.transform(
        F.map_entries(F.from_json(text, "map<string, variant>")), to_field_struct
    )
