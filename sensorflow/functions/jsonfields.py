"""Typed access to fields of JSON message bodies, without a fixed schema.

Bodies are parsed once into Spark's ``variant`` type.  The feature jobs need
to tell a JSON number from a quoted number, a boolean or null, so field
types are read from the variant before any cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON scalar type names reported by schema_of_variant for numbers.
_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
# White space JSON allows before the brace that opens an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
_END = "end of body"


def parse_json_object(text: Column) -> Column:
    """Variant of a body that is one JSON object and nothing else, else null.

    A repeated key keeps its last value when the session allows duplicate
    keys (see :func:`sensorflow.session.configure_json`), as JSON readers
    conventionally do.
    """
    # the parser stops after the first value, whatever follows; in a list that
    # goes on after the body, anything between the two shows
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    listed = F.when(F.regexp_like(text, F.lit(_OBJECT_START)), listed)
    # a filter over a list of one names the parsed body, which is then used twice
    alone = F.filter(F.array(listed), lambda one: F.try_variant_get(one, "$[1]", "string") == _END)
    return F.try_variant_get(F.get(alone, F.lit(0)), "$[0]", "variant")


def json_kind(doc: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``,
    ``OBJECT<...>``, ``NULL`` ...), or null when the path is absent."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def is_json_number(doc: Column, path: str) -> Column:
    """True when ``path`` holds a JSON number (not text, boolean or null)."""
    return F.coalesce(F.regexp_like(json_kind(doc, path), F.lit(_NUMBER_KIND)),
                      F.lit(False))


def is_json_object(doc: Column, path: str) -> Column:
    """True when ``path`` holds a JSON object."""
    return F.coalesce(json_kind(doc, path).startswith("OBJECT"), F.lit(False))


def json_text(doc: Column, path: str) -> Column:
    """Field text: a string as sent, any other non-null value as its JSON
    text, null when absent or JSON null."""
    value = F.try_variant_get(doc, path, "variant")
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(doc, path, "string"))
            .otherwise(F.to_json(value)))
