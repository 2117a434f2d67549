"""Column expressions made from a JSON schema: does a value follow it, and its fields as typed columns.

The schemas are those sent to a language model with a request: ``type`` (STRING, NUMBER, INTEGER, BOOLEAN, ARRAY
or OBJECT), ``enum``, ``items``, ``properties`` and ``required``. Values are VARIANT columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What Spark calls the kinds of JSON scalars, and the column type that holds them.
SCALARS = {"STRING": (("STRING",), "string"), "NUMBER": (("BIGINT", "DOUBLE", "DECIMAL"), "double"), "INTEGER": (("BIGINT",), "bigint"),
           "BOOLEAN": (("BOOLEAN",), "boolean")}


def follows_schema(value: Column, schema: dict) -> Column:
    """True if the value has the schema's type, its enum values and all required fields; other fields don't matter."""
    kind = F.schema_of_variant(value)
    if schema["type"] == "OBJECT":
        right = kind.startswith("OBJECT")
        for name, inner in schema["properties"].items():
            field = F.try_variant_get(value, f"$.{name}", "variant")
            present = follows_schema(field, inner)
            right = right & (present if name in schema.get("required", ()) else field.isNull() | present)
    elif schema["type"] == "ARRAY":
        right = kind.startswith("ARRAY") & F.forall(F.try_variant_get(value, "$", "array<variant>"), lambda e: follows_schema(e, schema["items"]))
    else:
        names, column_type = SCALARS[schema["type"]]
        right = F.lit(False)
        for name in names:
            right = right | kind.startswith(name)
        if "enum" in schema:
            right = right & F.try_variant_get(value, "$", column_type).isin(*schema["enum"])
    return F.coalesce(right, F.lit(False))


def typed_value(value: Column, schema: dict) -> Column:
    """The value as a column of the schema's type: structs, arrays and scalars, null where the value doesn't fit."""
    if schema["type"] == "OBJECT":
        return F.struct(*[typed_value(F.try_variant_get(value, f"$.{name}", "variant"), inner).alias(name) for name, inner in schema["properties"].items()])
    if schema["type"] == "ARRAY":
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda e: typed_value(e, schema["items"]))
    return F.try_variant_get(value, "$", SCALARS[schema["type"]][1])
