"""Strict JSON checks on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Closes the array that a text is tested in; a text that ends early or goes on never reaches it.
_END = '"end of text"'


def is_json_object(text: Column | str) -> Column:
    """True when the whole text is one JSON object; false for null, arrays, scalars and malformed text.

    Spark's JSON functions read the first value and ignore what follows, and some accept single quotes.
    So the text is parsed as the first element of an array whose second element is a fixed mark.
    """
    t = F.col(text) if isinstance(text, str) else text
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit(f",{_END}]"))), "$", "array<variant>")
    first, last = F.get(elements, F.lit(0)), F.try_variant_get(F.get(elements, F.lit(1)), "$", "string")
    whole = (F.size(elements) == 2) & (last == _END.strip('"')) & F.schema_of_variant(first).startswith("OBJECT")
    return F.coalesce(whole, F.lit(False))
