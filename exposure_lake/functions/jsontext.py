"""Parse JSON text strictly: the whole text must be one value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The JSON value of a text as a variant; NULL if anything follows the value.

    ``try_parse_json`` stops after the first value of a text. Here the text stands
    in a list before its own digest, and counts only if the list has exactly
    these two members.
    """
    digest = F.sha2(text, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))

    def value(members: Column) -> Column:
        own = (F.size(members) == 2) & (F.try_variant_get(F.get(members, F.lit(1)), "$", "string") == digest)
        return F.when(own, F.get(members, F.lit(0)))
    return F.get(F.transform(F.array(F.try_variant_get(listed, "$", "array<variant>")), value), F.lit(0))
