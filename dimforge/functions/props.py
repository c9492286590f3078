"""Property bags: JSON objects and string maps built from columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(members: Mapping[str, Column]) -> Column:
    """A JSON object text with typed values; NULL members are written as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in members.items()]),
                     {"ignoreNullFields": "false"})


def string_map(members: Mapping[str, Column], drop_nulls: bool = False) -> Column:
    """A map from member name to the value as text; optionally without NULL values."""
    parts = []
    for k, c in members.items():
        parts += [F.lit(k), c.cast("string")]
    m = F.create_map(*parts)
    return F.map_filter(m, lambda k, v: v.isNotNull()) if drop_nulls else m


def id_text(c: Column | str) -> Column:
    """An integer identifier as decimal text."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")
