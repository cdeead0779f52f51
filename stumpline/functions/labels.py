"""Build reason labels for rows from named conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*labels))
