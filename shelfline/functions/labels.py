"""Label rows by the conditions they match, for status columns and lists of violations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, explode, when


def _build_label_columns(conditions: Mapping[str, Column]) -> list[Column]:
    return [when(condition, label) for label, condition in conditions.items()]


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first matching condition, or null if none matches."""
    return coalesce(*_build_label_columns(conditions))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode the labels of all matching conditions into one row each."""
    return explode(
        array_remove(
            array(*(label.otherwise("") for label in _build_label_columns(conditions))),
            "",
        )
    )
