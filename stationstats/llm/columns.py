"""Carrying columns of any name through a step that adds columns of its own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def shielded(table: DataFrame, step: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Apply ``step`` to ``table`` while all columns but those it uses have neutral names, then name them as before.

    No column of the table can clash with those that the step makes for itself.
    """
    neutral = {f"carried {k}": name for k, name in enumerate(table.columns) if name not in used}
    places = {name: hidden for hidden, name in neutral.items()}
    found = step(table.toDF(*(places.get(name, name) for name in table.columns)))
    return found.toDF(*(neutral.get(name, name) for name in found.columns))
