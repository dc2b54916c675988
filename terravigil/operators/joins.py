"""Single-row aggregates used as literals instead of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame


def scalars(df: DataFrame, **aggregates) -> dict:
    """Evaluate global aggregates and return them as a dict of Python values.

    The result is one row of a few numbers; operators use them as literals,
    so the following row filter is a plain, pushed-down predicate and no
    join is needed.
    """
    row = df.agg(*[expr.alias(name) for name, expr in aggregates.items()]).first()
    return row.asDict()
