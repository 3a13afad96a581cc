"""Helpers that control where an expensive expression is evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_reevaluation(expr: Column) -> Column:
    """Prevent filters on an expression's result from evaluating it again or earlier in the plan.

    Predicate pushdown copies filters down the plan along with the expressions they reference, even
    below an aggregate. Filters on a generator's output are not pushed through it, so the value is
    wrapped in a generator that yields a single row.
    """
    return F.explode(F.array(expr))
