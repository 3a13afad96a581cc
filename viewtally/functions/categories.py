"""Expressions that categorize records and derive labels from a row of category totals.

The expressions are cached: building one takes hundreds of calls into the JVM, and incremental
jobs need them for every batch. ``prefix`` selects one of several sets of total columns in a row.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.taxonomy import STANDARD, Taxonomy


def first_matching_label(
    cases: Iterable[tuple[Column, str]], fallback: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``fallback`` if none match."""
    (condition, label), *rest = cases
    return reduce(
        lambda acc, case: acc.when(*case), rest, F.when(condition, label)
    ).otherwise(fallback)


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


@cache
def app_in(codes: tuple[str, ...]) -> Column:
    """Return whether ``app_name`` exactly matches one of the codes; null if ``app_name`` is null."""
    return F.col("app_name").isin(*codes)


@cache
def is_mapped(taxonomy: Taxonomy = STANDARD) -> Column:
    """Return whether ``app_name`` maps to a category; false rather than null if ``app_name`` is null."""
    return F.col("app_name").isNotNull() & app_in(tuple(taxonomy.codes))


@cache
def category_of(taxonomy: Taxonomy = STANDARD) -> Column:
    """Return the category label for ``app_name``, or the fallback if it is unmapped."""
    return first_matching_label(
        ((app_in(c.codes), c.label) for c in taxonomy.categories), taxonomy.fallback
    )


@cache
def most_watched(taxonomy: Taxonomy = STANDARD, prefix: str = "") -> Column:
    """Return the category with the largest total (the first on a tie), or the fallback if all are null."""
    max_total = F.greatest(*(prefix + column for column in taxonomy.columns))
    return first_matching_label(
        ((F.col(prefix + c.column) == max_total, c.label) for c in taxonomy.categories),
        taxonomy.fallback,
    )


@cache
def customer_taste(taxonomy: Taxonomy = STANDARD) -> Column:
    """Return the category with the highest taste priority among those with a positive total."""
    return first_matching_label(
        ((F.col(c.column) > 0, c.label) for c in taxonomy.by_taste), taxonomy.fallback
    )


@cache
def watched_labels(taxonomy: Taxonomy = STANDARD) -> Column:
    """Return the labels of all categories with a positive total, as an array in column order."""
    return F.array_compact(
        F.array(*(F.when(F.col(c.column) > 0, c.label) for c in taxonomy.categories))
    )


@cache
def mapped_duration(taxonomy: Taxonomy = STANDARD, prefix: str = "") -> Column:
    """Return the sum of a row's category totals."""
    return sum_columns(F.col(prefix + column) for column in taxonomy.columns)
