"""Categorization using an analyst-maintained rules table instead of the built-in taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.skew import lookup_join
from viewtally.taxonomy import STANDARD


def resolve_effective_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate to one rule per app, keeping the lowest rule_id with a non-null category."""
    valid_rules = rules.dropna(subset=["app_name", "category"])
    return valid_rules.groupBy("app_name").agg(
        F.min_by("category", "rule_id").alias("category")
    )


def categorize_by_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each record's ``category`` from the rules, using the fallback label if no rule matches."""
    spread_by = [column for column in records.columns if column != "app_name"]
    matched = lookup_join(
        records, resolve_effective_rules(rules), ["app_name"], spread_by, "left"
    )
    return matched.fillna({"category": STANDARD.fallback})
