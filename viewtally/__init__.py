"""Viewing-log analytics on Spark: from daily JSON logs to one profile per customer contract."""

from viewtally.operators.profiles import (
    build_profiles,
    build_profiles_by_file,
    merge_profiles,
)
from viewtally.sinks.database import DatabaseTable
from viewtally.sources.log_folder import LogFolder
from viewtally.taxonomy import STANDARD, Category, Taxonomy

__all__ = [
    "STANDARD",
    "Category",
    "DatabaseTable",
    "LogFolder",
    "Taxonomy",
    "build_profiles",
    "build_profiles_by_file",
    "merge_profiles",
]
