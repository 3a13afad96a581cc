"""Star schema for dashboards, loaded incrementally with stable surrogate keys."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import storage
from viewtally.functions.categories import category_of
from viewtally.functions.days import month_received
from viewtally.functions.durations import total_duration
from viewtally.operators.profiles import sum_columns
from viewtally.operators.ranking import assign_range_slices, with_running_totals
from viewtally.operators.skew import lookup_join, salted_join
from viewtally.sinks.batch_table import BatchTable
from viewtally.sources.tables import read_archive
from viewtally.workspace import (
    ScratchSpace,
    materialize,
    create_output_folder,
    write_table,
)

# Maps each dimension's natural key column to its surrogate key column in the fact table.
SURROGATE_KEYS = {
    "contract": "contract_key",
    "mac": "device_key",
    "app_name": "app_key",
}

_PAIR_COLUMNS = ["contract", "mac"]
_PAIR_KEYS = [SURROGATE_KEYS[dimension] for dimension in _PAIR_COLUMNS]
_FACT_GRAIN = ["log_date", *SURROGATE_KEYS.values()]
_MEASURES = ["records", "total_duration"]


def aggregate_facts(records: DataFrame, *group_cols) -> DataFrame:
    """Aggregate the record count and total duration by ``group_cols``, day, contract, device and app."""
    aggregates = F.count("*").alias("records"), total_duration().alias("total_duration")
    return records.groupBy(*group_cols, "log_date", *SURROGATE_KEYS).agg(*aggregates)


def _join_pairs(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join facts to their (contract, device) pairs using null-safe equality.

    No salting is needed: a pair has one fact per day and app in a batch, regardless of its record count.
    """
    aliases = {column: f"pair_{column}" for column in _PAIR_COLUMNS}
    join_conditions = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    return facts.join(pairs.withColumnsRenamed(aliases), join_conditions).drop(
        *aliases.values()
    )


class Warehouse:
    """Three dimension tables and an additive fact table, each of which loads a batch exactly once.

    New dimension values get sequential surrogate keys in code point order, and null has key 0.
    Late-arriving records append another fact row for their day, so a load reads the dimensions but
    never existing facts. The two large dimensions are joined to the distinct (contract, device)
    pairs, so the much larger fact data only needs a single join to those pairs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.dimensions = {
            dimension: BatchTable(
                spark,
                storage.join(path, dimension),
                f"{key} bigint, {dimension} string"
                + (", category string" if dimension == "app_name" else ""),
            )
            for dimension, key in SURROGATE_KEYS.items()
        }
        keys_ddl = ", ".join(f"{key} bigint" for key in SURROGATE_KEYS.values())
        schema = f"log_date date, {keys_ddl}, records bigint, total_duration double"
        self._facts = BatchTable(
            spark, storage.join(path, "facts"), schema, section=F.col("log_date")
        )

    def load(self, totals: DataFrame, batch_id: str) -> None:
        """Load a batch of ``aggregate_facts`` output idempotently. Retrying a failed load completes it."""
        if self._facts.has(batch_id):
            return
        with ScratchSpace(self.spark) as scratch:
            pairs = scratch.save(totals.select(*_PAIR_COLUMNS).distinct())
            apps = totals.select(F.lit("app_name"), "app_name")
            self._extend_dimensions(
                pairs.unpivot([], _PAIR_COLUMNS, "dimension", "value").union(apps),
                batch_id,
                scratch,
            )
            key_lookups = {
                dimension: self.dimensions[dimension].read().select(dimension, key)
                for dimension, key in SURROGATE_KEYS.items()
            }
            for dimension in _PAIR_COLUMNS:
                pairs = scratch.save(
                    salted_join(
                        pairs,
                        key_lookups[dimension],
                        [dimension],
                        _PAIR_COLUMNS,
                        "left",
                    )
                )
            with_app_key = lookup_join(
                totals,
                key_lookups["app_name"],
                ["app_name"],
                ["log_date", *_PAIR_COLUMNS],
                "left",
                scratch=scratch,
            )
            self._facts.append(
                _join_pairs(with_app_key, pairs).fillna(
                    0, list(SURROGATE_KEYS.values())
                ),
                [batch_id],
            )

    def _extend_dimensions(
        self, values: DataFrame, batch_id: str, scratch: ScratchSpace
    ) -> None:
        def read_dimension(dimension: str) -> DataFrame:
            stored = self.dimensions[dimension].read()
            return stored.select(
                F.lit(dimension).alias("dimension"),
                F.col(dimension).alias("value"),
                F.col(SURROGATE_KEYS[dimension]),
            )

        existing = reduce(DataFrame.union, map(read_dimension, SURROGATE_KEYS)).toDF(
            "dimension", "value", "key"
        )
        max_keys = dict(existing.groupBy("dimension").agg(F.max("key")).collect())
        incoming = values.dropna().distinct()
        new_values = assign_range_slices(
            incoming.join(existing, incoming.columns, "anti"),
            incoming.columns,
            scratch=scratch,
        )
        numbered = scratch.save(
            with_running_totals(
                new_values, ["dimension"], ["value"], {"rows": F.lit(1)}
            )
        )
        for dimension, key in SURROGATE_KEYS.items():
            next_key = F.col("rows_before") + max_keys.get(dimension, 0) + 1
            rows = numbered.filter(F.col("dimension") == dimension).select(
                next_key.alias(key), F.col("value").alias(dimension)
            )
            if dimension not in max_keys:
                rows = rows.union(
                    self.spark.range(1, numPartitions=1).selectExpr(
                        "id", "string(NULL)"
                    )
                )
            categorized = (
                rows.withColumn("category", category_of())
                if dimension == "app_name"
                else rows
            )
            self.dimensions[dimension].append(categorized, [batch_id])

    def facts(self, day: date | None = None) -> DataFrame:
        """Return one row per day and key combination. If ``day`` is given, read only that day's files."""
        return (
            self._facts.read(sections=day and [day])
            .groupBy(*_FACT_GRAIN)
            .agg(*sum_columns(_MEASURES))
        )

    def check_keys(self) -> None:
        """Check referential integrity: raise unless every fact key matches exactly one dimension row."""
        for dimension, key in SURROGATE_KEYS.items():
            unique_keys = (
                self.dimensions[dimension]
                .read()
                .groupBy(key)
                .count()
                .filter("count = 1")
            )
            if (
                not self._facts.read()
                .select(key)
                .distinct()
                .join(unique_keys, key, "anti")
                .isEmpty()
            ):
                raise RuntimeError(
                    f"the facts hold a {key} without exactly one row in its dimension"
                )

    def described_facts(self, scratch: ScratchSpace) -> DataFrame:
        """Return the facts denormalized with their dimension values and app category."""
        pairs = scratch.save(self._facts.read().select(*_PAIR_KEYS).distinct())
        for dimension in _PAIR_COLUMNS:
            pairs = scratch.save(
                salted_join(
                    pairs,
                    self.dimensions[dimension].read(),
                    [SURROGATE_KEYS[dimension]],
                    _PAIR_KEYS,
                )
            )
        with_pairs = self.facts().join(pairs, _PAIR_KEYS)
        facts = lookup_join(
            with_pairs,
            self.dimensions["app_name"].read(),
            ["app_key"],
            _FACT_GRAIN,
            scratch=scratch,
        )
        return facts.select(*_FACT_GRAIN, *SURROGATE_KEYS, "category", *_MEASURES)


def viewing_warehouse_load(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Load the archive into a star schema, one batch per delivery month, and return the final facts."""
    warehouse = Warehouse(spark, path or create_output_folder(spark, "warehouse"))
    with ScratchSpace(spark) as scratch:
        by_month = aggregate_facts(
            read_archive(spark, data_dir), month_received().alias("month")
        )
        totals = write_table(by_month, scratch.path("months"), partition_by="month")
        months = sorted(
            row.month for row in totals.select("month").distinct().collect()
        )
        # Submit the last month twice to simulate a scheduler retry after a crash.
        for month in [*months, *months[-1:]]:
            warehouse.load(
                totals.filter(F.col("month") == month), f"received {month:%Y-%m}"
            )
        warehouse.check_keys()
        return materialize(warehouse.described_facts(scratch))
