"""App co-usage reports for bundling and cross-promotion."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.skew import lookup_join
from viewtally.sources.tables import read_archive
from viewtally.workspace import ScratchSpace, materialize, self_contained

# Each contract's apps are hashed into tiles of about this size, regardless of how many it has.
_APPS_PER_TILE = 64


def _distinct_app_users(records: DataFrame) -> DataFrame:
    return records.select("contract", "app_name").dropna().distinct()


def _count_shared_contracts(
    app_users: DataFrame, app_counts: DataFrame, apps_per_tile: int
) -> DataFrame:
    """Count the contracts shared by each pair of apps.

    Nearly every contract's apps fit in one tile, and identical tiles are aggregated before being
    exploded into app pairs. To limit skew, the few contracts with very many apps, such as
    placeholders, are split into several tiles. Each tile pair is a separate row, so the work can be
    distributed across tasks.
    """
    tile_counts = app_counts.filter(F.col("apps") > apps_per_tile).select(
        "contract", F.ceil(F.col("apps") / apps_per_tile).alias("tiles")
    )
    tiles = (
        lookup_join(
            app_users, tile_counts, ["contract"], spread_by=["app_name"], how="left"
        )
        .fillna({"tiles": 1})
        .groupBy(
            "contract", "tiles", F.pmod(F.xxhash64("app_name"), "tiles").alias("tile")
        )
        .agg(F.sort_array(F.collect_list("app_name")).alias("apps"))
    )
    same_tile_pairs = tiles.select(
        F.col("apps").alias("left"), F.col("apps").alias("right")
    )
    split_tiles = tiles.filter(F.col("tiles") > 1)
    replicated_tiles = split_tiles.select(
        "contract",
        F.col("apps").alias("left"),
        F.explode(
            F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), F.col("tile"))
        ).alias("tile"),
    )
    cross_tile_pairs = replicated_tiles.join(split_tiles, ["contract", "tile"]).select(
        "left", F.col("apps").alias("right")
    )
    return (
        same_tile_pairs.unionByName(cross_tile_pairs)
        .groupBy("left", "right")
        .agg(F.count("*").alias("contracts"))
        .withColumn("app_a", F.explode("left"))
        .withColumn("app_b", F.explode("right"))
        .filter(F.col("app_a") < F.col("app_b"))
        .groupBy("app_a", "app_b")
        .agg(F.sum("contracts").alias("shared_contracts"))
    )


def compute_audience_overlap(
    records: DataFrame, apps_per_tile: int = _APPS_PER_TILE
) -> DataFrame:
    """Compute audience sizes, overlap, Jaccard index and lift for each pair of apps that share a contract."""
    app_users = materialize(_distinct_app_users(records))
    app_counts = materialize(
        app_users.groupBy("contract").agg(F.count("*").alias("apps"))
    )
    audiences = app_users.groupBy("app_name").count()
    pairs = _count_shared_contracts(app_users, app_counts, apps_per_tile)
    for side in "ab":
        pairs = pairs.join(
            audiences.toDF(f"app_{side}", f"audience_{side}"), f"app_{side}"
        )
    audience_a = F.col("audience_a")
    audience_b = F.col("audience_b")
    shared = F.col("shared_contracts")
    total_contracts = app_counts.agg(F.count("*")).scalar()
    return pairs.select(
        "app_a",
        "app_b",
        audience_a,
        audience_b,
        shared,
        (shared / (audience_a + audience_b - shared)).alias("jaccard"),
        (shared / audience_a * total_contracts / audience_b).alias("lift"),
    )


def mine_association_rules(
    records: DataFrame,
    min_contracts: int = 10,
    min_support: Fraction = Fraction(2, 100),
    min_confidence: Fraction = Fraction(6, 10),
) -> DataFrame:
    """Mine association rules ("contracts that use these apps also use that one") with FP-growth.

    Infrequent apps cannot appear in a rule, so they are dropped first to keep baskets small.
    Thresholds are fractions compared using integer arithmetic, so rules exactly on a threshold are kept.
    """
    with ScratchSpace(records.sparkSession) as scratch:
        app_users = scratch.save(
            _distinct_app_users(records.filter(F.col("duration") > 0))
        )
        total_contracts = app_users.select("contract").distinct().count()
        min_count = max(min_contracts, ceil(min_support * total_contracts))
        frequent_apps = (
            app_users.groupBy("app_name")
            .count()
            .filter(F.col("count") >= min_count)
            .drop("count")
        )
        baskets = scratch.save(
            lookup_join(
                app_users,
                frequent_apps,
                ["app_name"],
                spread_by=["contract"],
                how="semi",
            )
            .groupBy("contract")
            .agg(F.collect_list("app_name").alias("items"))
            .drop("contract")
        )
        # FPGrowth takes support as a fraction of its input rows and rounds the resulting count up.
        support = (min_count - 0.5) / max(baskets.count(), min_count)
        frequent_itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
        itemsets = materialize(
            frequent_itemsets.select(
                F.sort_array("items").alias("apps"), F.col("freq").alias("contracts")
            )
        )

    candidates = itemsets.filter(F.size("apps") > 1).withColumn(
        "then_app", F.explode("apps")
    )
    rules = (
        candidates.select(
            F.array_remove("apps", F.col("then_app")).alias("premise"),
            "then_app",
            "contracts",
        )
        .join(itemsets.toDF("premise", "premise_contracts"), "premise")
        .filter(
            F.col("contracts") * min_confidence.denominator
            >= F.col("premise_contracts") * min_confidence.numerator
        )
        .join(
            itemsets.filter(F.size("apps") == 1).toDF("single", "then_contracts"),
            F.expr("then_app = single[0]"),
        )
    )
    confidence = F.col("contracts") / F.col("premise_contracts")
    return rules.select(
        F.array_join("premise", ",").alias("if_apps"),
        "then_app",
        "contracts",
        confidence.alias("confidence"),
        (confidence * total_contracts / F.col("then_contracts")).alias("lift"),
    )


@self_contained
def app_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pairwise audience overlap between apps."""
    return compute_audience_overlap(read_archive(spark, data_dir))


@self_contained
def app_bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sets of apps predict that a contract also uses another app."""
    return mine_association_rules(read_archive(spark, data_dir))
