"""Analyses of the bipartite graph that links each contract to the devices it was used on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.categories import customer_taste
from viewtally.functions.identifiers import is_valid_contract, is_valid_mac
from viewtally.operators import graph
from viewtally.operators.profiles import (
    compute_contract_totals,
    sum_columns,
    with_labels,
)
from viewtally.operators.skew import salted_join, with_group_totals
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD
from viewtally.workspace import ScratchSpace, materialize, self_contained


def build_device_links(records: DataFrame) -> DataFrame:
    """Return the distinct (contract, mac) pairs in which both identifiers are valid.

    Each row includes the device's contract count (``users``) and minimum contract (``first_user``).
    """
    valid_records = records.filter(
        is_valid_contract(F.col("contract")) & is_valid_mac(F.col("mac"))
    )
    device_aggs = {"users": ("sum", F.lit(1)), "first_user": ("min", F.col("contract"))}
    return materialize(
        with_group_totals(
            valid_records.select("contract", "mac").distinct(),
            ["mac"],
            ["contract"],
            device_aggs,
        )
    )


# Contracts and devices share one graph, so node IDs are prefixed to avoid collisions.
def _contract_node() -> Column:
    return F.concat(F.lit("c"), "contract")


def _device_node() -> Column:
    return F.concat(F.lit("d"), "mac")


def _shared_device_edges(links: DataFrame) -> DataFrame:
    """Return graph edges for shared devices only, since other devices cannot connect contracts."""
    return links.filter(F.col("users") > 1).select(
        "contract", _contract_node().alias("a"), _device_node().alias("b")
    )


def assign_households(links: DataFrame) -> DataFrame:
    """Return each linked contract's household ID (its minimum contract) and the household's size.

    Each of a device's contracts gets an edge to its ``first_user``, which connects them all without
    generating every pair. The device is counted once, under that ``first_user``.
    """
    is_first_user = F.col("contract") == F.col("first_user")
    with ScratchSpace(links.sparkSession) as scratch:
        edges = links.filter(~is_first_user).selectExpr(
            "contract AS a", "first_user AS b"
        )
        members = materialize(
            links.groupBy("contract")
            .agg(F.count_if(is_first_user).alias("devices"))
            .join(
                graph.connected_components(edges, scratch).toDF(
                    "contract", "component"
                ),
                "contract",
                "left",
            )
            .withColumn("component", F.coalesce("component", "contract"))
        )
    household_aggs = {
        "household": ("min", F.col("contract")),
        "household_contracts": ("sum", F.lit(1)),
        "household_devices": ("sum", F.col("devices")),
    }
    return with_group_totals(
        members, ["component"], ["contract"], household_aggs
    ).select("contract", *household_aggs)


def build_household_profiles(members: DataFrame, totals: DataFrame) -> DataFrame:
    """Sum the category totals of each household's contracts and add the profile labels."""
    by_household = members.join(totals, "contract").groupBy(
        "household", "household_contracts", "household_devices"
    )
    return with_labels(by_household.agg(*sum_columns(STANDARD.columns)))


def find_sharing_ring_core(links: DataFrame) -> DataFrame:
    """Return the contracts in the graph's 2-core: each shares two or more devices with other core contracts."""
    core = (
        graph.two_core(_shared_device_edges(links))
        .groupBy("contract")
        .agg(F.count("*").alias("core_devices"))
    )
    return core.join(
        links.groupBy("contract").agg(F.count("*").alias("all_devices")), "contract"
    )


def infer_missing_tastes(links: DataFrame, tastes: DataFrame) -> DataFrame:
    """Infer a taste for each linked contract that lacks one, from the nearest contract that has one.

    The shortest path to a known taste only passes through contracts without one, so the search is
    restricted to those contracts and starts from the devices they share with labeled contracts.
    """
    links_with_taste = materialize(
        salted_join(links, tastes, ["contract"], spread_by=["mac"])
    )
    has_taste = F.col("customer_taste") != STANDARD.fallback
    unlabeled_links = links_with_taste.filter(~has_taste)
    shared_macs = unlabeled_links.filter(F.col("users") > 1).select("mac").distinct()
    sources = salted_join(
        links_with_taste.filter(has_taste),
        shared_macs,
        ["mac"],
        spread_by=["contract"],
        how="semi",
    ).select(
        _device_node().alias("node"),
        F.lit(1).cast("bigint").alias("steps"),
        F.col("contract").alias("source_contract"),
        "customer_taste",
    )
    nearest_sources = graph.find_nearest_source(
        _shared_device_edges(unlabeled_links),
        sources,
        ["source_contract", "customer_taste"],
    )
    unlabeled_contracts = (
        unlabeled_links.select("contract")
        .distinct()
        .withColumn("node", _contract_node())
    )
    return unlabeled_contracts.join(nearest_sources, "node", "left").select(
        "contract",
        (F.col("steps") / 2).cast("int").alias("hops"),
        "source_contract",
        F.coalesce("customer_taste", F.lit(STANDARD.fallback)).alias("inferred_taste"),
    )


@self_contained
def device_linked_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts into households, connected directly or transitively by shared devices."""
    return assign_households(build_device_links(read_archive(spark, data_dir)))


@self_contained
def household_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one viewing profile per household, so a family with several contracts is targeted only once."""
    records = read_archive(spark, data_dir)
    return build_household_profiles(
        assign_households(build_device_links(records)), compute_contract_totals(records)
    )


@self_contained
def sharing_ring_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of contracts that share several devices, excluding simple chains of device handovers."""
    return find_sharing_ring_core(build_device_links(read_archive(spark, data_dir)))


@self_contained
def taste_from_linked_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing tastes from the nearest contract connected through shared devices."""
    records = read_archive(spark, data_dir)
    tastes = compute_contract_totals(records).select(
        "contract", customer_taste().alias("customer_taste")
    )
    return infer_missing_tastes(build_device_links(records), tastes)
