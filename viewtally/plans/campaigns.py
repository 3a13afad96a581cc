"""Allocate each category's top viewers to its campaign, assigning each contract at most once.

The result matches a greedy allocation that visits (contract, category) pairs by descending duration
and accepts each unless the contract is already assigned or the campaign is full. That sequential loop
is replaced by a few parallel deferred-acceptance rounds: every contract applies to its best eligible
campaign, and each oversubscribed campaign rejects all contracts ranked below its cutoff. Each round
finalizes at least one campaign.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.identifiers import is_valid_contract
from viewtally.operators.profiles import compute_contract_totals
from viewtally.operators.ranking import assign_range_slices, with_running_totals
from viewtally.sources.tables import read_archive
from viewtally.taxonomy import STANDARD, Taxonomy
from viewtally.workspace import (
    ScratchSpace,
    materialize,
    create_output_folder,
    write_table,
)


def _ranked_choices(taxonomy: Taxonomy) -> Column:
    """Return a contract's campaigns with positive duration, sorted by ``standing`` (negated duration), best first."""
    choices = (
        F.struct(
            (-F.col(column)).alias("standing"), F.lit(campaign_index).alias("campaign")
        )
        for campaign_index, column in enumerate(taxonomy.columns)
    )
    return F.sort_array(F.filter(F.array(*choices), lambda choice: choice.standing < 0))


def _select_best_eligible_choice(
    viewers_df: DataFrame, cutoffs: dict[int, Row]
) -> DataFrame:
    """Select each contract's best campaign among those where it does not rank below the cutoff."""

    def is_below_cutoff(choice: Column, cutoff: Row) -> Column:
        loses_tie = (choice.standing == cutoff.standing) & (
            F.col("contract") > cutoff.contract
        )
        return (choice.campaign == cutoff.campaign) & (
            (choice.standing > cutoff.standing) | loses_tie
        )

    def is_eligible(choice: Column) -> Column:
        return ~reduce(
            operator.or_,
            (is_below_cutoff(choice, cutoff) for cutoff in cutoffs.values()),
            F.lit(False),
        )

    applicants_df = viewers_df.withColumn(
        "choice", F.get(F.filter("choices", is_eligible), 0)
    ).filter(F.isnotnull("choice"))
    return applicants_df.selectExpr(
        "contract", "choice.*", "int(array_position(choices, choice)) AS choice_no"
    )


def allocate_audiences(
    totals_df: DataFrame, percent: int = 10, taxonomy: Taxonomy = STANDARD
) -> DataFrame:
    """Return the allocated contracts with their ``category``, rank (``place``) and preference order (``choice_no``).

    Each campaign's capacity is ``percent`` of the contracts with any positive total, rounded up, and
    may not be reached. Ties between contracts are broken by contract, and ties between one contract's
    categories by column order.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    with ScratchSpace(totals_df.sparkSession) as scratch:
        viewers_df = totals_df.select(
            "contract", _ranked_choices(taxonomy).alias("choices")
        )
        viewers_df, viewer_count = scratch.save_counting(
            viewers_df, "size(choices) > 0"
        )
        capacity, cutoffs, order_columns = (
            -(-viewer_count * percent // 100),
            {},
            ["standing", "contract"],
        )
        while True:
            sliced_df = assign_range_slices(
                _select_best_eligible_choice(viewers_df, cutoffs),
                ["campaign", *order_columns],
                scratch=scratch,
            )
            ranked_df = with_running_totals(
                sliced_df, ["campaign"], order_columns, {"applicants": F.lit(1)}
            )
            ranked_df = ranked_df.withColumn("place", F.col("applicants_before") + 1)
            new_cutoffs = ranked_df.filter(
                (F.col("place") == capacity) & (F.col("applicants_total") > capacity)
            ).collect()
            if not new_cutoffs:
                break
            cutoffs |= {cutoff.campaign: cutoff for cutoff in new_cutoffs}
        category = F.lit(taxonomy.labels)[F.col("campaign")]
        duration = -F.col("standing")
        output_columns = (
            "contract",
            category.alias("category"),
            duration.alias("total_duration"),
            "place",
            "choice_no",
        )
        return materialize(ranked_df.select(*output_columns))


def campaign_audience_allocation(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Allocate top viewers to non-overlapping campaign audiences and write them partitioned by category."""
    totals_df = compute_contract_totals(
        read_archive(spark, data_dir).filter(is_valid_contract(F.col("contract")))
    )
    return write_table(
        allocate_audiences(totals_df),
        path or create_output_folder(spark, "audiences"),
        "category",
    )
