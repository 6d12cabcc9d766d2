"""Proportional allocation of a total across rows, as capped shares or integer quotas.

Rows are ranked with a ``Timeline``, which avoids moving them all to a single task at any scale. Both
functions scan their input several times, so pass a materialized DataFrame.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.llm.joins import skew_aware_join
from swipesieve.operators.timeline import Timeline, RunningSum
from swipesieve.storage.scratch import materialize


def allocate_capped_shares(df: DataFrame, total: float, tiebreak_col: str) -> DataFrame:
    """Add a ``target`` column with each row's share of ``total``, proportional to ``weight`` and limited by ``cap``.

    The excess from capped rows is redistributed by weight until no row exceeds its cap (water-filling).
    Rows saturate in order of ``cap / weight``, so the final allocation per unit of weight is the maximum
    of the rates obtained by assuming, for each row, that all preceding rows are saturated. Rows with a
    weight of 0 are allocated nothing. Values of ``tiebreak_col`` must be unique.
    """
    weighted = df.filter(F.col("weight") > 0).withColumn(
        "_full_at", F.try_divide("cap", "weight")
    )
    cumulative = Timeline(weighted, (), ["_full_at", tiebreak_col]).scan(
        weighted,
        before={"_given": RunningSum(F.col("cap"))},
        after={"_later_weight": RunningSum(F.col("weight"))},
    )
    rate = cumulative.agg(
        F.max((total - F.col("_given")) / (F.col("weight") + F.col("_later_weight")))
    ).first()[0]
    return df.withColumn(
        "target", F.least(F.col("cap").cast("double"), (rate or 0.0) * F.col("weight"))
    )


def allocate_sainte_lague(
    df: DataFrame, group_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Add each row's ``quota`` of its group's ``seats``, using the Sainte-Laguë quotient ``votes / (2 * held + 1)``.

    Instead of allocating seats one at a time, each quota is bounded by rounding the row's share of a
    slightly smaller and a slightly larger seat total. A row's guaranteed seats form a single candidate
    that ranks first. Only the quotients between the bounds, three per row on average, are ranked
    individually. Ties go to the smaller value of ``tiebreak_col``, which must be unique within a group.
    A group with no votes gets no seats.
    """
    keyed = df.withColumn("_house", F.struct(F.lit(0).alias("_any"), *group_cols))
    group_totals = keyed.groupBy("_house").agg(
        F.sum("votes").alias("_all_votes"), F.count("*").alias("_rivals")
    )
    share = F.coalesce(F.try_divide("votes", "_all_votes"), F.lit(0))
    min_seats = F.floor(
        share * F.greatest(F.col("seats") - F.col("_rivals"), F.lit(0)) + 0.5
    )
    max_seats = F.floor(share * (F.col("seats") + F.col("_rivals")) + 0.5)

    is_guaranteed = F.col("_held") < min_seats
    quotient = F.when(is_guaranteed, math.inf).otherwise(
        F.col("votes") / (2 * F.col("_held") + 1)
    )
    candidates = (
        skew_aware_join(
            materialize(keyed),
            materialize(group_totals),
            "_house",
            "inner",
            spread_by=tiebreak_col,
        )
        .withColumn("_held", F.explode(F.sequence(min_seats - 1, max_seats)))
        .withColumns(
            {
                "_turn": -quotient,
                "_wanted": F.when(is_guaranteed, min_seats).otherwise(1),
            }
        )
    )
    ranked = Timeline(candidates, group_cols, ["_turn", tiebreak_col, "_held"]).scan(
        candidates, before={"_gone": RunningSum(F.col("_wanted"))}
    )
    allocated_seats = F.when(
        (F.col("_gone") < F.col("seats")) & (F.col("votes") > 0), F.col("_wanted")
    ).otherwise(0)
    return ranked.groupBy(*df.columns).agg(F.sum(allocated_seats).alias("quota"))
