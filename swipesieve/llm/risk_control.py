"""Cutoff selection with a bounded false rejection rate, using only built-in DataFrame functions.

Consider ``n`` good documents in a stratum and ``r`` rules. If at most ``k`` documents exceed each rule's
cutoff, the rules together exclude at most ``r * (k + 1)`` of the ``n + 1`` statistically equivalent
blocks defined by the documents (Tukey, 1947). The probability that these blocks contain more than a fraction
``risk`` of all good documents is then at most the exact binomial tail ``P(Binomial(n, risk) < r * (k + 1))``,
regardless of the signals' distribution. The bound holds for all such cutoffs simultaneously, so the best
can be selected using the same labels. A Bonferroni correction extends the guarantee across all strata.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipesieve.llm.text import bind_once
from swipesieve.storage.scratch import materialize

GRID_STEPS = 200


def select_cutoffs(
    holdout: DataFrame,
    rules: Sequence[str],
    risk: float = 0.1,
    confidence: float = 0.95,
    false_rejection_cost: float = 10,
) -> DataFrame:
    """Select, per stratum and signal, the cutoff above which a document is rejected.

    ``holdout`` has a ``stratum``, a boolean ``good`` and a column in [0, 1] for each of ``rules``, where
    higher is worse. With probability ``confidence``, no stratum's false rejection rate exceeds ``risk``.
    Among the cutoffs that guarantee this, each rule uses the one that maximizes
    ``bad_rejected - false_rejection_cost * good_rejected``. Ties resolve to the more lenient cutoff.

    Returns ``stratum``, ``rule``, ``cutoff``, and the holdout's ``n_good``, ``good_rejected`` and
    ``bad_rejected``. Rules with no positive gain and strata with too few labels for the guarantee are
    omitted. A null stratum is treated as its own group.
    """
    levels = [
        F.struct(
            F.lit(rule).alias("rule"), F.ceil(F.col(rule) * GRID_STEPS).alias("level")
        )
        for rule in rules
    ]
    histogram = materialize(
        holdout.select("stratum", "good", F.inline(F.array(*levels)))
        .groupBy("stratum", "rule", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    significance = (1 - confidence) / max(
        1, histogram.select("stratum").distinct().count()
    )
    strata = histogram.filter(F.col("rule") == rules[0]).groupBy(
        F.col("stratum").alias("tested")
    )
    rejection_budgets = strata.agg(F.sum("good").alias("n_good")).withColumn(
        "tolerated",
        F.floor(
            binomial_tolerance_rank(F.col("n_good"), risk, significance) / len(rules)
        )
        - 1,
    )

    level_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    higher_levels_window = level_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = histogram.select(
        "stratum",
        "rule",
        # Use the midpoint of the gap between this level and the next higher non-empty level.
        (
            (F.col("level") + F.lag("level").over(level_window) - 1) / (2 * GRID_STEPS)
        ).alias("cutoff"),
        F.sum("good").over(higher_levels_window).alias("good_rejected"),
        F.sum("bad").over(higher_levels_window).alias("bad_rejected"),
    )
    gain = F.col("bad_rejected") - false_rejection_cost * F.col("good_rejected")
    best = F.max_by(
        F.struct("cutoff", "n_good", "good_rejected", "bad_rejected"),
        F.struct(gain, "cutoff"),
    )
    return (
        candidates.join(rejection_budgets, F.col("stratum").eqNullSafe(F.col("tested")))
        .filter((F.col("good_rejected") <= F.col("tolerated")) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(best.alias("best"))
        .select("stratum", "rule", "best.*")
    )


def binomial_tolerance_rank(n: Column, risk: float, significance: float) -> Column:
    """Return the largest ``m`` with ``P(Binomial(n, risk) < m) <= significance``, by direct summation.

    Time and memory are ``O(sqrt(n))``. Terms far from the mean are omitted; by Bernstein's inequality they
    sum to less than 1e-25, which is below double precision relative to 1.
    """
    half_width = 12 * F.sqrt(n * risk * (1 - risk)) + 40
    k_min = F.greatest(F.floor(n * risk - half_width), F.lit(0))
    k_max = F.least(F.ceil(n * risk + half_width), n)

    def make_state(term: Column, tail: Column, blocks: Column) -> Column:
        return F.struct(term.alias("term"), tail.alias("tail"), blocks.alias("blocks"))

    def sum_terms(limit: Column) -> Column:
        """Sum terms relative to the first; return the total ``tail`` and the number of ``blocks`` within ``limit``."""

        def add_term(acc: Column, k: Column) -> Column:
            tail = acc["tail"] + acc["term"]
            term = acc["term"] * (n - k) / (k + 1) * risk / (1 - risk)
            return make_state(
                term, tail, acc["blocks"] + (tail <= limit).cast("bigint")
            )

        return F.aggregate(
            F.sequence(k_min, k_max),
            make_state(F.lit(1.0), F.lit(0.0), k_min),
            add_term,
        )

    return bind_once(significance * sum_terms(F.lit(0.0))["tail"], sum_terms)["blocks"]
