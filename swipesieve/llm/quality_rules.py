"""Heuristic quality rules whose thresholds are learned under a bound on the false rejection rate.

Uses only built-in DataFrame functions. Texts are read once and never shuffled; all later steps operate on
a few numeric signals per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipesieve.llm.joins import skew_aware_join
from swipesieve.llm.risk_control import select_cutoffs
from swipesieve.llm.text import (
    bind_once,
    lines,
    null_to_empty,
    sliding,
    strip_whitespace,
    words,
)
from swipesieve.storage.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule thresholds a ratio of two counts: (numerator, denominator).
RULES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutter_words", "n_words"),
}


@dataclass(frozen=True)
class QualityReport:
    """The ``verdicts`` from ``apply_cutoffs`` and the ``cutoffs`` from ``select_cutoffs`` that produced them."""

    verdicts: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.1,
    confidence: float = 0.95,
) -> QualityReport:
    """Compute signals, calibrate cutoffs on labelled documents that pass the base rules, and apply them to all.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values and null ids are ignored,
    and conflicting labels resolve to bad. Duplicate rows count once for calibration, but every row gets a
    verdict, including rows with a null id. Without labels only the base rules apply, and empty input returns
    an empty result. Null or empty texts fail, long texts are not truncated, and a ratio equal to its cutoff
    passes. A null ``stratum`` is treated as its own group. Other columns are never read.
    """
    signals = materialize(measure(docs, stratum))
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    holdout = (
        signals.filter(~F.col("base_failed")).join(doc_labels, "doc_id").distinct()
    )
    cutoffs = materialize(select_cutoffs(holdout, list(RULES), risk, confidence))
    return QualityReport(apply_cutoffs(signals, cutoffs), cutoffs)


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute each full text's counts, the ratios in ``RULES``, and whether it fails the fixed base rules.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated 8-gram, and
    ``n_stutter_words`` counts words equal to the previous word. ``base_failed`` means fewer than 20 words or
    more than 30% repeated words. A null or empty text has all-zero counts and therefore fails. Runs in
    ``O(n log n)`` time in the text length.
    """
    text = F.col("text")
    non_blank_lines = F.filter(lines(text), lambda line: strip_whitespace(line) != "")
    counts = docs.select(
        "doc_id", F.col(stratum).alias("stratum"), null_to_empty("text")
    ).select(
        "doc_id",
        "stratum",
        bind_once(words(text), _word_counts).alias("of_words"),
        bind_once(non_blank_lines, _line_counts).alias("of_lines"),
        _count_matching_chars(text, SYMBOL_PATTERN).alias("n_symbols"),
        _count_matching_chars(text, r"\p{Lu}").alias("n_capitals"),
    )
    ratios = {
        rule: F.col(count_col) / F.greatest(total_col, F.lit(1))
        for rule, (count_col, total_col) in RULES.items()
    }
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts.select(
        "doc_id", "stratum", "of_words.*", "of_lines.*", "n_symbols", "n_capitals"
    ).withColumns(
        {**ratios, "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive}
    )


def apply_cutoffs(signals: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to the output of ``measure``. A rule without a cutoff rejects nothing."""
    # Wrapping the join key in a struct makes it null-safe, so the null stratum also matches its cutoffs.
    join_key = F.struct("stratum").alias("key")
    limits = cutoffs.groupBy(join_key).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")
    )
    failed_rules = [F.when(F.col(rule) > F.col("limits")[rule], rule) for rule in RULES]
    return (
        skew_aware_join(signals.select("*", join_key), limits, "key")
        .withColumn("failed_rules", F.concat_ws(",", *failed_rules))
        .withColumn("kept", ~F.col("base_failed") & (F.col("failed_rules") == ""))
        .drop("key", "limits")
    )


def _count_matching_chars(text: Column, char_pattern: str) -> Column:
    return (
        F.length(text) - F.length(F.regexp_replace(text, f"{char_pattern}+", ""))
    ).cast("bigint")


def _word_counts(found: Column) -> Column:
    windows = sliding(found, REPEAT_WINDOW, lambda *ngram: F.concat_ws(" ", *ngram))
    return _counts_struct(
        n_words=F.size(found),
        word_chars=F.length(F.concat_ws("", found)),
        n_repeat_words=bind_once(windows, _words_in_repeated_windows),
        n_stutter_words=F.size(
            F.filter(found, lambda word, i: word == F.get(found, i - 1))
        ),
    )


def _line_counts(found: Column) -> Column:
    return _counts_struct(
        n_lines=F.size(found),
        n_dup_lines=F.size(found) - F.size(F.array_distinct(found)),
    )


def _counts_struct(**counts: Column) -> Column:
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _words_in_repeated_windows(windows: Column) -> Column:
    """Count words covered by duplicate windows. Most texts have none, so a cheaper hash check skips the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, i - 1)["words"],
                F.get(sorted_windows, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("words"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        bind_once(
            bind_once(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
    )
