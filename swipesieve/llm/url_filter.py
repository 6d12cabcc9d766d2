"""URL-based page filtering: explicit allow/block rules, with gradient-boosted trees as the fallback.

The model uses only features of the URL string, so it can also score hosts that aren't on any list yet.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.llm import urls
from swipesieve.llm.joins import skew_aware_join
from swipesieve.llm.text import ascii_lower, bind_once, null_to_empty
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 200_000

# Hostname keywords that indicate gambling, adult content, pharma spam or advertising.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "spam", "tracker"),
)

_EXAMPLES_PER_TASK = 25_000
_PRIOR_URLS = 20
_FOLDS = 5
_SUFFIXES = {"host_suffix": urls.host, "file_suffix": urls.path}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """A GBT model, if one could be trained, plus seen and blocked counts for each host and file suffix."""

    trees: GBTClassificationModel | None
    suffix_statistics: Mapping[str, DataFrame]
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        trees: int = 20,
        depth: int = 4,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> UrlClassifier:
        """Train a classifier on the ``url`` and boolean ``blocked`` columns.

        Suffix statistics cover all labelled URLs, but are computed out of fold to prevent target leakage
        through rare suffixes. The model is fitted on a seeded sample of at most ``max_examples`` URLs.
        Rows with nulls are dropped. URLs are deduplicated and count as blocked if any duplicate is blocked.
        With a single class, no model is trained and every URL gets that class; empty input allows every URL.
        """
        grouped_by_url = labelled_df.select("url", "blocked").dropna().groupBy("url")
        examples = materialize(
            grouped_by_url.agg(F.max("blocked").cast("double").alias("label"))
        )
        count, blocked_share = examples.agg(
            F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
        ).first()
        statistics = {
            name: materialize(_suffix_counts(examples, name)) for name in _SUFFIXES
        }
        untrained = cls(None, statistics, blocked_share)
        if blocked_share in (0, 1):
            return untrained
        sample = examples.orderBy(F.xxhash64("url", F.lit(seed)), "url").limit(
            max_examples
        )
        num_partitions = math.ceil(min(count, max_examples) / _EXAMPLES_PER_TASK)
        features_df = materialize(
            untrained._with_features(materialize(sample)).select(
                "url", "features", "label"
            )
        )
        train_df = features_df.repartitionById(
            num_partitions, F.hash("url")
        ).sortWithinPartitions("url")
        estimator = GBTClassifier(
            maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed
        )
        return cls(estimator.fit(train_df), statistics, blocked_share)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlClassifier:
        """Load a classifier written by ``save``."""
        folder = Folder(spark, path)
        blocked_share = float(folder.read_text("blocked_share"))
        model = (
            GBTClassificationModel.load((folder / "trees").path)
            if (folder / "trees").exists()
            else None
        )
        return cls(
            model,
            {name: spark.read.parquet((folder / name).path) for name in _SUFFIXES},
            blocked_share,
        )

    def save(self, path: str) -> None:
        """Save the classifier to a folder that doesn't already contain one. A partial write can't be loaded."""
        folder = Folder(self.suffix_statistics["host_suffix"].sparkSession, path)
        for name, counts in self.suffix_statistics.items():
            counts.write.parquet((folder / name).path)
        if self.trees:
            self.trees.save((folder / "trees").path)
        folder.publish_text("blocked_share", repr(self.blocked_share))

    def score(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` (empty if null) and ``score``, the probability that the page should be blocked."""
        urls_df = pages.select("page_id", null_to_empty("url"))
        if self.trees is None:
            return urls_df.withColumn("score", F.lit(self.blocked_share))
        scored_df = self.trees.transform(
            self._with_features(urls_df, spread_by="page_id")
        )
        return scored_df.select(
            "page_id", "url", vector_to_array("probability")[1].alias("score")
        )

    def _with_features(self, df: DataFrame, spread_by: str = "url") -> DataFrame:
        features = list(lexical_features(F.col("url")).values())
        for name, counts in self.suffix_statistics.items():
            df = skew_aware_join(
                df.withColumn(name, _suffix(name)), counts, name, spread_by=spread_by
            )
            seen, blocked = (
                F.coalesce(F.col(f"{name}_{stat}")[_fold_id()], F.lit(0))
                for stat in ("seen", "blocked")
            )
            features += [
                F.log1p(seen),
                (blocked + _PRIOR_URLS * self.blocked_share) / (seen + _PRIOR_URLS),
            ]
        return df.withColumn(
            "features",
            array_to_vector(F.array(*(feature.cast("double") for feature in features))),
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` for each page.

    The longest matching rule takes precedence, and block rules win ties. If none matches, ``rule`` is null
    and the page is blocked if its score exceeds ``threshold``. A null or empty URL, or one without ``://``,
    has an empty host and path and falls back to the model. URLs are never truncated. Every row gets a
    verdict, including duplicates and rows with a null id, and empty input gives empty output. Other columns
    are never read, so their names can't collide.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    rule = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    )
    scored_df = classifier.score(pages).withColumns(
        {"host": urls.host(F.col("url")), "path": urls.path(F.col("url"))}
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "score",
    )


def label_by_host_words(
    pages: DataFrame, blocked_words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: a ``url`` is ``blocked`` if its host contains a blocked word."""
    host_words = F.split(urls.host(F.col("url")), "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(host_words, F.lit(list(blocked_words))).alias("blocked")
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the model's feature columns for a non-null URL, excluding suffix statistics."""
    host = urls.host(url)
    path = urls.path(url)
    query = urls.query(url)

    def match_count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return match_count(text, pattern) / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": match_count(host, "[^.]+"),
        "path_depth": match_count(path, "[^/]+"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_hyphens": match_count(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": match_count(query, "[^?&]+"),
        "escapes": match_count(url, "%[0-9A-Fa-f]{2}"),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text in bits per character."""

    def compute_entropy(value: Column) -> Column:
        characters = F.array_distinct(F.regexp_extract_all(value, F.lit("(?s)."), 0))
        probabilities = F.transform(
            characters,
            lambda char: 1 - F.length(F.replace(value, char)) / F.length(value),
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return bind_once(text, compute_entropy)


def _suffix(name: str) -> Column:
    return ascii_lower(
        F.regexp_extract(
            _SUFFIXES[name](F.col("url")), r"\.([A-Za-z0-9-]{1,24})(:[0-9]+)?$", 1
        )
    )


def _fold_id() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(_FOLDS))


def _suffix_counts(examples: DataFrame, name: str) -> DataFrame:
    """Return out-of-fold counts of seen and blocked URLs for each suffix and fold."""
    out_of_fold = [_fold_id() != fold for fold in range(_FOLDS)]
    seen = F.array(*map(F.count_if, out_of_fold))
    blocked = F.array(
        *(
            F.count_if(is_out_of_fold & (F.col("label") == 1))
            for is_out_of_fold in out_of_fold
        )
    )
    return examples.groupBy(_suffix(name).alias(name)).agg(
        seen.alias(f"{name}_seen"), blocked.alias(f"{name}_blocked")
    )
