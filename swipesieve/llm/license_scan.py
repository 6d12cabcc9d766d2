"""License notice detection by diagonal voting, using only built-in DataFrame functions.

Each word trigram in a document is hashed and joined to its positions in the templates. A match at word
``d`` of the document and word ``t`` of a template votes for the diagonal ``d - t``. A verbatim copy puts
all its votes on one diagonal; each insertion or deletion shifts the remaining votes to a neighboring one.
Diagonals are merged around the one with the most votes, and the resulting span is compared with the template.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipesieve.llm.joins import broadcast_if_small, deduplicate_by_id
from swipesieve.llm.license_templates import BASE_PHRASES, TEMPLATES, Template
from swipesieve.llm.text import ascii_lower, bind_once, sliding, words
from swipesieve.operators.reshape import create_local_df
from swipesieve.storage.scratch import materialize

NGRAM_SIZE = 3
MAX_DRIFT = 8
MIN_VOTE_SHARE = 0.4

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Find all verified template matches, including overlapping ones.

    Returns ``doc_id``, ``template``, ``label``, ``start_word`` and ``end_word`` (zero-based, end
    exclusive), the normalized ``passage``, and its ``similarity``: one minus the edit distance per
    character. Matching ignores case and ASCII punctuation. When neighboring diagonals tie on votes, the
    first anchors the span.

    Null or empty text has no matches, and long texts are searched in full. Rows with a null id are
    ignored, and duplicate ids are resolved by ``deduplicate_by_id``. Empty input gives empty output.
    Other columns are never read, so they cannot cause name conflicts.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    templates_df = _template_table(docs.sparkSession, templates)
    spans = _merge_diagonals(_count_diagonal_votes(texts, templates_df))
    spans_by_doc = materialize(
        spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    )

    def extract_passages(tokens: Column) -> Column:
        def add_passage(span: Column) -> Column:
            span_tokens = F.transform(
                F.sequence(span["start_word"], span["end_word"] - 1),
                lambda i: tokens[i],
            )
            return span.withField("passage", F.concat_ws(" ", span_tokens))

        return F.transform("spans", add_passage)

    candidates = texts.join(broadcast_if_small(spans_by_doc), "doc_id").select(
        "doc_id", F.inline_outer(bind_once(_tokenize("text"), extract_passages))
    )
    return (
        candidates.join(broadcast_if_small(templates_df.drop("words")), "template")
        .withColumn("similarity", _similarity(F.col("passage"), F.col("wording")))
        .filter(
            (F.col("similarity") >= F.col("min_similarity"))
            & F.contains("passage", "must_contain")
        )
        .select(
            "doc_id",
            "template",
            "label",
            "start_word",
            "end_word",
            "passage",
            "similarity",
        )
    )


def summarize_licenses(
    docs: DataFrame, found: DataFrame, base_templates: Sequence[Template] = BASE_PHRASES
) -> DataFrame:
    """Aggregate ``found``, the output of ``find_licenses``, into one row per document.

    ``n_base`` counts the matches of ``base_templates``, ``first_word`` and ``last_word`` are their minimum and
    maximum start positions, and ``base_labels`` lists their labels. ``labels`` covers all templates; both lists
    are sorted and comma-separated. ``score`` is the highest similarity. Documents without matches get zeros,
    null positions and empty labels. Nulls and duplicate ids are handled as in ``find_licenses``.
    """
    is_base = F.col("template").isin([template.name for template in base_templates])
    base_start = F.when(is_base, F.col("start_word").cast("bigint"))
    match_stats = found.groupBy("doc_id").agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        F.concat_ws(
            ",", F.sort_array(F.collect_set(F.when(is_base, F.col("label"))))
        ).alias("base_labels"),
        F.concat_ws(",", F.sort_array(F.collect_set("label"))).alias("labels"),
        F.max("similarity").alias("score"),
    )
    lengths = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", F.size(_tokenize("text")).cast("bigint").alias("n_words")
    )
    return lengths.join(match_stats, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def _tokenize(column: str) -> Column:
    return words(ascii_lower(F.coalesce(column, F.lit(""))), _WORD_PATTERN)


def _ngram_hashes(found: Column) -> Column:
    return sliding(found, NGRAM_SIZE, F.xxhash64)


def _template_table(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    schema = "template string, label string, text string, min_similarity double, must_contain string"
    templates_df = create_local_df(
        spark, [astuple(template) for template in templates], schema
    ).withColumns(
        {
            "words": _tokenize("text"),
            "wording": F.concat_ws(" ", _tokenize("text")),
            "must_contain": F.concat_ws(" ", _tokenize("must_contain")),
        }
    )
    if too_short := templates_df.filter(F.size("words") < NGRAM_SIZE).first():
        raise ValueError(
            f"the template {too_short.template!r} has fewer than {NGRAM_SIZE} words"
        )
    return templates_df.drop("text")


def _count_diagonal_votes(texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return the vote count and the first and last match position per document, template and diagonal."""
    is_exact = F.col("min_similarity") >= 1
    num_ngrams = F.size("words") - NGRAM_SIZE + 1
    template_ngrams = templates_df.select(
        "template",
        is_exact.alias("is_exact"),
        F.when(is_exact, num_ngrams)
        .otherwise(F.ceil(MIN_VOTE_SHARE * num_ngrams))
        .alias("quorum"),
        F.posexplode(bind_once(F.col("words"), _ngram_hashes)).alias(
            "template_word", "gram"
        ),
    )
    # posexplode_outer stops the optimizer from adding an array size filter that would recompute the hashes.
    ngrams = texts.select(
        "doc_id",
        F.posexplode_outer(bind_once(_tokenize("text"), _ngram_hashes)).alias(
            "word", "gram"
        ),
    )
    return (
        ngrams.join(broadcast_if_small(template_ngrams), "gram")
        .groupBy(
            "doc_id",
            "template",
            "is_exact",
            "quorum",
            (F.col("word") - F.col("template_word")).alias("diagonal"),
        )
        .agg(
            F.count("*").alias("votes"),
            F.min("word").alias("first"),
            F.max("word").alias("last"),
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Return one span per diagonal that is a local maximum and, with its neighbors, meets the vote threshold.

    Diagonals of exact templates are never merged with their neighbors.
    """
    exact_diagonal = F.when(F.col("is_exact"), F.col("diagonal"))
    by_diagonal = Window.partitionBy("doc_id", "template", exact_diagonal).orderBy(
        "diagonal"
    )
    drift_window = by_diagonal.rangeBetween(-MAX_DRIFT, MAX_DRIFT)
    rank_key = F.struct("votes", (-F.col("diagonal")).alias("earliness"))
    is_anchor = (rank_key == F.max(rank_key).over(drift_window)) & (
        F.sum("votes").over(drift_window) >= F.col("quorum")
    )
    span = F.struct(
        "template",
        F.min("first").over(drift_window).alias("start_word"),
        (F.max("last").over(drift_window) + NGRAM_SIZE).alias("end_word"),
    )
    return diagonals.select(
        "doc_id", span.alias("span"), is_anchor.alias("is_anchor")
    ).filter("is_anchor")


def _similarity(passage: Column, template_text: Column) -> Column:
    """Return the normalized Levenshtein similarity.

    Passages over twice the template's length, such as those containing a huge token, skip the comparison and score 0.
    """
    max_length = F.greatest(F.length(passage), F.length(template_text))
    similarity = 1 - F.levenshtein(passage, template_text) / max_length
    return (
        F.when(passage == template_text, 1.0)
        .when(max_length <= 2 * F.length(template_text), similarity)
        .otherwise(0.0)
    )
