"""Jobs that run the corpus operators with production settings on the ``documents``, ``labels`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.llm.compression_classifier import CompressionClassifier
from swipesieve.llm.exact_dedup import find_exact_copies
from swipesieve.llm.license_scan import find_licenses, summarize_licenses
from swipesieve.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from swipesieve.llm.mixing import plan_mix, cyclic_weights
from swipesieve.llm.near_dedup import SimilarityConfig, find_near_copies
from swipesieve.llm.packing import tokenize_and_split, pack_pieces
from swipesieve.llm.quality_rules import evaluate_quality
from swipesieve.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    classify_urls,
    label_by_host_words,
)
from swipesieve.llm.web_archive import WebArchive
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.sources.parquet import read_table
from swipesieve.storage.scratch import get_checkpoint_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
MIN_QUALITY_SCORE = 0.7
SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def packed_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each piece's position and checksum."""
    pieces = tokenize_and_split(
        _read_documents(spark, data_dir), tokenizer_file(tokenizer_dir), END_OF_DOCUMENT
    )
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, with thresholds that bound the false rejection rate per language."""
    report = evaluate_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.verdicts.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one kept from its group of exact duplicates."""
    return find_exact_copies(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a compression classifier fitted on the training labels."""
    docs = _read_documents(spark, data_dir)
    scored = CompressionClassifier.fit(docs, training_labels(spark, data_dir)).score(
        docs
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "gap",
    )


def near_copies(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Assign every document to its near-duplicate group."""
    return find_near_copies(_read_documents(spark, data_dir), SimilarityConfig(percent))


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses named or quoted in each document."""
    docs = _read_documents(spark, data_dir)
    return summarize_licenses(docs, find_licenses(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rule, falling back to a tree model trained on hosts labeled by blocked keywords."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, UrlClassifier.fit(label_by_host_words(pages))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and return the digest of each remaining text."""
    docs = _read_documents(spark, data_dir)
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then look each one up in the capture index and read its record back."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive.write(
        pages, archive_dir or get_checkpoint_folder(spark).make_own("web-archive").path
    )
    records = archive.read(archive.index.find_urls(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 1, 2, 3, and return the number of words sampled per document."""
    return plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS).drop("spans")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the 25% held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))
