"""Turn raw documents into packed training sequences: quality filtering, exact and near deduplication, mixing, packing.

Each stage takes the session, the previous stage's output and the input table directory. Its output is
written to Parquet and read back, so losing an executor only requires recomputing part of one stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///packed
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.llm import jobs
from swipesieve.llm.compression_classifier import CompressionClassifier
from swipesieve.llm.exact_dedup import find_exact_copies
from swipesieve.llm.joins import drop_rejected_documents, deduplicate_by_id
from swipesieve.llm.mixing import apply_mix_plan, plan_mix
from swipesieve.llm.near_dedup import find_near_copies
from swipesieve.llm.packing import tokenize_and_split, pack_pieces
from swipesieve.operators.parallelism import ensure_parallelism
from swipesieve.session import build_session
from swipesieve.sources.parquet import read_table
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import get_checkpoint_folder, temporary_results


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the compression classifier accepts.

    Null text is scored as an empty string. If no document is labelled, the quality filter is skipped.
    This stage and the next three drop rows with a null id, deduplicate by id, pass other columns through
    unchanged regardless of their names, and return an empty result for empty input.
    """
    docs = deduplicate_by_id(docs)
    classifier = CompressionClassifier.fit(docs, jobs.training_labels(spark, sf_dir))
    return (
        classifier.accept(docs, jobs.MIN_QUALITY_SCORE)
        if any(classifier.weights)
        else docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalised text, keeping the smallest id. Null text is treated as empty."""
    return drop_rejected_documents(docs, find_exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity). Blank texts are all kept."""
    return drop_rejected_documents(docs, find_near_copies(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to three times to match the target source weights. Blank texts are dropped."""
    return apply_mix_plan(docs, plan_mix(docs, jobs.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates and null texts; return each piece's token ids and sequence position."""
    packed_df = pack_pieces(
        tokenize_and_split(docs, jobs.tokenizer_file(), jobs.END_OF_DOCUMENT)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Each stage's output is published on completion to ``output_dir/<stage name>``. ``output_dir`` defaults to a new
    folder in the shared checkpoint directory. Stages with existing output are skipped, so an interrupted run resumes.
    """
    output_folder = (
        Folder(spark, output_dir)
        if output_dir
        else get_checkpoint_folder(spark).make_own("corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_folder / name).exists():
            staging_folder = output_folder.staging_place()
            with temporary_results(spark):
                stage(spark, ensure_parallelism(docs), sf_dir).write.parquet(
                    staging_folder.path
                )
            output_folder.reveal(staging_folder, name)
        docs = spark.read.parquet((output_folder / name).path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for each stage's result; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
