"""A quality classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on good text and the other on bad text. A text's *gap* is its compressed size with
the bad dictionary minus its compressed size with the good one, divided by its raw size. Platt scaling
converts the gap to a probability. The offset depends on the text's raw and compressed sizes, because a gap
near zero is weak evidence for a short text but strong evidence for a long one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipesieve.errors import TableExistsError
from swipesieve.functions.numeric import logistic
from swipesieve.functions.sql import quote
from swipesieve.llm.joins import deduplicate_by_id
from swipesieve.llm.tasks import prepare_workers
from swipesieve.llm.text import null_to_empty
from swipesieve.storage.folders import Folder
from swipesieve.storage.scratch import materialize

MAX_EXAMPLES = 8000
DICTIONARY_SOURCE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10

# Compress texts in blocks. In a single long frame, the text's earlier content would soon outweigh the dictionary.
BLOCK_BYTES = 1024

_ZSTD_LEVEL = 1
_GAP_SCALE = 0.02
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 100
_MODEL_FILENAME = "classifier.json"


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier, consisting of two compression dictionaries and the calibration weights."""

    good_dictionary: bytes
    bad_dictionary: bytes
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> CompressionClassifier:
        """Fit a classifier on a seeded sample of at most ``max_examples`` labeled documents.

        Every second example of a class is used to train its dictionary, up to ``DICTIONARY_SOURCE_BYTES`` of
        whole texts. The remaining examples are held out to calibrate the score.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values and unknown or null
        ids are ignored, conflicting labels resolve to bad, and duplicate rows count once. With only one
        class, all scores are biased toward it. With no labels, every text scores 0.5.
        """
        valid_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"))
        )
        sample_key = F.xxhash64("doc_id", F.lit(seed))
        sample = (
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )
        examples = deduplicate_by_id(
            materialize(
                docs.select("doc_id", _text_as_binary()).join(
                    F.broadcast(sample), "doc_id"
                )
            )
        )

        sizes = examples.select(
            sample_key, "doc_id", "label", F.octet_length("text")
        ).collect()
        train_ids_sql = ", ".join(
            f"{doc_id}L"
            for doc_id in _select_dictionary_doc_ids(row[1:] for row in sorted(sizes))
        )
        is_train = F.expr(f"doc_id IN ({train_ids_sql})" if train_ids_sql else "false")
        train_rows = sorted(
            examples.filter(is_train).select("doc_id", "label", "text").collect()
        )
        bad, good = (
            _build_dictionary(
                [bytes(row.text) for row in train_rows if row.label == label]
            )
            for label in (0, 1)
        )

        holdout = _with_compressed_sizes(
            examples.filter(~is_train), "label", good, bad
        ).select("label", *_calibration_features())
        holdout_matrix = np.array(sorted(holdout.collect()), float).reshape(
            -1, len(holdout.columns)
        )
        return cls(
            good,
            bad,
            _fit_platt_weights(holdout_matrix[:, 1:], holdout_matrix[:, 0] == 1),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CompressionClassifier:
        """Load a classifier written by ``save``."""
        payload = json.loads(Folder(spark, path).read_text(_MODEL_FILENAME))
        return cls(
            bytes.fromhex(payload["good"]),
            bytes.fromhex(payload["bad"]),
            tuple(payload["weights"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the classifier to a folder that does not already contain one."""
        payload = {
            "weights": self.weights,
            "good": self.good_dictionary.hex(),
            "bad": self.bad_dictionary.hex(),
        }
        if not Folder(spark, path).publish_text(_MODEL_FILENAME, json.dumps(payload)):
            raise TableExistsError(f"{path} already holds a classifier")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``gap`` and ``score`` (the probability that the text is good).

        The score depends only on the full, untruncated text, so identical texts and duplicate rows get the
        same score. Null text is treated as empty and has a gap of 0. Rows with a null id are also scored,
        and empty input produces empty output. No other columns are read and no shuffle is needed.
        """
        with_sizes = _with_compressed_sizes(
            docs, "doc_id", self.good_dictionary, self.bad_dictionary
        )
        return with_sizes.select(
            "doc_id",
            _compression_gap().alias("gap"),
            self._probability().alias("score"),
        )

    def accept(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose ``score`` is at least ``min_score``, keeping all columns and avoiding a shuffle."""
        doc_struct = F.struct(*map(quote, docs.columns)).alias("document")
        with_sizes = _with_compressed_sizes(
            docs, doc_struct, self.good_dictionary, self.bad_dictionary
        )
        return with_sizes.filter(self._probability() >= min_score).select("document.*")

    def _probability(self) -> Column:
        return logistic(
            sum(
                weight * feature
                for weight, feature in zip(
                    self.weights, _calibration_features(), strict=True
                )
            )
        )


def _text_as_binary() -> Column:
    return null_to_empty("text").cast("binary").alias("text")


def _compression_gap() -> Column:
    return (F.col("sizes.bad") - F.col("sizes.good")) / F.greatest(
        "sizes.raw", F.lit(1)
    )


def _calibration_features() -> list[Column]:
    """Return the calibration features. ``asinh`` dampens the heavy tails of the gap."""
    sizes = (
        F.log1p(size) - np.log(BLOCK_BYTES)
        for size in ("sizes.raw", F.least("sizes.good", "sizes.bad"))
    )
    return [F.lit(1.0), F.asinh(_compression_gap() / _GAP_SCALE), *sizes]


def _with_compressed_sizes(
    docs: DataFrame,
    passthrough_col: Column | str,
    good_dictionary: bytes,
    bad_dictionary: bytes,
) -> DataFrame:
    """Select ``passthrough_col`` and ``sizes``: the text's size in bytes, raw and compressed with each dictionary."""
    prepare_workers(docs.sparkSession)
    sizes_type = pa.struct(dict.fromkeys(["raw", "good", "bad"], pa.int64()))

    @F.arrow_udf("raw bigint, good bigint, bad bigint")
    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(good_dictionary),
            _build_compressor(bad_dictionary),
        ]

        def compute_sizes(text: bytes) -> tuple[int, ...]:
            blocks = _split_into_blocks(text)
            return len(text), *(
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in compressors
            )

        for texts in batches:
            yield pa.array([compute_sizes(text.as_py()) for text in texts], sizes_type)

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses it.
    return docs.select(
        passthrough_col, compress.asNondeterministic()(_text_as_binary()).alias("sizes")
    )


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _ZSTD_LEVEL, zstd_dict, write_dict_id=False, write_content_size=False
    )


def _select_dictionary_doc_ids(
    examples: Iterable[tuple[int, int, int]],
) -> Iterator[int]:
    """Yield the id of every second (id, label, size) example per class, if it fits the class's remaining budget."""
    class_counts = [0, 0]
    remaining_bytes = [DICTIONARY_SOURCE_BYTES] * 2
    for doc_id, label, size in examples:
        class_counts[label] += 1
        if class_counts[label] % 2 and size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            yield doc_id


def _build_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary on ``texts``, falling back to the raw text if there is too little to train on."""
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, blocks, k=200, d=8, level=_ZSTD_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _fit_platt_weights(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit a ridge logistic regression to Platt's smoothed targets using damped Newton steps."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (scores * (1 - scores))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (targets - scores) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    return tuple(weights.tolist())
