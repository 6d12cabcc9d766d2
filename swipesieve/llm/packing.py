"""Best-fit packing of documents into fixed-length training sequences, with few sequences and few splits.

``tokenize_and_split`` tokenizes texts without a shuffle. ``pack_pieces`` leaves full-length pieces in place,
shuffles the lengths of the remaining pieces into shards of bounded size, and packs each shard by bin
completion. ``assemble_sequences`` concatenates the token ids.
"""

import itertools
import math
import os
from collections import Counter, defaultdict, deque
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesieve.llm import bin_completion
from swipesieve.llm.tasks import Rows, chunk_by_bytes, map_partitions
from swipesieve.llm.text import null_to_empty
from swipesieve.llm.tokenization import ID_TYPE, encoder_for
from swipesieve.session import shuffle_partitions
from swipesieve.storage.scratch import materialize

SEQUENCE_LENGTH = 1024
PIECES_PER_SHARD = 100_000
SEARCH_STEPS_PER_PIECE = 8
MIN_SEARCH_STEPS = 100_000

_TOKENIZE_BATCH_BYTES = 8 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split only documents longer than ``sequence_length``.

    Every piece except a document's first has exactly ``sequence_length`` tokens. Returns ``doc_id``,
    ``piece`` (zero-based index), ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian uint32) and ``lot``, the hash that ``pack_pieces`` uses as its shard key.

    Each row is treated as a separate document, including duplicate rows (as in an upsampled mix) and rows
    with a null ``doc_id``. A null or empty text yields one piece containing only ``eos_token_id``. Long
    texts are not truncated, and empty input returns an empty result. ``tokenizer_file`` only needs to exist
    on the driver. Other columns are never read, so their names cannot collide.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = eos_token_id.to_bytes(ID_TYPE.itemsize, "little")
    id_size = ID_TYPE.itemsize

    def tokenize_partition(rows: Rows) -> Rows:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for chunk in chunk_by_bytes(rows, _TOKENIZE_BATCH_BYTES):
            doc_ids, texts = zip(*chunk, strict=True)
            occurrences = Counter()
            for doc_id, encoded in zip(
                doc_ids, encoder_for(tokenizer_json.value).encode(texts), strict=True
            ):
                ids = encoded + eos_bytes
                n_tokens = len(encoded) // id_size + 1
                occurrences[doc_id] += 1
                boundaries = [
                    0,
                    *range(
                        (n_tokens - 1) % sequence_length + 1,
                        n_tokens + 1,
                        sequence_length,
                    ),
                ]
                for piece, (start, stop) in enumerate(itertools.pairwise(boundaries)):
                    yield doc_id, piece, start, stop - start, ids[
                        start * id_size : stop * id_size
                    ], occurrences[doc_id]
            # Python workers are reused across tasks, and Arrow's allocator would otherwise retain this memory.
            pa.default_memory_pool().release_unused()

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sighting int"
    pieces = map_partitions(
        docs.select("doc_id", null_to_empty("text")), tokenize_partition, schema
    )
    # Salt the hash with the occurrence number to spread heavily duplicated rows across shards.
    return pieces.withColumn("lot", F.xxhash64("doc_id", "piece", "sighting")).drop(
        "sighting"
    )


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row from ``tokenize_and_split`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Shards are random samples of the pieces, so they have the same length distribution, and the relative
    overhead of packing them independently falls with the square root of ``pieces_per_shard``. Pieces of equal
    length are assigned in ``lot`` order, so reruns produce the same sequences. Full-length pieces are never
    shuffled and get an odd ``sequence_id`` derived from their input position. Other columns are passed
    through: drop ``ids`` first if only the layout is needed. Empty input returns an empty result.
    """
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    is_full = F.col("length") == sequence_length
    partial_pieces = indexed.filter(~is_full)
    n_shards = max(1, math.ceil(partial_pieces.count() / pieces_per_shard))

    def pack_partition(rows: Rows) -> Rows:
        for shard, shard_rows in itertools.groupby(rows, itemgetter(0)):
            row_ids_by_length = defaultdict(deque)
            for _, _, length, row_id in shard_rows:
                row_ids_by_length[length].append(row_id)
            lengths = [
                length for length, queue in row_ids_by_length.items() for _ in queue
            ]
            max_steps = max(MIN_SEARCH_STEPS, SEARCH_STEPS_PER_PIECE * len(lengths))
            for bin_index, sequence in enumerate(
                bin_completion.pack_bins(lengths, sequence_length, max_steps)
            ):
                for length, stop in zip(
                    sequence, itertools.accumulate(sequence), strict=True
                ):
                    yield row_ids_by_length[length].popleft(), 2 * (
                        bin_index * n_shards + shard
                    ), stop - length

    sharded = (
        partial_pieces.select(
            F.pmod("lot", F.lit(n_shards)).cast("int").alias("shard"),
            "lot",
            "length",
            "_row",
        )
        .repartitionById(
            min(n_shards, shuffle_partitions(pieces.sparkSession)), "shard"
        )
        .sortWithinPartitions("shard", "lot", "_row")
    )
    assignments = map_partitions(
        sharded, pack_partition, "_row bigint, sequence_id bigint, offset bigint"
    )
    full_pieces = indexed.filter(is_full).withColumns(
        {"sequence_id": 2 * F.col("_row") + 1, "offset": F.lit(0)}
    )
    return (
        partial_pieces.join(assignments, "_row")
        .unionByName(full_pieces)
        .drop("lot", "_row")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, unpadded ``ids``, ``doc_ids`` and their start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )
