"""Tests for tokenization, document splitting and sequence packing with bin completion."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from swipesieve.llm import jobs
from swipesieve.llm.bin_completion import (
    best_fit_decreasing,
    pack_bins,
    waste_lower_bound,
)
from swipesieve.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from swipesieve.llm.tokenization import TextEncoder
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_pandas


def compute_min_bins(sizes, capacity):
    """Return the optimal bin count by dynamic programming over subsets, tracking (bins used, last bin load)."""
    best = [(0, capacity)]
    for mask in range(1, 1 << len(sizes)):
        prev_states = [
            (*best[mask ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if mask >> i & 1
        ]
        candidates = [
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in prev_states
        ]
        best.append(min(candidates))
    return best[-1][0]


def split_documents_brute_force(rows, sequence_length):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = sorted({0, *range(len(ids), 0, -sequence_length)})
        for piece, (start, stop) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def assert_no_gaps(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=10)
        )
    )
)
def test_bin_completion_is_optimal_and_waste_lower_bound_holds(case):
    capacity, sizes = case
    bins = pack_bins(sizes, capacity, max_steps=10**6)
    assert sorted(itertools.chain(*bins)) == sorted(sizes) and all(
        sum(items) <= capacity for items in bins
    )
    assert len(bins) == compute_min_bins(sizes, capacity)
    counts = np.bincount(np.array(sizes, int), minlength=capacity + 1)
    assert waste_lower_bound(counts) <= len(bins) * capacity - sum(sizes)


@pytest.mark.parametrize("seed", range(20))
def test_bin_completion_beats_best_fit_on_exact_fit_triplets(seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(36, 48), rng.randint(26, 30)) for _ in range(8)]
    sizes = [
        size for large, small in pairs for size in (large, small, 100 - large - small)
    ]
    assert (
        len(best_fit_decreasing(np.bincount(sizes, minlength=101)))
        > len(pack_bins(sizes, 100, 10**6))
        == 8
    )


@pytest.mark.parametrize("steps", [0, 7, 300, 5000])
def test_packs_all_items_when_step_limit_is_reached(steps):
    sizes = np.random.default_rng(3).integers(150, 600, 800).tolist()
    bins = pack_bins(sizes, 1024, steps)
    assert (
        sorted(itertools.chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 1024
    )
    assert len(bins) <= len(best_fit_decreasing(np.bincount(sizes, minlength=1025)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    fragments = [
        *"    \n\n\t\x0b\x1c\x85\xa0 　\x00'7é漢😀",
        "it",
        "'s",
        "...",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(8000)),
        generate_text(1, 30_000),
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TextEncoder(tokenizer_json)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [
        encoding.ids for encoding in expected
    ]
    assert list(encoder.encode([""])) == [b""] and list(encoder.encode([])) == []


def test_chunk_boundaries_never_split_possible_bpe_merges():
    # A synthetic vocabulary that merges every byte pair exposes each position where the tokenizer doesn't split.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = list(itertools.product(alphabet, repeat=2))
    tokens = [*alphabet, *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_tokens(["<|end|>", "    "])
    whitespace = [char for char in map(chr, range(0x10000)) if char.isspace()]
    fragments = [
        *whitespace,
        *"  \n.,aZ" * 6,
        *"!7'àр漢😀\u180e\u200b",
        "'s",
        "'ll",
        "<|end|>",
        "<|",
        "end|>",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in TextEncoder(tokenizer.to_str()).encode(texts)
    ]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_long_indented_text_is_tokenized_in_short_chunks(monkeypatch):
    encoder = TextEncoder(Path(jobs.tokenizer_file()).read_text(encoding="utf-8"))
    text = generate_text(2, 20_000)
    text = text.replace(" ", "\n    ")
    tokenizer_spy = Mock(wraps=encoder._tokenizer)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    (ids,) = encoder.encode([text])
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == tokenizer_spy.encode(text, add_special_tokens=False).ids
    )
    assert (
        max(
            len(chunk)
            for call in tokenizer_spy.encode_batch_fast.call_args_list
            for chunk in call.args[0]
        )
        < 1000
    )


def test_packed_layout_job_matches_brute_force_and_is_no_worse_than_best_fit(
    spark, medium_tables
):
    rows = jobs.packed_layout(spark, medium_tables).collect()
    texts = read_pandas(medium_tables, "documents")[["doc_id", "text"]].itertuples(
        index=False
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in split_documents_brute_force(texts, 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert assert_no_gaps(rows, 1024) <= len(
        best_fit_decreasing(np.bincount([row.length for row in rows], minlength=1025))
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    packed_df = pack_pieces(
        tokenize_and_split(
            make_edge_case_documents(spark), jobs.tokenizer_file(), 2, 64
        ),
        64,
        pieces_per_shard=300,
    )
    rows = packed_df.collect()
    expected = list(
        split_documents_brute_force([row[:2] for row in make_edge_case_rows()], 64)
    )
    assert_same_rows([row[:5] for row in rows], expected)
    assert_no_gaps(rows, 64)
    unpacked = Counter(
        (doc_id, sequence.ids[4 * start : 4 * stop])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, start, stop in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    )
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


def test_splits_only_documents_exceeding_sequence_length(spark):
    pieces_df = tokenize_and_split(
        documents(spark, [" a" * 7, " a" * 8, " a" * 15]), jobs.tokenizer_file(), 2, 8
    )
    expected = [(0, 0, 8), (1, 0, 1), (1, 1, 8), (2, 0, 8), (2, 8, 8)]
    assert_same_rows(pieces_df.select("doc_id", "start", "length"), expected)


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [" a" * (i % 5) for i in range(60)])
    piece_dfs = (
        tokenize_and_split(
            docs_df.repartition(num_partitions), jobs.tokenizer_file(), 2, 8
        )
        for num_partitions in (1, 3)
    )
    first_df, second_df = (
        pack_pieces(pieces_df, 8, pieces_per_shard=25) for pieces_df in piece_dfs
    )
    assert_same_rows(first_df, second_df.collect())


def test_full_length_pieces_get_own_sequence_and_do_not_count_toward_shard_size(spark):
    docs_df = documents(spark, [" a" * (800 + remainder) for remainder in range(7)])
    rows = pack_pieces(
        tokenize_and_split(docs_df.union(docs_df), jobs.tokenizer_file(), 2, 8),
        8,
        pieces_per_shard=14,
    ).collect()
    assert len(rows) == 1414 and assert_no_gaps(rows, 8) == 1407


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), jobs.tokenizer_file(), 2)
        ).collect()
        == []
    )
