"""Tests for tokenising, chunking and packing against whole-text encoding and exhaustive search."""

import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing, queries
from starmart.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from starmart.llm.tables import read_table
from starmart.llm.token_ids import Encoder, default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, create_df, sample_dir, collect_tuples


def reference_token_ids(texts, tokenizer_path=None):
    tokenizer = Tokenizer.from_file(tokenizer_path or default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_chunks(rows, capacity):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        chunk_ends = range(len(ids) % capacity + 1, len(ids) + 2, capacity)
        ids_with_eos = np.array([*ids, 2], "<u4")
        for chunk_index, (start, end) in enumerate(zip([0, *chunk_ends], chunk_ends)):
            yield doc_id, chunk_index, start, end - start, ids_with_eos[
                start:end
            ].tobytes()


def sequence_lengths(packed_df):
    lengths = defaultdict(int)
    placements = collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def compute_optimal_bin_count(sizes, capacity):
    @cache
    def solve_subset(mask):
        """Return the minimum (bin count, last bin load) for the items in the bitmask."""
        candidates = []
        for i, size in enumerate(sizes):
            if mask >> i & 1:
                n_bins, load = solve_subset(mask ^ 1 << i)
                candidates.append(
                    (n_bins, load + size)
                    if load + size <= capacity
                    else (n_bins + 1, size)
                )
        return min(candidates, default=(0, capacity))

    return solve_subset((1 << len(sizes)) - 1)[0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_whole_text_encoding(name):
    tokenizer_path = Path(default_tokenizer_file()).with_name(name)
    fragments = [
        *"aZ09 \n\t\r.,'\x00\x1c\x85\xa0 éß×÷ɏЖ漢🙂́",
        "  ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(5)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)),
    ]
    encoder = Encoder(tokenizer_path.read_text(encoding="utf-8"))
    for batch in (texts, [""], ["a"]):
        encoded = encoder.encode(pa.array(batch))
        assert [encoded[i].tolist() for i in range(len(batch))] == reference_token_ids(
            batch, str(tokenizer_path)
        )


def test_bin_completion_is_optimal_and_often_beats_best_fit():
    rng, n_improved = random.Random(6), 0
    for _ in range(400):
        capacity = rng.choice([20, 33, 100])
        max_size = rng.choice([capacity // 2, capacity // 2, capacity])
        sizes = [
            rng.randint(capacity // 6, max_size) for _ in range(rng.randrange(7, 12))
        ]
        result = pack_bins(sizes, capacity, max_steps=10**6)
        assert sorted(size for items in result.bins for size in items) == sorted(sizes)
        assert max(map(sum, result.bins)) <= capacity and result.is_optimal
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(result.bins)
            == compute_optimal_bin_count(sizes, capacity)
        )
        n_improved += len(result.bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved > 5


@pytest.mark.parametrize("steps", [0, 1, 7, 100, 3000])
def test_packs_all_items_when_step_limit_is_reached(steps):
    rng = random.Random(steps)
    for _ in range(30):
        sizes = [rng.randint(150, 520) for _ in range(120)]
        bins = pack_bins(sizes, 1024, steps).bins
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert max(map(sum, bins)) <= 1024 and len(bins) <= len(
            best_fit_decreasing(sizes, 1024)
        )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(n, generate_text(n, n % 40)) for n in range(200)]
        + [(300, " a" * 63)]
    )
    chunks_df = packing.chunk_documents(create_documents_df(spark, rows), capacity=64)
    packed_df = packing.pack_chunks(
        with_clashing_columns(chunks_df), capacity=64, group_size=50
    )
    assert_rows_equal(packed_df.select(*chunks_df.columns), reference_chunks(rows, 64))
    assert max(sequence_lengths(packed_df)) == 64
    sequences = dict(
        collect_tuples(
            packing.assemble_sequences(packed_df).select("sequence_id", "ids")
        )
    )
    for sequence_id, offset, ids in collect_tuples(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packs_sample_documents_with_high_utilisation(spark):
    data_dir = sample_dir("sf0.01")
    rows = collect_tuples(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    packed_df = queries.packed_pieces(spark, data_dir)
    expected = [
        (*chunk_fields, zlib.crc32(ids))
        for *chunk_fields, ids in reference_chunks(rows, 1024)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 1024 and len(lengths) <= 1.005 * sum(lengths) / 1024


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert queries.packing_plan(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_chunks(
            create_df(spark, "length long", [(None,), (0,), (5,), (1025,)])
        )
