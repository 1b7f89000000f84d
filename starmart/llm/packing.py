"""Best-fit packing of documents into fixed-length sequences, splitting only oversized documents.

Run `chunk_documents`, `pack_chunks` and `assemble_sequences` in that order. Full-length chunks are
already sequences. Shorter ones are sorted by length and assigned to groups round-robin, so every
group has the length distribution of the corpus and packs nearly as tightly as a global packing
would. Each group is solved by bin completion, using only the chunk lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starmart.llm.bin_completion import pack_bins
from starmart.llm.tables import small_arrow_batches
from starmart.llm.token_ids import Encoder, default_tokenizer_file
from starmart.llm.words import Ragged, concat_ranges, text_slices
from starmart.operators.ordering import assign_surrogate_key
from starmart.storage import materialize

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
CHUNKS_PER_GROUP = 20_000
SEARCH_STEPS_PER_GROUP = 500_000


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``end_token_id``, and split into chunks of up to ``capacity``.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and
        ``ids`` (little-endian uint32). Every chunk after a document's first is full-length. Null or
        empty text yields one chunk with only the end token. Duplicate rows and rows with a null id
        are chunked like any other, and other columns are ignored.
    """
    vocabulary = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(broadcast_vocabulary.value)
            for row_slice in text_slices(batch["text"]):
                token_ids = encoder.encode(batch["text"][row_slice])
                terminated_ids = np.insert(
                    token_ids.values, token_ids.offsets[1:], end_token_id
                ).astype("<u4")
                yield _pieces(
                    batch["doc_id"][row_slice],
                    Ragged.of_sizes(terminated_ids, token_ids.sizes + 1),
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = CHUNKS_PER_GROUP,
    max_steps: int = SEARCH_STEPS_PER_GROUP,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Args:
        chunks: Rows with a ``length`` from 1 to ``capacity``; any other length raises ValueError.
            Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are
            replaced. Chunks of equal length are interchangeable, and duplicate rows are all packed.
        group_size: Maximum number of chunks that one task packs together.
        max_steps: Search budget per group. Once it is exhausted, the best solution so far is used,
            so every chunk is placed and the result is never worse than best-fit decreasing.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    # Each chunk starts in its own sequence, whose id also serves as the chunk's join key.
    with small_arrow_batches(chunks.sparkSession):
        keyed_chunks = materialize(
            unassigned.withColumn("sequence_id", monotonically_increasing_id())
        )
    length = col("length")
    invalid_count, short_count = keyed_chunks.agg(
        count_if(length.isNull() | ~length.between(1, capacity)),
        count_if(length < capacity),
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    short_chunks = keyed_chunks.filter(length < capacity).select(
        col("sequence_id").alias("key"), "length"
    )
    ranked = assign_surrogate_key(short_chunks, "rank", ["length", "key"], start=0)
    grouped = ranked.withColumn(
        "group", col("rank") % max(1, -(-short_count // group_size))
    )
    assignments = grouped.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity, max_steps),
        "key long, host long, place long",
    )
    return keyed_chunks.join(
        assignments, keyed_chunks["sequence_id"] == assignments["key"], "left"
    ).select(
        *(keyed_chunks[index] for index in range(len(unassigned.columns))),
        coalesce(assignments["host"], keyed_chunks["sequence_id"]).alias("sequence_id"),
        coalesce(assignments["place"], lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with chunk ``doc_ids`` and ``offsets`` for masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _pieces(doc_ids: pa.Array, token_ids: Ragged, capacity: int) -> pa.RecordBatch:
    chunk_counts = -(-token_ids.sizes // capacity)
    doc_index = np.repeat(np.arange(len(token_ids)), chunk_counts)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        token_ids.sizes[doc_index]
        - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    byte_offsets = 4 * np.append(0, token_ids.offsets[doc_index] + end).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids.values)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Bin-pack a group, mapping each ``key`` to a sequence id (``host``) and offset (``place``)."""
    by_length = group.sort_by("rank")
    bins = pack_bins(by_length["length"].to_pylist(), capacity, max_steps).bins
    slots = Ragged.of_sizes(
        np.concatenate(bins), np.array([len(sizes) for sizes in bins])
    )
    keys = np.empty(len(group), np.int64)
    keys[np.argsort(slots.values, kind="stable")] = by_length["key"].to_numpy()
    token_offsets = np.cumsum(slots.values) - slots.values
    bin_starts = slots.offsets[slots.owners]
    return pa.table(
        {
            "key": keys,
            "host": keys[bin_starts],
            "place": token_offsets - token_offsets[bin_starts],
        }
    )
