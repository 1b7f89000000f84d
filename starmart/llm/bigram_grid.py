"""Hash-partition a corpus's bigrams into a square grid of bounded-size cells.

The context hash selects a bigram's row and the word hash its column. This limits skew by spreading
even the most frequent word over a whole row or column. Each cell only needs the totals of one row
and one column: its two *margins*. Margins are numbered rows first, then columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from starmart.llm.parcels import Arrays, serialize_arrays
from starmart.llm.words import combine_hashes, split_on_space, text_slices

# Sentinel 64-bit word hash that marks the end of a text and is the context of its first word.
BOUNDARY_TOKEN = np.uint64(0)

# Bytes of text a task processes per payload, and bigrams it buffers before aggregating them.
TEXT_BYTES_PER_PAYLOAD = 4 << 20
MERGE_THRESHOLD_PAIRS = 1 << 20

SIDES = ("context", "word")
NULL_DOC_ID = np.iinfo(np.int64).min
PAYLOAD_SCHEMA = "cell long, parcel binary"


@dataclass(frozen=True)
class Cell:
    """Sorted distinct bigrams with counts, stored as indices into the cell's sorted hashes."""

    contexts: np.ndarray
    words: np.ndarray
    context_of: np.ndarray
    word_of: np.ndarray
    counts: np.ndarray

    @staticmethod
    def add_up(payloads: Iterable[Arrays]) -> Cell:
        """Aggregate a stream of partial counts from `Grid.counted_pairs`."""
        pending: list[tuple[np.ndarray, ...]] = []
        num_unmerged = 0
        for payload in payloads:
            pending.append((payload["context"], payload["word"], payload["counts"]))
            num_unmerged += len(payload["counts"])
            if num_unmerged >= MERGE_THRESHOLD_PAIRS:
                cell, num_unmerged = Cell._merge(pending), 0
                pending = [
                    (
                        cell.contexts[cell.context_of],
                        cell.words[cell.word_of],
                        cell.counts,
                    )
                ]
        return Cell._merge(pending)

    @staticmethod
    def _merge(parts: list[tuple[np.ndarray, ...]]) -> Cell:
        context_parts, word_parts, count_parts = zip(*parts)
        context_idx, contexts = pd.factorize(np.concatenate(context_parts), sort=True)
        word_idx, words = pd.factorize(np.concatenate(word_parts), sort=True)
        codes = context_idx * len(words) + word_idx
        counts = np.concatenate(count_parts)
        # Most counts are 1, so it is faster to sort only the codes and then correct the totals.
        unique_codes, totals = np.unique(codes, return_counts=True)
        repeated = np.flatnonzero(counts > 1)
        np.add.at(
            totals, unique_codes.searchsorted(codes[repeated]), counts[repeated] - 1
        )
        return Cell(contexts, words, *np.divmod(unique_codes, len(words)), totals)


@dataclass(frozen=True)
class Grid:
    """A 2D hash partitioner with ``side`` rows and ``side`` columns."""

    side: int

    def counted_pairs(self, docs_df: DataFrame) -> DataFrame:
        """Return payloads of ``context``, ``word`` and ``counts``, aggregated map-side."""
        return docs_df.select(col("text").cast("string")).mapInArrow(
            self._count, PAYLOAD_SCHEMA
        )

    def occurrences(
        self, docs_df: DataFrame, pass_idx: int, num_passes: int
    ) -> DataFrame:
        """Return payloads of ``context``, ``word``, ``doc_ids`` and ``tokens`` (count per document).

        Only cells where ``cell % num_passes == pass_idx`` are included.
        """
        doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_DOC_ID)).alias("doc_id")
        texts_df = docs_df.select(doc_id, col("text").cast("string"))
        return texts_df.mapInArrow(
            lambda batches: self._list(batches, pass_idx, num_passes), PAYLOAD_SCHEMA
        )

    def margins_of(self, cell: int) -> tuple[int, int]:
        return cell // self.side, self.side + cell % self.side

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], TEXT_BYTES_PER_PAYLOAD):
                hashes, _ = _token_stream(batch["text"][chunk])
                pair_idx, unique_pairs = pd.factorize(
                    combine_hashes(hashes[:-1], hashes[1:])
                )
                positions = np.empty(len(unique_pairs), np.int64)
                positions[pair_idx] = np.arange(len(pair_idx))
                counts = np.bincount(pair_idx)[pair_idx]
                partitions = _partition_pairs_by_cell(
                    hashes, self._cells(hashes), positions
                )
                payloads = {
                    cell: serialize_arrays(**pairs, counts=counts[idx])
                    for cell, idx, pairs in partitions
                }
                yield _build_payload_batch(payloads)

    def _list(
        self, batches: Iterator[pa.RecordBatch], pass_idx: int, num_passes: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], TEXT_BYTES_PER_PAYLOAD):
                hashes, token_counts = _token_stream(batch["text"][chunk])
                token_doc_ids = np.repeat(
                    batch["doc_id"][chunk].to_numpy(), token_counts
                )
                cells, payloads = self._cells(hashes), {}
                for cell, idx, pairs in _partition_pairs_by_cell(
                    hashes, cells, np.flatnonzero(cells % num_passes == pass_idx)
                ):
                    doc_ids = token_doc_ids[idx]
                    doc_starts = np.flatnonzero(
                        np.append(True, doc_ids[1:] != doc_ids[:-1])
                    )
                    token_counts = np.diff(doc_starts, append=len(doc_ids))
                    payloads[cell] = serialize_arrays(
                        **pairs, doc_ids=doc_ids[doc_starts], tokens=token_counts
                    )
                yield _build_payload_batch(payloads)

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the cell ID of each bigram in the token stream."""
        buckets = (hashes % np.uint64(self.side)).astype(
            np.min_scalar_type(self.side**2)
        )
        return buckets[:-1] * self.side + buckets[1:]


def _partition_pairs_by_cell(
    hashes: np.ndarray, cells: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[int, np.ndarray, Arrays]]:
    """Group the bigrams starting at ``positions`` by cell, yielding (cell, positions, hashes)."""
    positions = positions[np.argsort(cells[positions], kind="stable")]
    for idx in np.split(positions, np.flatnonzero(np.diff(cells[positions])) + 1):
        if len(idx):
            yield int(cells[idx[0]]), idx, {
                "context": hashes[idx],
                "word": hashes[idx + 1],
            }


def _token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with boundary tokens around each text, and per-text token counts."""
    words = split_on_space(texts).hashes()
    return np.insert(words.values, words.offsets, BOUNDARY_TOKEN), words.sizes + 1


def _build_payload_batch(payloads: dict[int, bytes]) -> pa.RecordBatch:
    columns = [
        pa.array(payloads.keys(), pa.int64()),
        pa.array(payloads.values(), pa.binary()),
    ]
    return pa.record_batch(columns, ["cell", "parcel"])
