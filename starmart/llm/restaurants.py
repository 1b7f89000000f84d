"""Executor-side counting, Gibbs sampling and scoring for the cells and margins of a `Grid`.

A margin holds the totals for its contexts or words. A cell sends it the keys it needs and receives
values for only those keys, in the same order, so a margin is never copied in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa

from starmart.llm.bigram_grid import SIDES, Cell, Grid
from starmart.llm.parcels import Arrays, serialize_arrays, unpack
from starmart.llm.seating import Prior
from starmart.llm.words import find_sorted, mix64

PARENT_PRIOR = Prior(discount=0.5, strength=1.0)
# During burn-in, the candidate with the best leave-one-out likelihood becomes the context prior.
PRIOR_CANDIDATES = tuple(
    Prior(*pair)
    for pair in product((0.3, 0.5, 0.7, 0.8, 0.9), (1.0, 10.0, 100.0, 1e3, 1e4))
)

MERGE_THRESHOLD_KEYS = 1 << 20


@dataclass(frozen=True)
class ParentRestaurant:
    """Totals of the parent restaurant for one Gibbs sample."""

    words: int
    guests: int
    tables: int

    def probability(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        uniform_prob = PARENT_PRIOR.parent_share(self.tables, self.guests) / (
            self.words + 1
        )
        return PARENT_PRIOR.own_share(customers, tables, self.guests) + uniform_prob


def count_cell(grid: Grid, number: int, partial_counts: Iterator[Arrays]) -> dict:
    """Aggregate a cell's bigram counts and initialize each bigram with one table.

    A singleton bigram always has exactly one table, so Gibbs sweeps only process ``repeats``.
    """
    cell = Cell.add_up(partial_counts)
    is_repeated = cell.counts > 1
    repeats = {"counts": cell.counts[is_repeated]}
    totals = []
    sides = zip(SIDES, (cell.contexts, cell.words), (cell.context_of, cell.word_of))
    for margin, (side, keys, indices) in zip(grid.margins_of(number), sides):
        used_indices, repeats[f"{side}_of"] = np.unique(
            indices[is_repeated], return_inverse=True
        )
        repeats[side] = keys[used_indices]
        counts = np.bincount(indices, cell.counts).astype(np.int64)
        singletons = np.bincount(indices[~is_repeated], minlength=len(keys))
        totals.append(
            {
                "margin": margin,
                "parcel": serialize_arrays(
                    keys=keys, counts=counts, singles=singletons
                ),
            }
        )
    bigrams = {
        "dishes": np.bincount(cell.context_of),
        "word_of": cell.word_of,
        "counts": cell.counts,
    }
    return {
        "tokens": cell.counts.sum(),
        "singles": np.count_nonzero(~is_repeated),
        "tables": np.count_nonzero(is_repeated),
        "parcel": serialize_arrays(context=cell.contexts, word=cell.words, **bigrams),
        "repeats": serialize_arrays(**repeats),
        "totals": totals,
        "sums": _sum_tables_by_margin(
            grid, number, repeats, np.ones_like(repeats["counts"])
        ),
    }


def count_margin(margin: int, cell_totals: Iterator[Arrays]) -> dict:
    """Sum the ``totals`` from a margin's cells by key. The result is sorted by key."""
    merged, pending = [], []
    for arrays in cell_totals:
        pending.append(pd.DataFrame(arrays))
        if sum(map(len, pending)) >= MERGE_THRESHOLD_KEYS + sum(map(len, merged)):
            merged = [pd.concat(merged + pending).groupby("keys", as_index=False).sum()]
            pending = []
    total = pd.concat(merged + pending).groupby("keys", as_index=False).sum()
    return {
        "keys": len(total),
        "parcel": serialize_arrays(**{name: total[name].to_numpy() for name in total}),
    }


@dataclass(frozen=True)
class GibbsSweep:
    """The cell and margin update steps of one Gibbs sweep."""

    grid: Grid
    prior: Prior
    seed: tuple[int, int]

    def reseat_cell(
        self, tune_prior: bool, cell_counts: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Sample table counts for a cell's repeated bigrams, given its margins' sampled weights."""
        cell_id = cell_counts["cell"][0].as_py()
        cell = unpack(cell_counts["repeats"][0])
        contexts, words = map(unpack, responses.sort_by("margin")["parcel"])
        weight = (
            contexts["weight"][cell["context_of"]]
            * words["weight"].astype(float)[cell["word_of"]]
        )
        tables = self.prior.draw_tables(
            self._random(0, cell_id), cell["counts"], weight
        )
        result = {
            "cell": cell_id,
            "tables": tables.sum(),
            "parcel": serialize_arrays(tables=tables),
            "fit": (
                _repeated_pair_loo_log_probs(cell, tables, contexts, words)
                if tune_prior
                else [0.0]
            ),
            "sums": _sum_tables_by_margin(self.grid, cell_id, cell, tables),
        }
        return pa.Table.from_pylist([result])

    def reseat_margin(
        self, parent: ParentRestaurant, margin_counts: pa.Table, cell_sums: pa.Table
    ) -> pa.Table:
        """Sum the cells' table counts and sample the auxiliary variables for the next cell update.

        Cells are conditionally independent given these variables. A context margin samples one
        table weight per context. A word margin resamples the seating in the parent restaurant,
        where each child table is a customer, and then samples each word's parent probability.
        """
        margin = margin_counts["margin"][0].as_py()
        counts = unpack(margin_counts["parcel"][0])
        rng = self._random(1, margin)
        tables = counts["singles"]
        requested_indices = []
        for cell_sum in map(unpack, cell_sums["parcel"]):
            requested_indices.append(counts["keys"].searchsorted(cell_sum["keys"]))
            tables[requested_indices[-1]] += cell_sum["tables"]

        parent_tables = np.zeros_like(tables)
        log_probs = [0.0]
        if margin < self.grid.side:
            weight = self.prior.draw_table_weight(rng, tables)
            payload = {"guests": counts["counts"], "tables": tables}
            log_probs = _singleton_loo_log_probs(counts, tables)
        else:
            parent_weight = PARENT_PRIOR.draw_table_weight(
                self._random(2, 0), parent.tables
            )
            uniform_weight = np.full(len(tables), parent_weight / (parent.words + 1))
            parent_tables = PARENT_PRIOR.draw_tables(rng, tables, uniform_weight)
            expected_prob = parent.probability(tables, parent_tables)
            concentration = PARENT_PRIOR.strength + parent.guests
            weight = rng.gamma(concentration * expected_prob) / concentration
            payload = {"expected": expected_prob.astype(np.float32)}
        payload["weight"] = weight.astype(np.float32)

        responses = [
            {
                "cell": cell_id,
                "parcel": serialize_arrays(
                    **{name: values[idx] for name, values in payload.items()}
                ),
            }
            for cell_id, idx in zip(cell_sums["cell"].to_pylist(), requested_indices)
        ]
        seating = serialize_arrays(tables=tables, parent_tables=parent_tables)
        result = {"margin": margin, "tables": parent_tables.sum(), "parcel": seating}
        return pa.Table.from_pylist([result | {"fit": log_probs, "replies": responses}])

    def _random(self, stream_id: int, partition_id: int) -> np.random.Generator:
        """Return an RNG that is deterministic across tasks and retries for the same arguments."""
        return np.random.default_rng([*self.seed, stream_id, partition_id])


def _sum_tables_by_margin(
    grid: Grid, number: int, repeats: Arrays, tables: np.ndarray
) -> list[dict]:
    """Sum table counts of a cell's repeated bigrams by context and by word, keyed by margin."""
    sums = (
        np.bincount(repeats[f"{side}_of"], tables).astype(np.int64) for side in SIDES
    )
    return [
        {
            "margin": margin,
            "parcel": serialize_arrays(keys=repeats[side], tables=side_sums),
        }
        for margin, side, side_sums in zip(grid.margins_of(number), SIDES, sums)
    ]


def _repeated_pair_loo_log_probs(
    cell: Arrays, tables: np.ndarray, contexts: Arrays, words: Arrays
) -> list[float]:
    """Return the leave-one-out log-likelihood of repeated bigrams for each candidate prior."""
    counts = cell["counts"]
    context_idx = cell["context_of"]
    loo_tables = np.maximum(tables * (counts - 1) / counts, 1)
    loo_total = contexts["guests"][context_idx] - 1
    parent_prob = words["expected"][cell["word_of"]]
    log_probs = []
    for prior in PRIOR_CANDIDATES:
        backoff_weight = prior.parent_share(contexts["tables"], contexts["guests"] - 1)[
            context_idx
        ]
        prob = (
            prior.own_share(counts - 1, loo_tables, loo_total)
            + backoff_weight * parent_prob
        )
        log_probs.append((counts * np.log(prob)).sum())
    return log_probs


def _singleton_loo_log_probs(contexts: Arrays, tables: np.ndarray) -> list[float]:
    """Return the leave-one-out log-likelihood of singleton bigrams for each candidate prior.

    A singleton always opens a new table. The constant parent probability term is omitted.
    """
    is_repeated = contexts["counts"] > 1
    singletons, customers, tables = (
        contexts["singles"][is_repeated],
        contexts["counts"][is_repeated],
        tables[is_repeated],
    )
    return [
        (singletons * np.log(p.parent_share(tables - 1, customers - 1))).sum()
        for p in PRIOR_CANDIDATES
    ]


def ask_margins(grid: Grid, number: int, lane: int, requests: Iterator[Arrays]) -> dict:
    """Build one lookup per margin from the sorted distinct contexts and words a cell needs."""
    key_buffers: tuple[list[np.ndarray], ...] = [], []
    n_pending = 0
    for request in requests:
        for keys, side in zip(key_buffers, SIDES):
            keys.append(request[side])
        n_pending += len(request["word"])
        if n_pending >= MERGE_THRESHOLD_KEYS:
            key_buffers, n_pending = (
                tuple([pd.unique(np.concatenate(keys))] for keys in key_buffers),
                0,
            )
    payloads = (
        serialize_arrays(keys=np.sort(pd.unique(np.concatenate(keys))))
        for keys in key_buffers
    )
    by_margin = zip(grid.margins_of(number), payloads)
    return {
        "questions": [
            {"margin": margin, "parcel": payload} for margin, payload in by_margin
        ]
    }


def answer_cells(questions: pa.Table, layers: pa.Table) -> pa.Table:
    """Look up requested keys in a margin's counts and Gibbs samples. Unknown keys are omitted."""
    if not len(layers):
        return pa.table({})
    counts, *samples = map(unpack, layers.sort_by("layer")["parcel"])
    responses = []
    for request in map(unpack, questions["parcel"]):
        indices = find_sorted(counts["keys"], request["keys"])
        known_idx = indices[indices >= 0]
        sampled = {
            name: np.concatenate([s[name][known_idx] for s in samples])
            for name in samples[0]
        }
        responses.append(
            serialize_arrays(
                keys=counts["keys"][known_idx],
                counts=counts["counts"][known_idx],
                **sampled,
            )
        )
    return questions.select(["cell", "lane", "margin"]).append_column(
        "parcel", pa.array(responses)
    )


class _MarginLookup:
    """A margin's response to a cell. Arrays are zero-padded so unknown keys (index -1) read 0."""

    def __init__(self, arrays: Arrays, samples: int):
        self.find = pd.Index(arrays.get("keys", np.zeros(0, np.uint64))).get_indexer
        self.counts = np.append(arrays.get("counts", []), 0)
        self.tables, self.parent_tables = (
            np.pad(np.reshape(arrays.get(name, []), (samples, -1)), [(0, 0), (0, 1)])
            for name in ("tables", "parent_tables")
        )


@dataclass(frozen=True)
class Scorer:
    """Scores tokens using the small set of fitted parameters shared by all cells."""

    grid: Grid
    prior: Prior
    parents: Sequence[ParentRestaurant]
    train_tokens: int

    def score_cell(self, requests: pa.Table, model_state: pa.Table) -> pa.Table:
        """Sum a cell's token counts and scores per document, using its layers and margin lookups."""
        layers, responses = [], {}
        for margin, payload in zip(
            *model_state.sort_by("layer").select(["margin", "parcel"]).columns
        ):
            if margin.is_valid:
                responses[margin.as_py() // self.grid.side] = unpack(payload)
            else:
                layers.append(unpack(payload))
        contexts, words = (
            _MarginLookup(responses.get(side, {}), len(self.parents)) for side in (0, 1)
        )
        bigram_index, discounted_probs = self._own_shares(layers, contexts, words)
        backoff_weights = self.prior.parent_share(contexts.tables, contexts.counts)
        parent_probs = list(
            map(
                ParentRestaurant.probability,
                self.parents,
                words.tables,
                words.parent_tables,
            )
        )
        base_scores = np.log10(
            (words.counts + 1) / (self.train_tokens + self.parents[0].words + 1)
        )

        scores = []
        for request in map(unpack, requests["parcel"]):
            context_idx, word_idx = contexts.find(request["context"]), words.find(
                request["word"]
            )
            backoff_sum = sum(
                weight[context_idx] * prob[word_idx]
                for weight, prob in zip(backoff_weights, parent_probs)
            )
            discounted = discounted_probs[
                bigram_index.get_indexer(_hash_pair(context_idx, word_idx))
            ]
            doc_offsets = np.cumsum(request["tokens"]) - request["tokens"]
            sums = {
                "doc_id": request["doc_ids"],
                "n_tokens": request["tokens"],
                "n_known": np.add.reduceat(word_idx >= 0, doc_offsets, dtype=np.int64),
                "base_score": np.add.reduceat(base_scores[word_idx], doc_offsets),
                "score": np.add.reduceat(
                    np.log10(discounted + backoff_sum / len(backoff_weights)),
                    doc_offsets,
                ),
            }
            scores.append(pa.record_batch(sums))
        return pa.Table.from_batches(scores).combine_chunks()

    def _own_shares(
        self, layers: Sequence[Arrays], contexts: _MarginLookup, words: _MarginLookup
    ) -> tuple[pd.Index, np.ndarray]:
        """Return an index of bigrams that may be requested and their mean discounted probabilities.

        The probabilities end with a 0, which is used for bigrams missing from the index.
        """
        if not layers:
            return pd.Index(np.zeros(0, np.uint64)), np.zeros(1)
        cell, *samples = layers
        context_idx = np.repeat(contexts.find(cell["context"]), cell["dishes"])
        word_idx = words.find(cell["word"])[cell["word_of"]]
        tables = np.ones(len(word_idx))
        tables[cell["counts"] > 1] = sum(sample["tables"] for sample in samples) / len(
            samples
        )
        probs = self.prior.own_share(
            cell["counts"], tables, contexts.counts[context_idx]
        )
        is_requested = (context_idx >= 0) & (word_idx >= 0)
        return pd.Index(_hash_pair(context_idx, word_idx)[is_requested]), np.append(
            probs[is_requested], 0
        )


def _hash_pair(context_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
    """Hash each index pair to 64 bits. A pair containing -1 never collides with a valid pair."""
    return mix64((context_idx << 32 | word_idx).view(np.uint64))
