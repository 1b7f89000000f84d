"""A bidirectional LSTM that labels a page's blocks, based on Leonhardt, Anand and Khosla (2020).

Each block is represented by its tag-path vector and the mean of its hashed word embeddings. One
LSTM runs forward over the blocks and one backward, so every label can depend on the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm.html_blocks import VECTOR_SIZE, Block, vectorize_blocks
from starmart.llm.learning import Adam, minibatches, init_weights, sigmoid
from starmart.llm.words import Ragged, concat_ranges, split_on_punctuation

WORD_BUCKETS = 1 << 13
WORD_DIMENSIONS = 4


@dataclass(frozen=True)
class PageBatch:
    """Model input: each page's block vectors and each block's hashed words."""

    vectors: Ragged
    words: Ragged

    @staticmethod
    def of(pages: Sequence[Sequence[Block]]) -> PageBatch:
        """Build a batch from pages, each of which must have at least one block."""
        texts = pa.array([block.text for page in pages for block in page], pa.string())
        words = split_on_punctuation(texts).hashes()
        buckets = (words.values % np.uint64(WORD_BUCKETS)).astype(np.int64)
        vectors = np.concatenate([vectorize_blocks(page) for page in pages])
        lengths = np.array([len(page) for page in pages])
        return PageBatch(
            Ragged.of_sizes(vectors, lengths), Ragged(buckets, words.offsets)
        )

    def blocks_of(self, page_idx: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self.vectors.offsets[page_idx], self.vectors.sizes[page_idx]
        )

    def take(self, page_idx: np.ndarray) -> PageBatch:
        return PageBatch(
            self.vectors.take(page_idx), self.words.take(self.blocks_of(page_idx))
        )

    def reading_order(self) -> Iterator[np.ndarray]:
        """Yield each active page's forward (row 0) and backward (row 1) block index per time step.

        Pages are sorted by descending length, so active pages form a prefix and need no padding.
        """
        longest_first = np.argsort(-self.vectors.sizes)
        lengths = self.vectors.sizes[longest_first]
        starts = self.vectors.offsets[longest_first]
        endpoints = np.stack([starts, starts + lengths - 1])
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            yield endpoints[:, :num_active] + [[step], [-step]]


_DIRECTIONS = np.arange(2)[:, None]


class BlockLabeller:
    """BiLSTM block classifier. Both directions are stacked along axis 0 of the LSTM weights."""

    def __init__(self, inputs: int = 32, memory: int = 24, seed: int = 0):
        rng = self._rng = np.random.default_rng(seed)
        block_dim = VECTOR_SIZE + WORD_DIMENSIONS
        concat_dim = inputs + memory
        self._memory = memory
        self.weights = {
            "words": np.zeros((WORD_DIMENSIONS, WORD_BUCKETS), np.float32),
            "input": init_weights(rng, 16, block_dim, inputs),
            "input_bias": np.zeros(inputs, np.float32),
            # Gate order: input, forget, output, candidate. Forget bias starts at 1 to retain state.
            "gates": init_weights(rng, concat_dim, 2, concat_dim, 4 * memory),
            "gate_bias": np.tile(
                np.repeat(np.float32([0, 1, 0, 0]), memory), (2, 1, 1)
            ),
            "output": init_weights(rng, concat_dim + memory, concat_dim + memory),
            "output_bias": np.zeros(1, np.float32),
        }

    def probabilities(self, pages: PageBatch) -> np.ndarray:
        """Predict the probability that each block in the batch is main content."""
        return self._classify(self._read(pages, self._encode(pages)[1]))

    def fit(
        self, pages: PageBatch, is_main: np.ndarray, steps: int, batch_size: int = 24
    ) -> BlockLabeller:
        optimizer = Adam(self.weights, rate=0.02, steps=steps, decay=0.05)
        for batch in minibatches(self._rng, len(pages.vectors), batch_size, steps):
            optimizer.step(
                self.gradients(pages.take(batch), is_main[pages.blocks_of(batch)])
            )
        return self

    def gradients(self, pages: PageBatch, is_main: np.ndarray) -> dict[str, np.ndarray]:
        """Compute gradients of the mean per-block cross-entropy by backpropagation through time."""
        weights, tape = self.weights, []
        blocks, inputs = self._encode(pages)
        features = self._read(pages, inputs, tape)
        d_logits = (self._classify(features) - is_main) / len(is_main)
        d_features = d_logits[:, None] * weights["output"]
        d_inputs, *d_outputs = np.split(
            d_features, [-2 * self._memory, -self._memory], axis=1
        )
        d_lstm_inputs, gradients = self._unroll(tape, np.stack(d_outputs))
        d_inputs = (d_inputs + d_lstm_inputs) * (inputs > 0)

        d_means = (
            weights["input"][VECTOR_SIZE:]
            @ d_inputs.T
            / np.maximum(pages.words.sizes, 1)
        )
        d_words = np.repeat(d_means, pages.words.sizes, axis=1)
        d_embeddings = [
            np.bincount(pages.words.values, grad, WORD_BUCKETS) for grad in d_words
        ]
        return gradients | {
            "words": np.stack(d_embeddings),
            "input": blocks.T @ d_inputs,
            "input_bias": d_inputs.sum(axis=0),
            "output": d_logits @ features,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _encode(self, pages: PageBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's feature vector and its ReLU projection, which is the LSTM input."""
        words, block_idx = pages.words, pages.words.owners
        sums = [
            np.bincount(block_idx, row[words.values], len(words))
            for row in self.weights["words"]
        ]
        means = (np.stack(sums) / np.maximum(words.sizes, 1)).T
        blocks = np.hstack(
            [pages.vectors.values, means], dtype=self.weights["input"].dtype
        )
        return blocks, np.maximum(
            blocks @ self.weights["input"] + self.weights["input_bias"], 0
        )

    def _read(
        self, pages: PageBatch, inputs: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run both LSTMs and concatenate inputs and outputs. Record steps on ``tape`` if given."""
        outputs = np.empty((2, len(inputs), self._memory), inputs.dtype)
        hidden = cell = np.zeros((2, len(pages.vectors), self._memory), inputs.dtype)
        for block_idx in pages.reading_order():
            num_active = block_idx.shape[1]
            gate_inputs = np.concatenate(
                [inputs[block_idx], hidden[:, :num_active]], axis=2
            )
            gates = sigmoid(
                gate_inputs @ self.weights["gates"] + self.weights["gate_bias"]
            )
            in_gate, forget_gate, out_gate, candidate = self._apart(gates)
            prev_cell = cell[:, :num_active]
            cell = forget_gate * prev_cell + in_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            hidden = outputs[_DIRECTIONS, block_idx] = out_gate * tanh_cell
            if tape is not None:
                tape.append((block_idx, gate_inputs, gates, prev_cell, tanh_cell))
        return np.hstack([inputs, *outputs])

    def _unroll(self, tape: list, d_outputs: np.ndarray) -> tuple[np.ndarray, dict]:
        """Backpropagate output gradients through both LSTMs to their inputs and weights."""
        weights_t = self.weights["gates"].transpose(0, 2, 1).copy()
        shape = (*d_outputs.shape[:2], weights_t.shape[2] - self._memory)
        d_inputs = np.empty(shape, d_outputs.dtype)
        d_gates_by_step = []
        d_hidden_next = np.zeros_like(tape[0][3])
        d_cell_next = np.zeros_like(tape[0][3])
        for block_idx, _, gates, prev_cell, tanh_cell in reversed(tape):
            active = np.s_[:, : block_idx.shape[1]]
            in_gate, forget_gate, out_gate, candidate = self._apart(gates)
            d_hidden = d_outputs[_DIRECTIONS, block_idx] + d_hidden_next[active]
            d_cell = d_hidden * out_gate * (1 - tanh_cell**2) + d_cell_next[active]
            d_gate_parts = [
                d_cell * (2 * candidate - 1),
                d_cell * prev_cell,
                d_hidden * tanh_cell,
            ]
            d_gates = (
                np.concatenate([*d_gate_parts, 2 * d_cell * in_gate], axis=2)
                * gates
                * (1 - gates)
            )
            d_gate_inputs = d_gates @ weights_t
            d_inputs[_DIRECTIONS, block_idx] = d_gate_inputs[:, :, : -self._memory]
            d_hidden_next[active] = d_gate_inputs[:, :, -self._memory :]
            d_cell_next[active] = d_cell * forget_gate
            d_gates_by_step.append(d_gates)
        d_gates = np.concatenate(d_gates_by_step[::-1], axis=1)
        gate_inputs = np.concatenate([step[1] for step in tape], axis=1).transpose(
            0, 2, 1
        )
        gradients = {
            "gates": gate_inputs @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
        }
        return d_inputs.sum(axis=0), gradients

    def _apart(self, gates: np.ndarray) -> np.ndarray:
        return gates.reshape(2, -1, 4, self._memory).transpose(2, 0, 1, 3)

    def _classify(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.weights["output"] + self.weights["output_bias"])
