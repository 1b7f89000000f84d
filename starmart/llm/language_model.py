"""Language-model scoring with a hierarchical Pitman-Yor bigram model.

Each context word has its own Chinese restaurant process (CRP). They share one parent CRP, whose base
distribution is uniform over the vocabulary plus one unknown word. Every training bigram is counted
and assigned to a table; nothing is pruned, and the vocabulary and model stay on the executors.

A Gibbs sweep takes two shuffles over the `Grid`. The margins aggregate table counts, resample the
parent's seating, and sample a table weight per restaurant and the parent's word distribution.
Conditioned on those, each cell resamples its bigrams' seating independently. A token's probability
is its predictive probability averaged over the last few samples.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    inline,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from starmart.llm import restaurants
from starmart.llm.bigram_grid import NULL_DOC_ID, Grid
from starmart.llm.parcels import unpack
from starmart.llm.restaurants import (
    PRIOR_CANDIDATES,
    ParentRestaurant,
    Scorer,
    GibbsSweep,
)
from starmart.llm.seating import Prior
from starmart.llm.tables import small_arrow_batches
from starmart.operators.columns import add_label_columns, union_shards
from starmart.session import get_shuffle_partitions, using_settings
from starmart.storage import ScratchDir, materialize

TEXT_BYTES_PER_CELL = 14 << 20
MIN_GRID_SIDE = 8
MAX_PASSES = 4
MIN_TEXT_BYTES_PER_PASS = 128 << 20
# Number of cells whose lookups against one margin are served by a single task.
CELLS_PER_LOOKUP_GROUP = 32

INITIAL_PRIOR = Prior(discount=0.8, strength=10.0)

# Each step is materialized before the next begins, so its shuffle files can be deleted immediately.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MARGIN_PAYLOADS_TYPE = "array<struct<margin long, parcel binary>>"
_SEATING_SCHEMA = "tables long, parcel binary"
_COUNTS_SCHEMA = f"tokens long, singles long, {_SEATING_SCHEMA}, repeats binary"
_COUNTS_SCHEMA += f", totals {_MARGIN_PAYLOADS_TYPE}, sums {_MARGIN_PAYLOADS_TYPE}"
_CELL_SEATING_SCHEMA = (
    f"cell long, {_SEATING_SCHEMA}, fit array<double>, sums {_MARGIN_PAYLOADS_TYPE}"
)
_MARGIN_SEATING_SCHEMA = f"margin long, {_SEATING_SCHEMA}, fit array<double>"
_MARGIN_SEATING_SCHEMA += ", replies array<struct<cell long, parcel binary>>"
_LOG_LIKELIHOOD_EXPRS = [f"get(fit, {index})" for index in range(len(PRIOR_CANDIDATES))]
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a few scalar parameters plus DataFrames on shared storage.

    For each cell and margin, ``layer`` 0 holds the counts and each later layer one Gibbs sample.
    """

    scorer: Scorer
    cells: DataFrame
    margins: DataFrame

    @property
    def train_tokens(self) -> int:
        return self.scorer.train_tokens


def fit_language_model(
    docs: DataFrame,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    grid: Grid | None = None,
) -> LanguageModel:
    """Fit the model on ``text``, retaining ``samples`` Gibbs samples after ``burn_in`` sweeps.

    Each text is split on ASCII whitespace, has A to Z lowercased, and gets one end token. Null text
    is treated as empty, duplicate rows are counted again, and other columns are ignored. If the
    input is empty, the vocabulary contains only the unknown word, with probability 1.
    """
    if grid is None:
        target_cell_count = _total_text_bytes(docs) / TEXT_BYTES_PER_CELL
        grid = Grid(max(MIN_GRID_SIDE, math.ceil(math.sqrt(target_cell_count))))
    spark = docs.sparkSession
    with ScratchDir(spark) as scratch, _low_resource_settings(spark):
        count_cell = partial(restaurants.count_cell, grid)
        cell_counts = _reduce_groups(
            grid.counted_pairs(docs), ["cell"], count_cell, _COUNTS_SCHEMA
        )
        cell_counts, (num_tokens, num_singletons, num_tables) = _store_and_sum(
            scratch, cell_counts, "tokens", "singles", "tables"
        )
        totals = cell_counts.select(inline("totals"))
        margins = _reduce_groups(
            totals, ["margin"], restaurants.count_margin, "keys long, parcel binary"
        )
        margins, [vocab_size] = _store_and_sum(
            ScratchDir(spark), margins, f"if(margin < {grid.side}, 0, keys)"
        )
        cell_layers = [materialize(cell_counts.select("cell", "tokens", "parcel"))]
        margin_layers = [margins.drop("keys")]
        parent_samples = []

        chain = _GibbsChain(
            cell_counts,
            margins,
            num_singletons,
            ParentRestaurant(vocab_size, num_singletons + num_tables, vocab_size),
        )
        chain.reseat_margins(GibbsSweep(grid, chain.prior, (seed, 0)))
        for iteration in range(1, burn_in + samples + 1):
            chain.reseat_cells(
                GibbsSweep(grid, chain.prior, (seed, iteration)),
                tunes=iteration < burn_in,
            )
            chain.reseat_margins(GibbsSweep(grid, chain.prior, (seed, iteration)))
            if iteration > burn_in:
                parent_samples.append(chain.parent)
                cell_layers.append(materialize(chain.cells.select("cell", "parcel")))
                margin_layers.append(
                    materialize(chain.margins.select("margin", "parcel"))
                )
        chain.scratch.close()
    scorer = Scorer(grid, chain.prior, parent_samples, num_tokens)
    return LanguageModel(
        scorer, _union_layers(cell_layers), _union_layers(margin_layers)
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, waves: int | None = None
) -> DataFrame:
    """Score every token of each document, reading only the ``doc_id`` and ``text`` columns.

    Args:
        waves: Number of passes to split the cells across. Each pass rereads the texts but needs
            only its share of the scratch space. Does not affect the scores. By default it scales
            with the total text size, up to `MAX_PASSES`.

    Returns:
        Per ``doc_id``: ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
        probability under add-one smoothed unigrams), ``score`` (log10 probability under the model)
        and its ``perplexity``. Null or empty text is scored as a single end token. Rows that share
        an id, including a null id, are summed as parts of one document.
    """
    waves = waves or min(
        MAX_PASSES, 1 + _total_text_bytes(docs) // MIN_TEXT_BYTES_PER_PASS
    )
    skewed_cells = materialize(_find_skewed_cells(model))
    with _low_resource_settings(docs.sparkSession):
        partial_scores = [
            _score_pass(docs, model, skewed_cells, pass_index, waves)
            for pass_index in range(waves)
        ]
    perplexity = F.expr("pow(10, -score / n_tokens)")
    return _sum_by_document(union_shards(partial_scores)).withColumns(
        {"doc_id": nullif("doc_id", lit(NULL_DOC_ID)), "perplexity": perplexity}
    )


class _GibbsChain:
    """The state of the Gibbs sampler. Only the latest sweep's DataFrames are kept in storage."""

    def __init__(
        self,
        cell_counts: DataFrame,
        margins: DataFrame,
        singles: int,
        parent: ParentRestaurant,
    ):
        self._repeats = cell_counts.select("cell", "repeats")
        self._counted_margins = margins
        self._singles = singles
        self.cells, self.margins = cell_counts, margins
        self.prior, self.parent = INITIAL_PRIOR, parent
        self._fits_of_singles: Sequence[float] = ()
        self.scratch = ScratchDir(cell_counts.sparkSession)

    def reseat_cells(self, sweep: GibbsSweep, tunes: bool) -> None:
        margin_updates = self.margins.select("margin", inline("replies"))
        resample = partial(sweep.reseat_cell, tunes)
        with self.scratch:
            self.scratch = ScratchDir(margin_updates.sparkSession)
            resampled = _apply_cogrouped(
                self._repeats, margin_updates, ["cell"], resample, _CELL_SEATING_SCHEMA
            )
            self.cells, (num_tables, *log_likelihoods) = _store_and_sum(
                self.scratch, resampled, "tables", *_LOG_LIKELIHOOD_EXPRS
            )
        self.parent = replace(self.parent, guests=self._singles + num_tables)
        if tunes and num_tables:
            self.prior = PRIOR_CANDIDATES[
                np.add(log_likelihoods, self._fits_of_singles).round(3).argmax()
            ]

    def reseat_margins(self, sweep: GibbsSweep) -> None:
        cell_sums = self.cells.select("cell", inline("sums"))
        resample = partial(sweep.reseat_margin, self.parent)
        resampled = _apply_cogrouped(
            self._counted_margins,
            cell_sums,
            ["margin"],
            resample,
            _MARGIN_SEATING_SCHEMA,
        )
        self.margins, (num_tables, *log_likelihoods) = _store_and_sum(
            self.scratch, resampled, "tables", *_LOG_LIKELIHOOD_EXPRS
        )
        self.parent, self._fits_of_singles = (
            replace(self.parent, tables=num_tables),
            log_likelihoods,
        )


@contextmanager
def _low_resource_settings(spark: SparkSession) -> Iterator[None]:
    with using_settings(spark, SHUFFLE_CLEANUP_CONF), small_arrow_batches(spark):
        yield


def _score_pass(
    docs: DataFrame,
    model: LanguageModel,
    skewed_cells: DataFrame,
    pass_index: int,
    waves: int,
) -> DataFrame:
    grid = model.scorer.grid
    cell_keys = ["cell", "lane"]
    with ScratchDir(docs.sparkSession) as scratch:
        occurrences = _with_salt_counts(
            grid.occurrences(docs, pass_index, waves), skewed_cells
        )
        occurrences = scratch.store(
            occurrences.withColumn("lane", pmod(xxhash64("parcel"), "lanes"))
        )
        build_lookups = partial(restaurants.ask_margins, grid)
        cell_lookups = _reduce_groups(
            occurrences, cell_keys, build_lookups, f"questions {_MARGIN_PAYLOADS_TYPE}"
        )

        num_lookup_groups = -(-grid.side // CELLS_PER_LOOKUP_GROUP)
        lookup_group = pmod(F.hash(*cell_keys), num_lookup_groups).alias("answerer")
        lookup_requests = cell_lookups.select(
            *cell_keys, lookup_group, inline("questions")
        )
        margins = model.margins.withColumn(
            "answerer", explode(lit(list(range(num_lookup_groups))))
        )
        schema = "cell long, lane long, margin long, parcel binary"
        lookup_keys = ["margin", "answerer"]
        lookup_results = _apply_cogrouped(
            lookup_requests, margins, lookup_keys, restaurants.answer_cells, schema
        )

        layers = _with_salt_counts(
            model.cells.filter(col("cell") % waves == pass_index), skewed_cells
        )
        layers = layers.withColumn("lane", F.expr("explode(sequence(0L, lanes - 1))"))
        model_data = union_shards([layers, scratch.store(lookup_results)])
        partial_scores = _apply_cogrouped(
            occurrences, model_data, cell_keys, model.scorer.score_cell, _SCORES_SCHEMA
        )
        return materialize(_sum_by_document(partial_scores))


def _reduce_groups(
    df: DataFrame, keys: Sequence[str], reducer: Callable[..., dict], schema: str
) -> DataFrame:
    """Reduce each group to one row by passing its keys and deserialized payloads to ``reducer``."""

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        key_values = {name: value.as_py() for name, value in zip(keys, key)}
        payloads = (unpack(payload) for batch in batches for payload in batch["parcel"])
        yield pa.RecordBatch.from_pylist(
            [key_values | reducer(*key_values.values(), payloads)]
        )

    return df.groupBy(*keys).applyInArrow(reduce_group, " long, ".join([*keys, schema]))


def _apply_cogrouped(
    left: DataFrame, right: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Cogroup on ``keys`` and apply ``func``, skipping groups with no rows on the left."""
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_rows, right_rows: (
            func(left_rows, right_rows) if len(left_rows) else pa.table({})
        ),
        schema,
    )


def _store_and_sum(
    scratch: ScratchDir, df: DataFrame, *exprs: str
) -> tuple[DataFrame, list]:
    """Write ``df`` to scratch storage and return it with the sum of each SQL expression."""
    stored = scratch.store(df)
    return stored, list(
        stored.selectExpr(*(f"zeroifnull(sum({expr}))" for expr in exprs)).first()
    )


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.selectExpr("coalesce(sum(octet_length(string(text))), 0)").first()[0]


def _union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    return union_shards(
        add_label_columns(df, layer=layer) for layer, df in enumerate(layers)
    )


def _sum_by_document(scores: DataFrame) -> DataFrame:
    return scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in scores.columns[1:])
    )


def _find_skewed_cells(model: LanguageModel) -> DataFrame:
    """Return the cells skewed by frequent bigrams, with their salt bucket count as ``lanes``.

    Each holds over half a shuffle partition's share of the tokens, which bounds the result size.
    """
    max_share = max(
        0.5 / get_shuffle_partitions(model.cells.sparkSession),
        2 / model.scorer.grid.side**2,
    )
    salt_count = ceil(col("tokens") / max(1.0, max_share * model.train_tokens)).alias(
        "lanes"
    )
    return model.cells.select("cell", salt_count).filter("lanes > 1")


def _with_salt_counts(df: DataFrame, skewed_cells: DataFrame) -> DataFrame:
    return df.join(broadcast(skewed_cells), "cell", "left").fillna({"lanes": 1})
