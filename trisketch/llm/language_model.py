"""Score documents with a hierarchical Pitman-Yor language model trained on the same corpus.

Customer and table counts refer to the Chinese restaurant process, in which each context is a
restaurant and each n-gram is a dish.

The model is never collected on one node. Each block of documents stores the state of its own
n-grams, and a Gibbs pass has two stages: the blocks resample their table counts, and then the
updates to shared contexts and parent n-grams are summed by key. Within a pass, parent probabilities
are fixed at the previous pass's values, as in the distributed sampler of Newman et al. (2009).

A random draw depends only on the seed, the sweep and the n-gram's hash. Blocks that share an n-gram
therefore sample it identically without communicating, and scores are independent of partitioning.

A parent's customer count is the sum of its children's table counts, so a sweep reaches each shorter
context one pass later. Sweeps are pipelined so that a pass processes all context lengths at once.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.errors import require_positive
from trisketch.llm.blocks import Arrays, block_row, block_schema, map_blocks, sum_by_key
from trisketch.llm.frames import checkpoint
from trisketch.llm.ngrams import (
    POSTINGS,
    Level,
    split_by_level,
    count_ngrams,
    merge_levels_by_key,
    index_ngrams,
    level_array_names,
    build_levels,
)
from trisketch.llm.seating import (
    PitmanYor,
    Seating,
    sample_new_table_rates,
    sample_tables,
)
from trisketch.llm.words import mix64

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)
# Column indices of the counts summed across blocks for a shared n-gram: the customers it receives
# from its children, and its customer and table totals as a context.
_SENT, _CUSTOMERS, _TABLES = range(3)
# Scoring brings together all stored state for each block. Blocks are scored in this many batches,
# so that only part of the model is duplicated on disk at any time.
_WAVES = 2


def score_documents(
    docs_df: DataFrame,
    is_training: Column,
    model: PitmanYor = PitmanYor(),
    block_bytes: int = 12 << 20,
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, and score every document.

    Tokens are the lowercased words plus an end-of-document token. Returns one row per input row:

    - ``doc_id``, and ``held_out``, which is true if the document was excluded from training;
    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` training tokens;
    - ``score``, the log10 probability of the text, and its per-token ``perplexity``;
    - ``base_score``, the log10 probability under a unigram baseline with add-one smoothing.

    All out-of-vocabulary words share one extra vocabulary entry. Null or empty text yields only the
    end token, a null ``is_training`` is treated as false, and duplicate rows each count toward
    training. Null ids are preserved. With no training data, every score is zero. Words and n-grams
    are identified by 64-bit hashes. ``block_bytes`` controls task memory without affecting results.
    """
    require_positive(block_bytes=block_bytes)
    index = index_ngrams(docs_df, is_training, model.order, block_bytes)
    counts = count_ngrams(index, model.order)
    sampler = _Sampler(model, **counts.metrics)
    shared_df = index.rows.select("block", *level_array_names(model.order - 1))
    corpus_dfs = [
        index.rows.select("block", *level_array_names(model.order)),
        counts.rows.drop(*counts.metrics),
    ]

    state_dfs = []
    sample_dfs = []
    to_release = []
    retained = [index, counts]
    for step in range(model.kept_sweeps.stop + model.order - 1):
        schema = block_schema([*sampler.saved_names(step), "changes"])
        resampled = checkpoint(
            map_blocks(partial(sampler.reseat, step), schema, *corpus_dfs, *state_dfs)
        )
        for table in to_release:
            table.release()
        updates_df = resampled.rows.select("block", "changes")
        totals = checkpoint(
            sum_by_key(sampler.offer, index.metrics["shorter"], shared_df, updates_df)
        )
        state_dfs = [
            resampled.rows.drop("changes"),
            totals.rows.select("block", F.col("totals").alias(f"totals_{step}")),
        ]
        if step in model.kept_sweeps or sample_dfs:
            sample_dfs = [*sample_dfs, *state_dfs]
            retained = [*retained, resampled, totals]
            to_release = []
        else:
            to_release = [resampled, totals]

    input_dfs = [*corpus_dfs, index.rows.select("block", *POSTINGS), *sample_dfs]
    scored_batches = [
        checkpoint(
            map_blocks(
                sampler.score,
                _SCORES_SCHEMA,
                *(df.filter(batch_filter) for df in input_dfs),
            )
        )
        for batch_filter in (
            f"pmod(xxhash64(block), {_WAVES}) = {batch}" for batch in range(_WAVES)
        )
    ]
    for table in retained:
        table.release()
    scores_df = reduce(DataFrame.union, [batch.rows for batch in scored_batches])
    return scores_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


@dataclass(frozen=True)
class _Sampler:
    """Per-block Gibbs sampling and scoring. ``n`` is an n-gram order and ``step`` a pass index."""

    model: PitmanYor
    tokens: int
    types: int

    def sweeps(self, step: int) -> dict[int, int]:
        """Map each n-gram order resampled in this pass to its sweep index."""
        sweeps = {
            n: step - self.model.order + n for n in range(1, self.model.order + 1)
        }
        return {
            n: sweep
            for n, sweep in sweeps.items()
            if 0 <= sweep < self.model.kept_sweeps.stop
        }

    def saved_names(self, step: int) -> list[str]:
        """Return the names of the arrays that a pass saves. Highest-order customer counts are
        omitted because they equal the fixed n-gram counts."""
        names = [
            f"{kind}{n}_{step}"
            for n in self.sweeps(step)
            for kind in ("customers", "tables")
        ]
        return [name for name in names if name != f"customers{self.model.order}_{step}"]

    def reseat(self, step: int, block_id: int, arrays: Arrays) -> pa.RecordBatch:
        """Run one Gibbs pass, returning the block's new state and shared n-gram partial sums."""
        order = self.model.order
        levels = build_levels(arrays, order)
        totals = self._totals(arrays, levels, step - 1) if step else None
        updates = [np.zeros((len(level), 3), np.int64) for level in levels[:-1]]
        state, probs = {}, np.array([1 / (self.types + 1)])
        for n in range(1, max(self.sweeps(step)) + 1):
            level, is_owned = levels[n], arrays[f"owned{n}"]
            if n in self.sweeps(step):
                sweep = self.sweeps(step)[n]
                customers = arrays[f"count{n}"] if n == order else totals[n][:, _SENT]
                if n == order and sweep not in self.model.kept_sweeps:
                    customers = (
                        customers * is_owned
                    )  # Only the owning block's copy is read.
                tables = np.minimum(customers, 1)
                if sweep:
                    self._draw(tables, customers, n, sweep, levels, totals, probs)
                state |= {
                    f"customers{n}_{step}": customers,
                    f"tables{n}_{step}": tables,
                }
                owned_idx = np.flatnonzero(is_owned)
                contexts = level.context[owned_idx]
                owned_tables = tables[owned_idx]
                sums = updates[n - 1]
                sums[:, _SENT] = np.bincount(
                    level.parent[owned_idx], owned_tables, len(sums)
                )
                sums[:, _CUSTOMERS] = np.bincount(
                    contexts, customers[owned_idx], len(sums)
                )
                sums[:, _TABLES] = np.bincount(contexts, owned_tables, len(sums))
            if n < order:
                probs = self._chances(arrays, levels, n, step - 1, probs)
        state = {name: state[name] for name in self.saved_names(step)}
        return block_row(block_id, state | {"changes": np.concatenate(updates)})

    def offer(self, arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
        """Return the shared n-gram keys and this block's updates to them from one pass."""
        shared_levels = build_levels(arrays, self.model.order - 1)[: self.model.order]
        return merge_levels_by_key(shared_levels, [arrays["changes"]])

    def score(self, _: int, arrays: Arrays) -> pa.RecordBatch:
        """Average n-gram probabilities over retained samples and sum their logs per document."""
        order = self.model.order
        levels = build_levels(arrays, order)
        mean_probs = np.zeros(len(levels[-1]))
        for sweep in self.model.kept_sweeps:
            probs = np.array([1 / (self.types + 1)])
            for n in range(1, order + 1):
                probs = self._chances(arrays, levels, n, sweep + order - n, probs)
            mean_probs += probs / self.model.samples
        counts = arrays["count1"]
        for level in levels[2:]:
            counts = counts[level.parent]

        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                arrays["readers"], np.repeat(values, arrays["occurrences"])
            )

        return pa.record_batch(
            {
                "doc_id": pa.array(arrays["doc_id"], mask=~arrays["has_id"]),
                "held_out": ~arrays["trained"],
                "n_tokens": np.bincount(arrays["readers"]),
                "n_known": sum_by_document(counts > 0).astype(np.int64),
                "train_tokens": np.full(len(arrays["doc_id"]), self.tokens),
                "base_score": sum_by_document(np.log10(self._add_one(counts))),
                "score": sum_by_document(np.log10(mean_probs)),
            }
        )

    def _draw(
        self,
        tables,
        customers,
        n: int,
        sweep: int,
        levels: list[Level],
        totals,
        parent_probs,
    ):
        """Resample ``tables`` in place for n-grams with more than one customer."""
        discount = self.model.discounts[n - 1]
        strength = self.model.strengths[n - 1]
        seed = (self.model.seed << 32) + 2 * sweep
        new_table_rates = sample_new_table_rates(
            totals[n - 1][:, _TABLES],
            discount,
            strength,
            mix64(levels[n - 1].keys, seed),
        )
        level = levels[n]
        resample_idx = np.flatnonzero(customers > 1)
        rates = (
            new_table_rates[level.context[resample_idx]]
            * parent_probs[level.parent[resample_idx]]
        )
        noise = mix64(level.keys[resample_idx], seed + 1)
        tables[resample_idx] = sample_tables(
            customers[resample_idx], rates, discount, noise
        )

    def _chances(
        self,
        arrays: Arrays,
        levels: list[Level],
        n: int,
        step: int,
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute each n-gram's predictive probability after pass ``step``. Orders that have not
        been sampled yet back off to ``parent_probs``, or to add-one smoothing for unigrams.
        """
        level = levels[n]
        if n not in self.sweeps(step):
            return (
                self._add_one(arrays["count1"])
                if n == 1
                else parent_probs[level.parent]
            )
        context_totals = self._totals(arrays, levels, step)[n - 1]
        seating = Seating(
            arrays.get(f"customers{n}_{step}", arrays[f"count{n}"]),
            arrays[f"tables{n}_{step}"],
            level.context,
            context_totals[:, _CUSTOMERS],
            context_totals[:, _TABLES],
        )
        discount = self.model.discounts[n - 1]
        strength = self.model.strengths[n - 1]
        return seating.predictive(parent_probs[level.parent], discount, strength)

    def _add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.types + 1)

    @staticmethod
    def _totals(arrays: Arrays, levels: list[Level], step: int) -> list[np.ndarray]:
        return split_by_level(levels[:-1], arrays[f"totals_{step}"])
