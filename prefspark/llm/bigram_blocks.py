"""Task-level Arrow kernels for the bigram language model. Each row is a block ID with packed arrays.

A word is a non-negative hash, and its bitwise complement represents it as the context of the next word.
Words and contexts are both *keys*. Bigrams are partitioned into the *cells* of a square grid (rows by
context, columns by word), which spreads a hot key over a whole row or column. Each key also has one
*home* block that aggregates its per-cell counts. A key's index is ``slot`` within a cell and ``place``
within its home block. Cells and home blocks exchange messages carrying both indices on every sweep.

"Restaurant", "customer" and "table" are the standard Chinese restaurant process terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from prefspark.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_chunk_slices,
    matrix_to_list_array,
    offsets_of,
    offsets_to_parent_indices,
    concat_ranges,
    to_byte_buffer,
    release_unused_memory,
    run_offsets,
)
from prefspark.llm.seating import PitmanYor
from prefspark.llm.words import WordSpans

ArrowData = pa.Table | pa.RecordBatch

# End-of-text token. It also serves as the context for the first word of the next text.
END = 0

# Per-task memory limits: bytes of text counted at once, counts buffered before a merge, and the
# number of slices used to score a cell.
CHUNK_BYTES = 8 << 20
MERGE_EVERY = 1_500_000
SCORING_STEPS = 16

# Limits a row to 2**16 distinct keys, so each key index fits in two bytes.
TOKENS_PER_ROW = 1 << 15

# Element dtype of each packed column. Spark transfers a binary value much faster than an array.
_PACKED = {
    **dict.fromkeys(
        [
            "key",
            "context_key",
            "word_key",
            "customers",
            "count",
            "fixed_tables",
            "tables",
        ],
        np.int64,
    ),
    **dict.fromkeys(
        ["slot", "place", "user", "context", "word", "single_context", "single_word"],
        np.int32,
    ),
    **dict.fromkeys(["occurrences", "text_hash", "n_tokens"], np.int32),
    **dict.fromkeys(["rate", "mass", "factors"], np.float32),
    "tokens": np.uint16,
}


@dataclass(frozen=True)
class RootTotals:
    """Root restaurant totals. The base distribution is uniform over ``n_types`` words plus one unknown word."""

    n_types: int
    customers: int
    tables: int

    def smoothing(self, level: PitmanYor) -> float:
        """Return the mass that each word, known or unknown, receives from the uniform base distribution."""
        return level.parent_mass(self.tables) / (self.n_types + 1)

    def probability(
        self, own_mass: np.ndarray | float, level: PitmanYor
    ) -> np.ndarray | float:
        """Return the predictive probability of words, given the mass at their own tables."""
        return (own_mass + self.smoothing(level)) / (level.strength + self.customers)


@dataclass(frozen=True)
class BlockGrid:
    """A two-level Pitman-Yor model partitioned into ``side`` x ``side`` cells and as many home blocks."""

    side: int
    contexts: PitmanYor
    root: PitmanYor
    seed: int

    def count_bigrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial bigram counts for each chunk of texts, grouped by cell."""
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES)
        ):
            word, keys, _ = _tokens(texts)
            bigrams, counts = np.unique(
                np.roll(word, 1) << 32 | word, return_counts=True
            )
            context = ~keys[bigrams >> 32]
            word = keys[bigrams & 0xFFFFFFFF]
            cell_ids = _part(context, self.side) * self.side + _part(word, self.side)
            yield _blocks(
                cell_ids, context_key=context, word_key=word, occurrences=counts
            )
        release_unused_memory()

    def merge_cell(self, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Merge a cell's counts incrementally, initialize its table counts, and send per-key totals to home blocks.

        A singleton bigram always has exactly one table, so singletons are stored separately and sweeps skip them.
        """
        partial_counts = []
        for batch in batches:
            if sum(len(partial[0]) for partial in partial_counts[1:]) > MERGE_EVERY:
                keys, context, word, customers = _merge_bigram_counts(partial_counts)
                partial_counts = [[keys[context], keys[word], customers]]
                del context, word, customers
            partial_counts.append(
                [
                    _read(batch, name).copy()
                    for name in ("context_key", "word_key", "occurrences")
                ]
            )
        keys, context, word, customers = _merge_bigram_counts(partial_counts)
        is_singleton = customers == 1
        initial_tables = np.round(customers**self.contexts.discount)
        counts = {
            "count": customers,
            "fixed_tables": is_singleton,
            "tables": ~is_singleton * initial_tables,
        }
        counts = {
            name: _sum_by_slot(context, word, values) for name, values in counts.items()
        }
        messages = _blocks(
            _part(keys, self.side**2), key=keys, slot=np.arange(len(keys)), **counts
        )
        return _build_block_row(
            batch,
            messages,
            single_context=context[is_singleton],
            single_word=word[is_singleton],
            context=context[~is_singleton],
            word=word[~is_singleton],
            customers=customers[~is_singleton],
        )

    def reseat_cell(
        self, cell: pa.Table, rate_messages: pa.Table, sweep: int
    ) -> pa.Table:
        """Resample table counts for a cell's repeated bigrams and send per-key totals to the home blocks."""
        context, word, customers = (
            _read(cell, name) for name in ("context", "word", "customers")
        )
        slots = _read(rate_messages, "slot")
        rates = np.zeros(word.max(initial=0) + 1)
        rates[slots] = np.maximum(
            _read(rate_messages, "rate"), np.finfo(np.float32).tiny
        )
        tables = self.contexts.draw_tables(
            customers, rates[context] * rates[word], self._random(cell, sweep, 1)
        )
        messages = _build_replies(
            rate_messages, tables=_sum_by_slot(context, word, tables)[slots]
        )
        return pa.table(
            _build_block_row(
                cell,
                messages,
                n_tables=tables.sum(),
                mass=self.contexts.own_mass(customers, tables),
            )
        )

    def reseat_home(
        self, home: pa.Table, count_messages: pa.Table, root: RootTotals, sweep: int
    ) -> pa.Table:
        """Resample root table counts for a home block's words and send updated rates to the cells.

        Each of a word's context-level tables is one customer in the root. ``mass`` is the back-off
        mass for a context, or a word's own mass in the root.
        """
        fixed_tables = _read(home, "fixed_tables")
        rng = self._random(home, sweep, 2)
        tables = fixed_tables + np.bincount(
            _read(count_messages, "place"),
            _read(count_messages, "tables"),
            len(fixed_tables),
        )
        context_tables, root_customers = np.split(
            tables, [len(tables) - home["n_types"][0].as_py()]
        )

        # The root is shared, so every home block must sample the same rate for it.
        root_rate = self.root.draw_rates(
            root.tables, np.random.default_rng([self.seed, sweep])
        ) / (root.n_types + 1)
        root_tables = self.root.draw_tables(
            root_customers, np.full(len(root_customers), root_rate), rng
        )
        word_mass = self.root.own_mass(root_customers, root_tables)
        parent_probs = rng.gamma(word_mass + root.smoothing(self.root)) / (
            self.root.strength + root.customers
        )
        rates = np.append(self.contexts.draw_rates(context_tables, rng), parent_probs)
        mass = np.append(self.contexts.parent_mass(context_tables), word_mass)
        messages = _build_replies(
            count_messages, rate=rates[_read(count_messages, "place")]
        )
        return pa.table(
            _build_block_row(home, messages, n_tables=root_tables.sum(), mass=mass)
        )

    def describe_keys(
        self, home: pa.Table, samples: pa.Table, roots: Sequence[RootTotals]
    ) -> pa.Table:
        """Return each key's ``count`` and per-sample ``factors``: a word's root probability or a context's back-off."""
        factors = matrix_to_list_array(self._factors(home, samples, roots))
        return pa.table(
            {
                "key": _read(home, "key"),
                "count": _read(home, "count"),
                "factors": factors,
            }
        )

    def copy_keys(
        self, home: pa.Table, samples: pa.Table, roots: Sequence[RootTotals]
    ) -> pa.Table:
        """Replicate each key's :meth:`describe_keys` statistics to the cells that contain it."""
        home_indices = _read(home, "place")
        factors = self._factors(home, samples, roots)
        replicated = {
            name: _read(home, name)[home_indices] for name in ("key", "count")
        }
        return pa.table(
            _blocks(_read(home, "user"), **replicated, factors=factors[home_indices])
        )

    def send_tokens(
        self, batches: Iterator[pa.RecordBatch], band: int, n_bands: int
    ) -> Iterator[pa.RecordBatch]:
        """Route tokens and their source document IDs to one band of cells.

        Rows are dictionary-encoded: ``key`` lists the distinct keys, and ``tokens`` holds two indices per token.
        """
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES)
        ):
            word, keys, text_offsets = _tokens(docs["text"])
            grid_columns = _part(keys, self.side)[word]
            cell_ids = np.roll(grid_columns, 1) * self.side + grid_columns
            token_indices = np.flatnonzero(cell_ids % n_bands == band)
            token_indices = token_indices[_argsort_by_address(cell_ids[token_indices])]
            rank_in_cell = concat_ranges(
                0, np.diff(run_offsets(cell_ids[token_indices]))
            )
            offsets = np.append(
                np.flatnonzero(rank_in_cell % TOKENS_PER_ROW == 0), len(token_indices)
            )
            row_indices = offsets_to_parent_indices(offsets)
            doc_indices = offsets_to_parent_indices(text_offsets)[token_indices]

            bigram_pairs = np.column_stack(
                [word[token_indices - 1] + len(keys), word[token_indices]]
            )
            key_codes, row_keys = pd.factorize(
                _encode_bigram(row_indices[:, None], bigram_pairs).ravel()
            )
            key_offsets = run_offsets(row_keys >> 32)
            doc_runs = run_offsets(_encode_bigram(row_indices, doc_indices))
            run_doc_indices = doc_indices[doc_runs[:-1]]
            doc_offsets = np.searchsorted(doc_runs, offsets)
            yield pa.record_batch(
                {
                    "block": cell_ids[token_indices[offsets[:-1]]],
                    **_packed(
                        doc_offsets,
                        text_hash=docs["text_hash"].to_numpy()[run_doc_indices],
                        n_tokens=np.diff(doc_runs),
                    ),
                    **_packed(
                        key_offsets, key=np.append(keys, ~keys)[row_keys & 0xFFFFFFFF]
                    ),
                    **_packed(
                        offsets,
                        tokens=key_codes.reshape(-1, 2)
                        - key_offsets[row_indices, None],
                    ),
                    "chunk": pa.repeat(docs["row_hash"][0], len(offsets) - 1),
                    "doc_id": to_list_array(
                        docs["doc_id"].take(run_doc_indices), doc_offsets
                    ),
                }
            )
        release_unused_memory()

    def score_cell(
        self, token_rows: pa.Table, model: pa.Table, n_samples: int
    ) -> pa.Table:
        """Score a cell's tokens with :meth:`_CellModel.score` and group the ``results`` by source ``chunk``."""
        cell_model = _CellModel(model, self.contexts, n_samples)
        slice_size = len(token_rows) // SCORING_STEPS + 1
        parts = (
            part
            for start in range(0, len(token_rows) + 1, slice_size)
            for part in cell_model.score(token_rows.slice(start, slice_size))
        )
        results = pa.concat_tables(parts, promote_options="default").sort_by("chunk")
        offsets = run_offsets(results["chunk"].to_numpy())
        fields = {
            name: results[name].combine_chunks() for name in results.column_names[1:]
        }
        packed = to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
        return pa.table(
            {"chunk": results["chunk"].take(offsets[:-1]), "results": packed}
        )

    def _factors(
        self, home: pa.Table, samples: pa.Table, roots: Sequence[RootTotals]
    ) -> np.ndarray:
        masses = (
            _read(samples.sort_by("sample"), "mass")
            .reshape(len(roots), -1)
            .astype(np.float64)
        )
        backoff_weights = masses / (self.contexts.strength + _read(home, "count"))
        root_probs = [
            root.probability(mass, self.root) for mass, root in zip(masses, roots)
        ]
        return np.where(_read(home, "key") < 0, backoff_weights, root_probs).T.astype(
            np.float32
        )

    def _random(self, group: pa.Table, sweep: int, step: int) -> np.random.Generator:
        """Return a block's RNG. The seed is independent of partitioning, so task retries are deterministic."""
        return np.random.default_rng(
            [self.seed, sweep, step, group["block"][0].as_py()]
        )


class _CellModel:
    """One cell's shard of the fitted model. Failed lookups return -1, which indexes a trailing sentinel entry."""

    def __init__(self, blocks: pa.Table, level: PitmanYor, n_samples: int):
        slot_order = np.argsort(_read(blocks, "key"))
        self.slots = pd.Index(_read(blocks, "key")[slot_order])
        counts = np.append(_read(blocks, "count")[slot_order], 0)
        self.log_count = np.log10(counts + 1)
        self.total_mass = level.strength + counts
        self.factors = np.vstack(
            [
                _read(blocks, "factors").reshape(-1, n_samples)[slot_order],
                np.ones(n_samples, "f4"),
            ]
        )

        singletons = _encode_bigram(
            _read(blocks, "single_context"), _read(blocks, "single_word")
        )
        self.bigrams = pd.Index(
            np.append(
                singletons,
                _encode_bigram(_read(blocks, "context"), _read(blocks, "word")),
            )
        )
        repeated_mass = (
            _read(blocks, "mass").reshape(n_samples, -1).mean(axis=0, dtype=np.float64)
        )
        self.own_mass = np.concatenate(
            [np.full(len(singletons), level.own_mass(1, 1)), repeated_mass, [0]]
        )

    def probability(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return P(word | context), the sum of the existing-table and new-table terms, averaged over samples."""
        existing_table_prob = (
            self.own_mass[self.bigrams.get_indexer(_encode_bigram(context, word))]
            / self.total_mass[context]
        )
        new_table_prob_sum = np.einsum(
            "ts,ts->t",
            self.factors.take(context, 0),
            self.factors.take(word, 0),
            dtype=np.float64,
        )
        return existing_table_prob + new_table_prob_sum / self.factors.shape[1]

    def score(self, rows: pa.Table) -> tuple[pa.Table, pa.Table]:
        """Return per-document partial sums and the unscored tokens whose context or word is not in this cell."""
        keys = _read(rows, "key")
        n_tokens = _read(rows, "n_tokens")
        key_offsets = np.repeat(
            offsets_of(_packed_lengths(rows, "key"))[:-1],
            _packed_lengths(rows, "tokens"),
        )
        key_indices = (key_offsets + _read(rows, "tokens")).reshape(-1, 2).T
        context, word = self.slots.get_indexer(keys)[key_indices]
        terms = {
            "n_known": 1.0,
            "log_counts": self.log_count[word],
            "score": np.log10(self.probability(context, word)),
        }

        doc_indices = np.repeat(np.arange(len(n_tokens)), n_tokens)
        is_local = (context >= 0) & (word >= 0)
        chunk_ids = np.repeat(
            rows["chunk"].to_numpy(), _packed_lengths(rows, "n_tokens")
        )
        doc_columns = {
            "chunk": chunk_ids,
            "doc_id": pc.list_flatten(rows["doc_id"]),
            "text_hash": _read(rows, "text_hash"),
        }
        sums = {
            name: np.bincount(doc_indices, term * is_local).astype(np.float64)
            for name, term in terms.items()
        }
        unscored = {
            name: values.take(doc_indices[~is_local])
            for name, values in doc_columns.items()
        }
        unscored["context"], unscored["word"] = keys[key_indices[:, ~is_local]]
        return pa.table({**doc_columns, "n_tokens": n_tokens, **sums}), pa.table(
            unscored
        )


def gather_home(introductions: pa.Table) -> pa.Table:
    """Build a home block's keys, totals and source cells, with the initial non-fixed table counts as messages."""
    home_indices, keys = pd.factorize(
        _read(introductions, "key"), sort=True, size_hint=1 << 17
    )
    counts, fixed_tables = (
        np.bincount(home_indices, _read(introductions, name))
        for name in ("count", "fixed_tables")
    )
    cell_ids = np.repeat(
        introductions["sender"].to_numpy(), _packed_lengths(introductions, "key")
    )
    slots = _read(introductions, "slot")
    tables = _read(introductions, "tables")
    is_word = keys >= 0
    is_resampled = tables > 0
    release_unused_memory()
    return pa.table(
        _build_block_row(
            introductions,
            _blocks(
                cell_ids[is_resampled],
                slot=slots[is_resampled],
                place=home_indices[is_resampled],
                tables=tables[is_resampled],
            ),
            key=keys,
            count=counts,
            fixed_tables=fixed_tables,
            user=cell_ids,
            place=home_indices,
            n_types=is_word.sum(),
            n_words=counts[is_word].sum(),
            n_fixed=fixed_tables[is_word].sum(),
            n_tables=tables[is_word[home_indices]].sum(),
        )
    )


def sum_results(of_chunk: pa.Table) -> pa.Table:
    """Aggregate a chunk's per-cell results by document, counting unscored tokens in ``n_left``."""
    results = pa.Table.from_struct_array(pc.list_flatten(of_chunk["results"]))
    group_keys = ["doc_id", "text_hash", "context", "word"]
    sum_cols = ["n_tokens", "n_known", "log_counts", "score"]
    totals = results.group_by(group_keys, use_threads=False).aggregate(
        [*((name, "sum") for name in sum_cols), ("word", "count")]
    )
    return totals.rename_columns([*group_keys, *sum_cols, "n_left"])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's key index (including ``END`` tokens), the sorted distinct keys, and per-text offsets."""
    tokens, lengths = [], []
    for words in (WordSpans.split(texts[chunk]) for chunk in iter_chunk_slices(texts)):
        tokens.append(
            np.insert((words.hashes() >> 1).view(np.int64), words.offsets[1:], END)
        )
        lengths.append(np.diff(words.offsets) + 1)
    tokens = np.concatenate(tokens)
    return *pd.factorize(tokens, sort=True, size_hint=len(tokens) // 8), offsets_of(
        np.concatenate(lengths)
    )


def _merge_bigram_counts(
    partial_counts: list[list[np.ndarray]],
) -> tuple[np.ndarray, ...]:
    """Merge partial counts into sorted keys and each distinct bigram's context slot, word slot and total.

    The input is consumed in place, one column at a time, to limit peak memory.
    """

    def pop_column() -> np.ndarray:
        return np.concatenate([partial.pop(0) for partial in partial_counts])

    codes, contexts = pd.factorize(pop_column(), sort=True, size_hint=1 << 17)
    word_codes, words = pd.factorize(pop_column(), sort=True, size_hint=1 << 17)
    codes <<= 32
    codes |= word_codes
    del word_codes
    counts = pop_column()[np.argsort(codes, kind="stable")]
    codes.sort(kind="stable")
    run_starts = run_offsets(codes)[:-1]
    codes = codes[run_starts]
    totals = np.add.reduceat(counts, run_starts, dtype=np.int64)
    return (
        np.append(contexts, words),
        (codes >> 32).astype(np.int32),
        codes.astype(np.int32) + len(contexts),
        totals,
    )


def _part(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Range-partition keys by hash. A home block's range lies within one grid row or column, limiting fan-out."""
    return (np.maximum(keys, ~keys) >> 32) * n_partitions >> 31


def _encode_bigram(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context.astype(np.int64) << 32 | word


def _sum_by_slot(
    context: np.ndarray, word: np.ndarray, values: np.ndarray
) -> np.ndarray:
    word_sums = np.bincount(word, values)
    return word_sums + np.bincount(context, values, len(word_sums))


def _argsort_by_address(block_ids: np.ndarray) -> np.ndarray:
    """Return a stable argsort of block IDs, downcast first because NumPy sorts narrow integers in linear time."""
    return np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )


def _packed(offsets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: to_binary_array(np.ascontiguousarray(values, _PACKED[name]), offsets)
        for name, values in columns.items()
    }


def _read(rows: ArrowData, name: str) -> np.ndarray:
    """Unpack a binary column into one flat array, skipping nulls."""
    non_null = pa.table(rows)[name].drop_null().combine_chunks()
    return (
        to_byte_buffer(non_null)[0] if len(non_null) else np.zeros(0, np.uint8)
    ).view(_PACKED[name])


def _packed_lengths(rows: ArrowData, name: str) -> np.ndarray:
    return pc.binary_length(rows[name]).to_numpy() // np.dtype(_PACKED[name]).itemsize


def _blocks(block_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group the column values by block ID and pack them into one row per ``block``."""
    order = _argsort_by_address(block_ids)
    offsets = run_offsets(block_ids[order])
    packed = _packed(
        offsets, **{name: values[order] for name, values in columns.items()}
    )
    return pa.record_batch(
        {"block": block_ids[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def _build_replies(messages: pa.Table, **values: np.ndarray) -> pa.RecordBatch:
    """Build a reply to each sender with ``values`` for the keys in its message."""
    key_indices = {name: _read(messages, name) for name in ("slot", "place")}
    packed = _packed(
        offsets_of(_packed_lengths(messages, "slot")), **key_indices, **values
    )
    return pa.record_batch({"block": messages["sender"].to_numpy(), **packed})


def _build_block_row(
    group: ArrowData, messages: pa.RecordBatch, **columns: np.ndarray | float
) -> pa.RecordBatch:
    """Build one row with a block's state (integer scalars and packed arrays) and its outgoing messages."""
    block_id = group["block"][0]
    with_sender = messages.append_column(
        "sender", pa.repeat(block_id, len(messages))
    ).to_struct_array()
    state = {
        name: (
            _packed(offsets_of([len(value)]), **{name: value})[name]
            if np.ndim(value)
            else [int(value)]
        )
        for name, value in columns.items()
    }
    outgoing = to_list_array(with_sender, offsets_of([len(with_sender)]))
    return pa.record_batch(
        {"block": pa.repeat(block_id, 1), "messages": outgoing, **state}
    )
