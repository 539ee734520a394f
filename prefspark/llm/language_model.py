"""A hierarchical Pitman-Yor bigram model (Teh, 2006), fitted by Gibbs sampling on the full corpus.

Each context is modelled as a Chinese restaurant process. Each of its tables adds a customer to a
shared root restaurant with a uniform base distribution. A Gibbs sweep resamples the seating of every
context and then of the root. A token's probability is its mean predictive probability over the sweeps
after burn-in.

No words or bigrams are pruned or collected to the driver: the model is stored as DataFrames, laid out
as described in :mod:`prefspark.llm.bigram_blocks`. Texts are split on ASCII whitespace, with A-Z
lowercased and one end token appended. Words are identified by 63-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    log10,
    octet_length,
    pmod,
    sequence,
    signum,
    spark_partition_id,
    struct,
    xxhash64,
)

from prefspark.llm.arrays import release_unused_memory
from prefspark.llm.bigram_blocks import BlockGrid, RootTotals, gather_home, sum_results
from prefspark.llm.documents import text
from prefspark.llm.seating import PitmanYor
from prefspark.llm.tasks import prepare_for_python_udf
from prefspark.operators.joins import HotKeys, lookup
from prefspark.session import parallel_map, run_concurrently
from prefspark.sources.scratch import eager_shuffle_cleanup, materialize, release
from prefspark.sources.tables import create_local_df

TEXT_BYTES_PER_CELL = 16 << 20
MIN_GRID_SIDE = 3

# To limit skew, a cell with more tokens to score than this (estimated by sampling) is replicated across salts (lanes).
TOKENS_PER_LANE = 4_000_000
LANE_SAMPLE = 0.02
MAX_CELLS_WITH_LANES = 200_000

_TEXT = ["doc_id", "text_hash"]
_SUMS = ["n_tokens", "n_known", "log_counts", "score"]


def _block_schema(
    binary_columns: str, long_columns: str = "", messages: str = ""
) -> str:
    """Build a block's DDL schema from space-separated names of binary columns, long columns and message fields."""
    columns = [f"{name} binary" for name in binary_columns.split()] + [
        f"{name} long" for name in long_columns.split()
    ]
    message_columns = (
        [f"messages array<struct<{_block_schema(messages, 'sender')}>>"]
        if messages
        else []
    )
    return ", ".join(["block long", *message_columns, *columns])


_COUNTS = _block_schema("context_key word_key occurrences")
_CELLS = _block_schema(
    "single_context single_word context word customers",
    messages="key slot count fixed_tables tables",
)
_HOMES = _block_schema(
    "key count fixed_tables user place",
    "n_types n_words n_fixed n_tables",
    "slot place tables",
)
_SEATED_CELLS = _block_schema("mass", "n_tables", "slot place tables")
_SEATED_HOMES = _block_schema("mass", "n_tables", "slot place rate")
_TOKENS = (
    f"{_block_schema('text_hash n_tokens key tokens', 'chunk')}, doc_id array<long>"
)
_MEASURES = "n_known double, log_counts double, score double, context long, word long"
_RESULTS = f"chunk long, results array<struct<doc_id long, text_hash int, n_tokens int, {_MEASURES}>>"
_SCORES = f"doc_id long, text_hash int, n_tokens long, {_MEASURES}, n_left long"


@dataclass(frozen=True)
class ModelSettings:
    """Pitman-Yor parameters for the context and root levels, and the numbers of burn-in and sampling sweeps."""

    contexts: PitmanYor = PitmanYor(discount=0.85, strength=10.0)
    root: PitmanYor = PitmanYor(discount=0.7, strength=100.0)
    burn_in: int = 4
    n_samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.burn_in, self.n_samples) < 1:
            raise ValueError("burn_in and n_samples must be at least 1")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``keys`` holds all keys; ``cells`` holds bigram blocks, sampled masses and replicated keys."""

    grid: BlockGrid
    cells: DataFrame
    keys: DataFrame
    roots: tuple[RootTotals, ...]
    n_tokens: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Fit the model on every row's full text. The result depends on the rows and seed, not on partitioning."""
        n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        grid_side = max(
            math.ceil(math.sqrt(n_bytes / TEXT_BYTES_PER_CELL)), MIN_GRID_SIDE
        )
        grid = BlockGrid(grid_side, settings.contexts, settings.root, settings.seed)

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell = grid.merge_cell(batches)
            release_unused_memory()
            yield cell

        with eager_shuffle_cleanup(docs.sparkSession):
            counts = _texts(docs).select("text").mapInArrow(grid.count_bigrams, _COUNTS)
            cells = materialize(
                counts.groupBy("block").applyInArrow(merge_counts, _CELLS)
            )
            key_blocks = materialize(
                _explode_messages(cells)
                .groupBy("block")
                .applyInArrow(gather_home, _HOMES)
            )
            totals = (
                key_blocks.agg(
                    *map(_sum_column, ("n_types", "n_words", "n_fixed", "n_tables"))
                )
                .fillna(0)
                .first()
            )
            cell_samples, key_samples, roots = zip(
                *_sample_seatings(grid, cells, key_blocks, totals, settings)
            )
            keys, key_replicas = _materialize_key_factors(
                grid, key_blocks, key_samples, roots
            )
        release(key_blocks, *key_samples)
        blocks = cells.drop("messages", "customers")
        for extra_blocks in (
            key_replicas,
            *(sample.select("block", "mass") for sample in cell_samples),
        ):
            blocks = blocks.unionByName(extra_blocks, allowMissingColumns=True)
        return cls(grid, blocks, keys, roots, totals.n_words)

    def score(self, docs: DataFrame, n_bands: int = 3) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``score`` (log10 probability) and ``perplexity``.

        ``base_score`` is the log10 probability under a unigram model with add-one smoothing. Null or
        empty text consists of just the end token, and a model fitted on an empty corpus scores every
        text 0. Cells are scored in ``n_bands`` passes over the texts, so only about ``1 / n_bands`` of
        the tokens are shuffled at a time.
        """
        spark = docs.sparkSession
        texts = _texts(docs)
        text_key = struct(*_TEXT).alias("text")
        with eager_shuffle_cleanup(spark):
            salt_counts, rows = run_concurrently(
                spark,
                lambda: self._lanes(texts),
                lambda: materialize(texts.select(text_key)),
            )
            band_scores = [
                materialize(self._score_band(texts, salt_counts, band, n_bands))
                for band in range(n_bands)
            ]
            scored = reduce(DataFrame.union, band_scores)
            needs_backoff = isnotnull("word")
            terms = scored.filter(~needs_backoff).unionByName(
                self._back_off(scored.filter(needs_backoff)), allowMissingColumns=True
            )
            sums = materialize(terms.groupBy(text_key).agg(*map(_sum_column, _SUMS)))
        release(*band_scores)

        # Rows with the same id and text were summed together, so divide by the duplicate count.
        averages = ((col(column) / col("count")).alias(column) for column in _SUMS)
        text_scores = sums.join(rows.groupBy("text").count(), "text").select(
            "text", *averages
        )
        n_tokens = col("n_tokens")
        unigram_denominator = self.n_tokens + self.roots[0].n_types + 1
        return rows.join(text_scores, "text").select(
            "text.doc_id",
            *(
                F.round(column).cast("long").alias(column)
                for column in ("n_tokens", "n_known")
            ),
            (col("log_counts") - n_tokens * math.log10(unigram_denominator)).alias(
                "base_score"
            ),
            "score",
            F.pow(10.0, -col("score") / n_tokens).alias("perplexity"),
        )

    def _tokens(self, texts: DataFrame, band: int, n_bands: int) -> DataFrame:
        grid = self.grid
        hashed = texts.withColumn("row_hash", xxhash64(*_TEXT, spark_partition_id()))
        return hashed.mapInArrow(
            lambda batches: grid.send_tokens(batches, band, n_bands), _TOKENS
        )

    def _lanes(self, texts: DataFrame) -> list[Row]:
        """Return the hottest cells and their salt counts (``n_lanes``). Sampling only affects how tokens are routed."""
        sampled = self._tokens(texts.sample(LANE_SAMPLE, seed=0), 0, 1)
        n_tokens = F.sum(length("tokens") / 4)
        salt_counts = sampled.groupBy("block").agg(
            ceil(n_tokens / (LANE_SAMPLE * TOKENS_PER_LANE)).alias("n_lanes")
        )
        return (
            salt_counts.filter("n_lanes > 1")
            .orderBy(desc("n_lanes"))
            .take(MAX_CELLS_WITH_LANES)
        )

    def _score_band(
        self, texts: DataFrame, salt_counts: list[Row], band: int, n_bands: int
    ) -> DataFrame:
        """Return each text's sums for one band, and its unscored token count ``n_left`` per ``context`` and ``word``."""
        grid = self.grid
        n_samples = len(self.roots)
        n_salts = coalesce("n_lanes", lit(1))

        def group_with_salt(blocks: DataFrame, salt: Column) -> GroupedData:
            hot_cells = create_local_df(
                texts.sparkSession, salt_counts, "block long, n_lanes long"
            )
            return (
                blocks.join(broadcast(hot_cells), "block", "left")
                .withColumn("lane", salt)
                .groupBy("block", "lane")
            )

        grouped_tokens = group_with_salt(
            self._tokens(texts, band, n_bands), pmod(xxhash64(*_TEXT), n_salts)
        )
        band_cells = self.cells.filter(col("block") % n_bands == band)
        cogrouped = grouped_tokens.cogroup(
            group_with_salt(band_cells, explode(sequence(lit(0), n_salts - 1)))
        )
        results = cogrouped.applyInArrow(
            _with_memory_release(
                lambda tokens, model: grid.score_cell(tokens, model, n_samples)
            ),
            _RESULTS,
        )
        return results.groupBy("chunk").applyInArrow(sum_results, _SCORES)

    def _back_off(self, unscored: DataFrame) -> DataFrame:
        """Score tokens whose cell lacks their context or word key. The bigram is unseen, so per-key factors suffice."""
        hot_keys = HotKeys(unscored, "context", "word")
        contexts = self.keys.filter("key < 0").select(
            col("key").alias("context"), col("factors").alias("back_offs")
        )
        rows = lookup(
            unscored.select(*_TEXT, "context", "word", "n_left"),
            contexts,
            "context",
            _TEXT,
            "left",
            hot_keys,
        )
        rows = lookup(
            rows,
            self.keys.filter("key >= 0").withColumnRenamed("key", "word"),
            "word",
            _TEXT,
            "left",
            hot_keys,
        )

        probability = sum(
            coalesce(col("back_offs")[sample], lit(1.0))
            * coalesce(
                col("factors")[sample], lit(root.probability(0.0, self.grid.root))
            )
            for sample, root in enumerate(self.roots)
        ) / len(self.roots)
        count = coalesce("count", lit(0))
        n_unscored = col("n_left")
        return rows.select(
            *_TEXT,
            (n_unscored * signum(count)).alias("n_known"),
            (n_unscored * log10(count + 1)).alias("log_counts"),
            (n_unscored * log10(probability)).alias("score"),
        )


def _sample_seatings(
    grid: BlockGrid,
    cells: DataFrame,
    key_blocks: DataFrame,
    totals: Row,
    settings: ModelSettings,
) -> Iterator[tuple[DataFrame, DataFrame, RootTotals]]:
    """Run the Gibbs sampler. After burn-in, yield each sweep's materialized cells, key blocks and root totals."""
    repeated_bigrams = cells.select("block", "context", "word", "customers")
    fixed_counts = key_blocks.select("block", "fixed_tables", "n_types")

    def materialize_state(state: DataFrame, sweep: int) -> tuple[DataFrame, int]:
        # An Observation would leave the session unserializable, which breaks MLlib models that refer to it.
        materialized = materialize(
            state if sweep >= settings.burn_in else state.drop("mass")
        )
        return materialized, materialized.agg(_sum_column("n_tables")).first()[0] or 0

    def resample_root(
        table_counts: DataFrame, root: RootTotals, sweep: int
    ) -> tuple[DataFrame, RootTotals]:
        sampled = _cogroup_by_block(
            fixed_counts,
            table_counts,
            lambda block, messages: grid.reseat_home(block, messages, root, sweep),
            _SEATED_HOMES,
        )
        state, n_tables = materialize_state(sampled, sweep)
        return state, replace(root, tables=n_tables)

    def resample_contexts(rates: DataFrame, sweep: int) -> tuple[DataFrame, int]:
        sampled = _cogroup_by_block(
            repeated_bigrams,
            rates,
            lambda cell, messages: grid.reseat_cell(cell, messages, sweep),
            _SEATED_CELLS,
        )
        return materialize_state(sampled, sweep)

    initial_counts = _explode_messages(key_blocks).withColumns(
        {"block": col("sender"), "sender": col("block")}
    )
    initial_root = RootTotals(
        totals.n_types,
        customers=totals.n_fixed + totals.n_tables,
        tables=totals.n_types,
    )
    root_state, root = resample_root(initial_counts, initial_root, 0)
    to_release = [root_state]
    for sweep in range(1, settings.burn_in + settings.n_samples):
        context_state, n_tables = resample_contexts(
            _explode_messages(root_state), sweep
        )
        release(*to_release)
        root_state, root = resample_root(
            _explode_messages(context_state),
            replace(root, customers=totals.n_fixed + n_tables),
            sweep,
        )
        to_release = [context_state, root_state] if sweep < settings.burn_in else []
        if not to_release:
            yield context_state, root_state, root


def _materialize_key_factors(
    grid: BlockGrid,
    key_blocks: DataFrame,
    key_samples: Sequence[DataFrame],
    roots: Sequence[RootTotals],
) -> list[DataFrame]:
    """Materialize each key's per-sample factors, both as one row per key and as blocks for the cells that use them."""
    masses = (
        state.select("block", "mass", lit(sample).alias("sample"))
        for sample, state in enumerate(key_samples)
    )
    key_blocks = key_blocks.select("block", "key", "count", "user", "place")
    all_samples = reduce(DataFrame.union, masses)
    keys = key_blocks.drop("user", "place")
    key_schema = "key long, count long, factors array<float>"
    return parallel_map(
        key_blocks.sparkSession,
        materialize,
        [
            _cogroup_by_block(
                keys,
                all_samples,
                lambda block, samples: grid.describe_keys(block, samples, roots),
                key_schema,
            ),
            _cogroup_by_block(
                key_blocks,
                all_samples,
                lambda block, samples: grid.copy_keys(block, samples, roots),
                _block_schema("key count factors"),
            ),
        ],
    )


def _cogroup_by_block(
    left: DataFrame, right: DataFrame, func: Callable, schema: str
) -> DataFrame:
    return (
        left.groupBy("block")
        .cogroup(right.groupBy("block"))
        .applyInArrow(_with_memory_release(func), schema)
    )


def _with_memory_release(func: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable:
    """Wrap ``func`` to free its working memory before the JVM allocates memory for the result."""

    def wrapper(left: pa.Table, right: pa.Table) -> pa.Table:
        result = func(left, right)
        release_unused_memory()
        return result

    return wrapper


def _explode_messages(blocks: DataFrame) -> DataFrame:
    return blocks.select(inline("messages"))


def _texts(docs: DataFrame) -> DataFrame:
    return prepare_for_python_udf(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"),
        F.hash(text()).alias("text_hash"),
        text().cast("binary").alias("text"),
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
