"""Mixing sources to target weights, so that every stretch of the training order has the same blend.

Each source's documents are shuffled into a stream of words, which repeats for as many epochs as the
source's target needs and is cut into blocks of equal size. Slot ``i`` of the schedule takes the
``i``-th van der Corput point and goes to the source whose range of the cumulative weights holds it.
A source's ``r``-th slot is then joined to its ``r``-th block. Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    reverse,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from prefspark.llm.documents import identity, select_rows_by_key, word_count
from prefspark.operators.joins import lookup
from prefspark.operators.ordering import with_exclusive_prefix_sums
from prefspark.operators.sizing import repartition_across_cores
from prefspark.session import run_concurrently
from prefspark.sources.scratch import materialize, release

# A weight per source, where an unlisted one has none; or weights that repeat along the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

# The unit interval is cut into this many cells, so that a point meets its source in an equi-join.
GUIDE_CELLS = 4096


@dataclass(frozen=True)
class MixSettings:
    """The mix holds ``volume`` times the corpus's words, and no source more than ``max_epochs`` times."""

    volume: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs <= 0 or self.block_words < 1:
            raise ValueError(
                "volume must not be negative, and max_epochs and block_words must be positive"
            )


@dataclass(frozen=True)
class Mix:
    """A planned mix: one row per document, and one per piece of a document that lies in a scheduled block."""

    documents: DataFrame
    pieces: DataFrame

    def schedule(self) -> DataFrame:
        """The training order, by ``slot`` and ``block_offset``: ``n_words`` of a document from ``first_word``."""
        return self.pieces.select(
            "slot",
            "block_offset",
            "source.source",
            "identity.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Per row: ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and the words ``taken``."""
        return self._with_taken().select(
            "identity.doc_id", "size", "source_size", "target", "taken", "source.source"
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """The planned rows, whole, each as often as the mix takes it; a part counts from one half."""
        epochs = F.round(try_divide("taken", "size"))
        picks = (
            self._with_taken().groupBy("identity").agg(F.sum(epochs).alias("n_copies"))
        )
        return select_rows_by_key(docs, picks, identity("source"))

    def _with_taken(self) -> DataFrame:
        taken = self.pieces.groupBy("source", "place").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(taken, ["source", "place"], "left").fillna(
            0, ["taken"]
        )


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Schedule the words of documents that have a ``source``.

    The sources share the volume by weight. What one cannot supply within ``max_epochs`` is shared
    again among the others, and each gives exactly its target, rounded to a whole word. Null is a
    source like any other and sorts last. A text without words is never taken. Repeated rows count as
    documents of their own. The plan depends only on the rows and the seed.
    """
    sized = materialize(
        repartition_across_cores(
            docs.select("doc_id", "text", "source"), "doc_id"
        ).select(
            identity("source"),
            struct("source").alias("source"),
            word_count().alias("size"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    sources = materialize(_compute_source_targets(sized, weights, settings))
    documents, slots = run_concurrently(
        docs.sparkSession,
        lambda: materialize(_build_source_streams(sized, sources, settings)),
        lambda: _rank_slots(sources),
    )
    release(sized)
    return Mix(
        documents,
        _split_into_blocks(documents, settings).join(slots, ["source", "block"]),
    )


def _source_weight(weights: Weights) -> Column:
    source = col("source.source")
    if isinstance(weights, Mapping):
        listed = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*listed, lit(0.0))
    position = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return get(lit([float(weight) for weight in weights]), position % len(weights))


def _compute_source_targets(
    sized: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    """Per source, its target and its range of blocks. The windows here see one row per source.

    A target is ``min(cap, level * weight)``. Sources reach their caps in the order of cap by weight,
    and capping any number of the first ones gives a level that is at most the true one.
    """
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _source_weight(weights))
    )
    cap = settings.max_epochs * col("source_size")
    everything = Window.partitionBy()
    filling = Window.orderBy(try_divide(cap, "weight").asc_nulls_last(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = settings.volume * F.sum("source_size").over(everything) - coalesce(
        F.sum(cap).over(earlier), lit(0)
    )
    open_weight = F.sum("weight").over(everything) - coalesce(
        F.sum("weight").over(earlier), lit(0)
    )
    return (
        sources.withColumn(
            "level",
            when(col("weight") > 0, try_divide(left, open_weight)).otherwise(0.0),
        )
        .withColumn(
            "target", least(cap, F.max("level").over(everything) * col("weight"))
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("n_blocks", ceil(col("quota") / settings.block_words))
        .withColumn("first_point", coalesce(F.sum("n_blocks").over(earlier), lit(0)))
        .drop("level", "weight")
    )


def _build_source_streams(
    sized: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Each document's ``place`` and first word, ``start``, in the shuffled stream of its source."""
    shuffled = sized.withColumn("draw", xxhash64(lit(settings.seed), "identity"))
    placed = with_exclusive_prefix_sums(
        shuffled,
        ["draw", "row_no"],
        {"place": lit(1), "start": col("size")},
        ["source"],
    )
    totals = sources.select("source", "source_size", "target", "quota")
    return lookup(placed.drop("draw", "row_no"), totals, "source", "place")


def _rank_slots(sources: DataFrame) -> DataFrame:
    """Each ``slot`` with its ``source`` and, as ``block``, its rank among that source's slots.

    The first ``2**bits`` points are the multiples of ``2**-bits``, so a range that is as many of these
    wide as a source has blocks gets exactly that many slots. Points beyond the last range stay idle.
    """
    bits = max((sources.agg(F.sum("n_blocks")).first()[0] or 0) - 1, 1).bit_length()
    shift = max(bits - int(math.log2(GUIDE_CELLS)), 0)
    mirrored = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(2**bits).select(
        col("id").alias("slot"), mirrored.alias("point")
    )

    first = col("first_point")
    last = col("first_point") + col("n_blocks") - 1
    cells = explode(sequence(shiftright(first, shift), shiftright(last, shift))).alias(
        "cell"
    )
    guide = sources.filter(col("n_blocks") > 0).select(
        "source", "first_point", "n_blocks", cells
    )
    near = lookup(
        points.withColumn("cell", shiftright("point", shift)), guide, "cell", "slot"
    )
    slots = materialize(
        near.filter(col("point").between(first, last)).select("slot", "source")
    )
    return with_exclusive_prefix_sums(slots, ["slot"], {"block": lit(1)}, ["source"])


def _split_into_blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """The pieces of every epoch of every document, up to the source's quota, by block of the stream."""
    width = settings.block_words
    begin = col("begin")
    end = col("end")
    block_start = col("block") * width
    piece_start = greatest(begin, block_start)
    return (
        documents.withColumn(
            "epoch", explode(sequence(lit(0), lit(math.ceil(settings.max_epochs) - 1)))
        )
        .withColumn("begin", col("epoch") * col("source_size") + col("start"))
        .withColumn("end", least(begin + col("size"), "quota"))
        .filter(begin < end)
        .withColumn(
            "block",
            explode(expr(f"sequence(`begin` div {width}, (`end` - 1) div {width})")),
        )
        .select(
            "source",
            "block",
            "place",
            "identity",
            "epoch",
            (piece_start - block_start).alias("block_offset"),
            (piece_start - begin).alias("first_word"),
            (least(end, block_start + width) - piece_start).alias("n_words"),
        )
    )
