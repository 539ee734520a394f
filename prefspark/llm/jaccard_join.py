"""Self-join a corpus on the Jaccard similarity of word shingles, using a MinHash LSH forest.

1. Compute a signature for every text in one pass. Texts with identical shingle sets are
   deduplicated into one *set* with a duplicate count.
2. Truncate the forest at the shortest prefix the target recall can require. Only the node keys are
   shuffled. A set that shares no node with another set has no candidates and needs no further work.
3. Group the remaining sets with their neighbours (``home``) and split each group into *blocks* of
   bounded size. Two blocks whose groups share a node form a *tile*. A pair of sets thus belongs to one
   tile however many trees it collides in, and a huge near-duplicate group becomes many small tasks.
4. Within each tile, sort the signatures into tries, shorten the matched prefixes until the target
   recall is reached, and verify each candidate exactly. Return edge counts and a spanning forest
   instead of pairs.

Words are split on ASCII whitespace and lowercased. A text shorter than one shingle matches only
texts with the same words, so null, empty and blank texts are duplicates of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from prefspark.llm.arrays import iter_chunk_slices, matrix_to_list_array
from prefspark.llm.bloom import bloom_prefilter
from prefspark.llm.components import connected_components
from prefspark.llm.documents import identity, select_rows_by_key, valid_utf8_text
from prefspark.llm.lsh_forest import (
    JoinSettings,
    ShingleSets,
    find_similar_pairs,
    find_component_roots,
    node_keys,
)
from prefspark.llm.tasks import prepare_for_python_udf
from prefspark.operators.joins import HotKeys, lookup
from prefspark.sources.scratch import (
    eager_shuffle_cleanup,
    materialize,
    release,
    supersede,
)

# Target text size per block. Each set counts as at least MIN_BYTES_PER_SET.
BLOCK_BYTES = 1 << 20
MIN_BYTES_PER_SET = 2 << 10

# Groups that would fill only a few blocks are split further, to spread their tiles across many tasks.
SMALL_BLOCK_SETS, MAX_SMALL_BLOCKS = 100, 24


class JaccardJoin:
    """LSH forest over a corpus, providing its near-duplicate clusters, similar pairs and deduplicated rows."""

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._docs, self._settings = docs, settings
        self._texts = prepare_for_python_udf(docs.select("doc_id", "text")).select(
            identity(), valid_utf8_text().alias("text")
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            self._rows = materialize(_compute_signatures(self._texts, settings))
            self._sets = materialize(_deduplicate_shingle_sets(self._rows))
            self._visits = _plan_tiles(self._sets)

    def classes(self) -> DataFrame:
        """Return each row's cluster assignment: ``doc_id``, ``class_id``, ``n_links`` and ``copy_of``.

        A cluster is a connected component of similar rows, and ``class_id`` is its lowest id. ``n_links``
        counts the other rows similar to this one, including duplicate texts and rows. ``copy_of`` is the
        lowest id with the same shingles. Either id is null only if all the rows it covers have null ids.
        """
        assignments = self._classified_sets().select(
            "fingerprint",
            col("keeper.doc_id").alias("class_id"),
            "n_links",
            col("first.doc_id").alias("copy_of"),
        )
        rows = self._rows.select("identity.doc_id", "fingerprint")
        return lookup(rows, assignments, "fingerprint", "doc_id").drop("fingerprint")

    def survivors(self) -> DataFrame:
        """Keep exactly one row per cluster, the one with the lowest id, preserving all columns."""
        representatives = self._classified_sets().filter(col("first") == col("keeper"))
        selected_keys = representatives.select(
            col("keeper").alias("identity"), lit(1).alias("n_copies")
        )
        return select_rows_by_key(self._docs, selected_keys, identity())

    def links(self) -> DataFrame:
        """Return each similar pair of distinct sets once: ``left_id``, ``right_id`` (``copy_of`` ids), ``similarity``."""
        settings = self._settings

        def verify_candidates(tile: pa.Table) -> pa.Table:
            left, right, similarity = _find_tile_pairs(tile, settings)
            return pa.table(
                {
                    "a": tile["doc_id"].take(left),
                    "b": tile["doc_id"].take(right),
                    "similarity": similarity,
                }
            )

        sorted_ids = sort_array(array("a", "b"))
        pairs = self._per_tile(verify_candidates, "a long, b long, similarity double")
        return pairs.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )

    def _per_tile(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        candidate_sets = self._sets.join(
            self._visits.select("set_no").distinct(), "set_no"
        )
        candidate_keys = materialize(
            candidate_sets.select(col("first").alias("identity"), "set_no", "n_copies")
        )
        prefiltered = bloom_prefilter(self._texts, candidate_keys, "identity")
        texts = lookup(
            prefiltered,
            candidate_keys,
            "identity",
            "identity",
            hot=HotKeys(self._rows, "identity"),
        )
        set_texts = texts.select(
            "set_no",
            col("identity.doc_id").cast("long").alias("doc_id"),
            "n_copies",
            "text",
        )
        tiles = lookup(
            self._visits,
            set_texts.dropDuplicates(["set_no"]),
            "set_no",
            ["low", "high"],
        )
        return tiles.groupBy("low", "high").applyInArrow(func, schema)

    def _classified_sets(self) -> DataFrame:
        """Return each set with its ``n_links`` and the lowest row identity in its cluster as ``keeper``."""
        settings = self._settings
        with eager_shuffle_cleanup(self._docs.sparkSession):
            edges = materialize(
                self._per_tile(
                    lambda tile: _summarize(tile, settings),
                    "a long, b long, n_links long",
                )
            )
            roots = connected_components(edges).withColumnRenamed("node", "set_no")
            degrees = edges.groupBy(col("b").alias("set_no")).agg(
                F.sum("n_links").alias("n_links")
            )
            linked_sets = materialize(
                degrees.join(roots, "set_no", "left")
                .join(self._sets.select("set_no", "first"), "set_no")
                .withColumn("root", coalesce("root", "set_no"))
            )
            representatives = linked_sets.groupBy("root").agg(
                F.min("first").alias("keeper")
            )
            assignments = lookup(
                linked_sets.drop("first"), representatives, "root", "set_no"
            )
            clustered_sets = materialize(
                self._sets.join(assignments, "set_no", "left").select(
                    "fingerprint",
                    "first",
                    coalesce("keeper", "first").alias("keeper"),
                    (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias(
                        "n_links"
                    ),
                )
            )
        release(edges, linked_sets)
        return clustered_sets


def _compute_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's shingle set ``fingerprint`` and its ``nodes``, one per tree at the shortest prefix."""
    depth = settings.depths()[-1]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        ):
            sets = ShingleSets.of(rows["text"], settings.shingle_words)
            yield pa.record_batch(
                {
                    "identity": rows["identity"],
                    "n_bytes": rows["n_bytes"],
                    "fingerprint": sets.fingerprints(),
                    "nodes": matrix_to_list_array(
                        node_keys(sets.labels(settings, depth))
                    ),
                }
            )

    with_size = texts.withColumn(
        "n_bytes", greatest(octet_length("text"), lit(MIN_BYTES_PER_SET))
    )
    return with_size.mapInArrow(
        hash_batches,
        f"{with_size.drop('text').schema.toDDL()}, fingerprint binary, nodes array<long>",
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per shingle set with its ``first`` identity. Materialize it: ``set_no`` is nondeterministic."""
    sets = signatures.groupBy("fingerprint").agg(
        F.min("identity").alias("first"),
        count("*").alias("n_copies"),
        F.max("n_bytes").alias("n_bytes"),
        first("nodes").alias("nodes"),
    )
    return sets.withColumn("set_no", monotonically_increasing_id())


def _plan_tiles(sets: DataFrame) -> DataFrame:
    """Materialize one row for each set and each tile (``low``, ``high``) in which it has a candidate."""
    set_nodes = sets.select("set_no", explode("nodes").alias("node"))
    node_stats = set_nodes.groupBy("node").agg(
        F.min("set_no").alias("lowest"), count("*").alias("n_sets")
    )
    shared_nodes = materialize(node_stats.filter(col("n_sets") > 1).drop("n_sets"))
    members = materialize(
        lookup(
            bloom_prefilter(set_nodes, shared_nodes, "node"),
            shared_nodes,
            "node",
            "set_no",
        )
    )
    blocks = _assign_blocks(members, sets)

    member_blocks = materialize(members.drop("lowest").join(blocks, "set_no"))
    node_groups = member_blocks.groupBy(
        "node", col("home").alias("host"), "n_blocks"
    ).agg(count("*").alias("n_sets"))
    collisions = lookup(
        member_blocks.drop("n_blocks"), node_groups, "node", "set_no"
    ).filter("host != home OR n_sets > 1")
    candidate_groups = collisions.select(
        "set_no", "block", "host", "n_blocks"
    ).distinct()
    block_pair = col("block"), xxhash64("host", "number")
    tile_assignments = materialize(
        candidate_groups.withColumn(
            "number", explode(sequence(lit(0), col("n_blocks") - 1))
        ).select(
            "set_no",
            "block",
            least(*block_pair).alias("low"),
            greatest(*block_pair).alias("high"),
        )
    )
    release(shared_nodes, members, blocks, member_blocks)
    return tile_assignments


def _assign_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Group sets by ``home``, the lowest set they share a node with, and hash each group into ``n_blocks`` blocks."""
    set_groups = members.groupBy("set_no").agg(F.min("lowest").alias("home"))
    set_groups = materialize(
        set_groups.join(sets.select("set_no", "n_bytes"), "set_no")
    )
    min_blocks = least(ceil(count("*") / SMALL_BLOCK_SETS), lit(MAX_SMALL_BLOCKS))
    block_counts = set_groups.groupBy("home").agg(
        greatest(ceil(F.sum("n_bytes") / BLOCK_BYTES), min_blocks).alias("n_blocks")
    )
    block = xxhash64("home", pmod(xxhash64("set_no"), "n_blocks")).alias("block")
    return supersede(
        set_groups,
        lookup(set_groups, block_counts, "home", "set_no").select(
            "set_no", "home", "n_blocks", block
        ),
    )


def _find_tile_pairs(tile: pa.Table, settings: JoinSettings) -> tuple[np.ndarray, ...]:
    """Find similar pairs across a tile's two blocks, or within the block if it has only one."""
    sides = (
        np.arange(len(tile))
        if tile["low"][0] == tile["high"][0]
        else tile["block"].to_numpy()
    )
    return find_similar_pairs(tile["text"].combine_chunks(), sides, settings)


def _summarize(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """For each matched set ``b`` in a tile, return the lowest connected set ``a`` and ``b``'s count of similar rows."""
    tile = tile.sort_by("set_no")
    set_ids = tile["set_no"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    left, right, _ = _find_tile_pairs(tile, settings)
    n_links = np.bincount(
        np.append(left, right), n_copies[np.append(right, left)], len(tile)
    ).astype(np.int64)
    roots = set_ids[find_component_roots(len(tile), left, right)]
    return pa.table({"a": roots, "b": set_ids, "n_links": n_links}).filter(n_links > 0)
