"""Format conversations as prefix trees, so that shared leading turns are trained on only once.

Conversations are sorted by their paths of turn hashes, which makes common prefixes adjacent and gives
a depth-first traversal of the tree. Large groups with the same first turn, such as a system prompt,
are split in that order into chunks of bounded size, as are conversations with very many turns.

Within a tree's row, a token attends to the earlier tokens of its own node and to that node's
``ancestors``. Its position ID is the same as it would be in each standalone conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from prefspark.llm.chat_template import parse_turns, render_turn, unescape
from prefspark.llm.documents import valid_utf8_text
from prefspark.llm.encoding import TextEncoder
from prefspark.llm.prefix_tree import EncodedTurn, PrefixTree, Turn, visible_tokens
from prefspark.operators.joins import lookup
from prefspark.operators.ordering import with_exclusive_prefix_sums
from prefspark.session import share
from prefspark.sources.scratch import eager_shuffle_cleanup, materialize

# Fixed overhead added to each turn's size. It also limits the number of empty turns in a chunk.
BYTES_PER_TURN = 64
_ROWS_PER_BATCH = 1000

_INTERVAL_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_TREE_SCHEMA = pa.schema(
    {
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(
            pa.struct(
                {**_INTERVAL_FIELDS, "ancestors": pa.list_(pa.struct(_INTERVAL_FIELDS))}
            )
        ),
        "conversations": pa.list_(
            pa.struct(
                {"conv_id": pa.int64(), "part": pa.int64(), "last_node": pa.int32()}
            )
        ),
    }
)
_RESTORED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatSettings:
    """Size limits and loss masking for chat formatting.

    A tree accepts no new branches beyond ``max_tokens``, but a longer conversation is never truncated.
    Conversations over ``piece_bytes`` are split at turn boundaries into numbered parts; otherwise
    ``part`` is null. The loss mask covers the text of ``trained_roles`` and excludes the template.
    """

    max_tokens: int = 32_768
    piece_bytes: int = 1 << 20
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns_df: DataFrame, tokenizer_path: str, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Return one row per tree: ``token_ids``, ``position_ids``, ``loss_mask``, ``nodes`` and ``conversations``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each row is a turn, including duplicates,
    ordered by ``turn`` (nulls last), role and text. A null role or text is treated as empty, and rows
    with a null ID form one conversation. Special-token strings in a text are encoded as ordinary text.
    """
    with eager_shuffle_cleanup(turns_df.sparkSession):
        bundles_df = _assign_bundles(
            materialize(_split_conversations(turns_df, settings)), settings
        )
    encoder = share(
        turns_df.sparkSession, TextEncoder(tokenizer_path, special_as_text=True)
    )
    return bundles_df.groupBy("bundle").applyInArrow(
        lambda bundle: _build_prefix_trees(bundle, encoder.value, settings),
        from_arrow_schema(_TREE_SCHEMA),
    )


def restore_chats(trees_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the tokens that each conversation's last token attends to into ``turns`` and ``loss_text``.

    Returns one row per ``conv_id`` and ``part``, with the rendered length in ``formatted_chars``.
    """
    encoder = share(trees_df.sparkSession, TextEncoder(tokenizer_path))

    def restore_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for tree in batch.to_struct_array()
                for row in _restore_tree(tree, encoder.value)
            )
            yield from _iter_record_batches(rows, _RESTORED_SCHEMA)

    return trees_df.drop("position_ids").mapInArrow(
        restore_partition, from_arrow_schema(_RESTORED_SCHEMA)
    )


def chat_digests(restored_df: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each conversation's turns and loss text.

    Unsplit conversations are hashed without a shuffle. Split ones are hashed incrementally in part order.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        return _iter_record_batches(
            (
                _digest_conversation(*group)
                for group in groupby(parts, lambda part: part["conv_id"])
            ),
            _DIGEST_SCHEMA,
        )

    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    digests_df = materialize(
        restored_df.withColumn("turns_text", array_join(lines, "")).select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            sha2("turns_text", 256).alias("turns_sha256"),
            length("loss_text").cast("long").alias("loss_chars"),
            sha2("loss_text", 256).alias("loss_sha256"),
            "formatted_chars",
            "part",
            *(
                when(isnotnull("part"), col(name)).alias(name)
                for name in ("turns_text", "loss_text")
            ),
        )
    )
    sorted_parts_df = (
        digests_df.where(isnotnull("part"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    unsplit_df = digests_df.where(isnull("part")).select(*_DIGEST_SCHEMA.names)
    return unsplit_df.union(
        sorted_parts_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _split_conversations(turns_df: DataFrame, settings: ChatSettings) -> DataFrame:
    """Collect each conversation's ``turns`` into parts of bounded size, with the turn hashes in ``path``."""
    normalized_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        valid_utf8_text().alias("text"),
    ).withColumn(
        "n_bytes", octet_length("role") + octet_length("text") + BYTES_PER_TURN
    )
    sizes_df = normalized_df.groupBy("conversation").agg(
        F.sum("n_bytes").alias("n_bytes")
    )
    oversized_df = materialize(
        sizes_df.where(col("n_bytes") > settings.piece_bytes).select("conversation")
    )
    assigned_df = lookup(
        normalized_df, oversized_df, "conversation", "turn", "left_anti"
    ).withColumn("part", lit(None).cast("long"))
    if not oversized_df.isEmpty():
        oversized_turns_df = materialize(
            lookup(normalized_df, oversized_df, "conversation", "turn", "left_semi")
        )
        chunked_df = _assign_chunks(
            oversized_turns_df,
            "conversation",
            ["unnumbered", "turn"],
            settings,
            ties=["role", "text"],
        )
        assigned_df = assigned_df.unionByName(
            chunked_df.withColumnRenamed("piece", "part")
        )

    sorted_turns = sort_array(
        collect_list(struct("unnumbered", "turn", struct("role", "text").alias("said")))
    )
    parts_df = assigned_df.groupBy("conversation.conv_id", "part").agg(
        sorted_turns["said"].alias("turns"), F.sum("n_bytes").alias("n_bytes")
    )
    path = transform("turns", lambda turn: xxhash64(turn))
    return parts_df.withColumn("path", path).withColumn("root", col("path")[0])


def _assign_bundles(parts_df: DataFrame, settings: ChatSettings) -> DataFrame:
    """Add a ``bundle`` key that hashes whole trees, or chunks of large ones, into groups of about ``piece_bytes``."""
    part_key = struct("conv_id", "part").alias("name")
    chunks_df = _assign_chunks(
        parts_df.select("root", "path", part_key, "n_bytes"),
        "root",
        ["path", "name"],
        settings,
    )
    overflow_df = materialize(chunks_df.where(col("piece") > 0).select("name", "piece"))
    n_bundles = math.ceil(
        (parts_df.agg(F.sum("n_bytes")).first()[0] or 1) / settings.piece_bytes
    )
    return lookup(
        parts_df.select("*", part_key), overflow_df, "name", "name", "left"
    ).select(
        pmod(xxhash64("root", "piece"), lit(n_bundles)).alias("bundle"),
        "path",
        "conv_id",
        "part",
        "turns",
    )


def _assign_chunks(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    settings: ChatSettings,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add a chunk index, ``piece``, that splits each ordered group at every multiple of ``piece_bytes``."""
    offsets_df = with_exclusive_prefix_sums(
        df, order_cols, {"offset": col("n_bytes")}, [group_col], ties
    )
    return offsets_df.withColumn(
        "piece", floor(col("offset") / settings.piece_bytes)
    ).drop("offset")


def _build_prefix_trees(
    bundle: pa.Table, encoder: TextEncoder, settings: ChatSettings
) -> pa.Table:
    parts = sorted(
        bundle.to_pylist(),
        key=lambda part: (part["path"], part["conv_id"] or 0, part["part"] or 0),
    )
    paths = [[(turn["role"], turn["text"]) for turn in part["turns"]] for part in parts]
    encoded_turns = _encode_turns(
        list({turn for path in paths for turn in path}), encoder, settings
    )
    trees = []
    for part, turns in zip(parts, paths):
        if not (trees and trees[-1].has_room(turns, settings.max_tokens)):
            trees.append(PrefixTree(encoded_turns))
        trees[-1].add(turns, conv_id=part["conv_id"], part=part["part"])
    return pa.Table.from_pylist([tree.as_row() for tree in trees], _TREE_SCHEMA)


def _encode_turns(
    turns: list[Turn], encoder: TextEncoder, settings: ChatSettings
) -> dict[Turn, EncodedTurn]:
    """Tokenize each turn's header, body and footer separately, so no token crosses a loss mask boundary."""
    segment_tokens = encoder.encode(
        pa.array(
            [segment for turn in turns for segment in render_turn(*turn)], pa.string()
        )
    )
    return {
        turn: EncodedTurn(
            np.concatenate(segments).view(np.int32),
            np.repeat(
                [False, turn[0] in settings.trained_roles, False],
                list(map(len, segments)),
            ),
        )
        for turn, *segments in zip(
            turns, segment_tokens[::3], segment_tokens[1::3], segment_tokens[2::3]
        )
    }


def _restore_tree(tree: pa.StructScalar, encoder: TextEncoder) -> Iterator[dict]:
    token_ids, loss_mask = (
        tree[name].values.to_numpy(zero_copy_only=False)
        for name in ("token_ids", "loss_mask")
    )
    for conversation in tree["conversations"].as_py():
        visible_indices = np.concatenate(
            list(visible_tokens(tree["nodes"][conversation.pop("last_node")].as_py()))
        )
        formatted = encoder.decode(token_ids[visible_indices])
        loss_text = unescape(
            encoder.decode(token_ids[visible_indices[loss_mask[visible_indices]]])
        )
        yield dict(
            conversation,
            turns=parse_turns(formatted),
            loss_text=loss_text,
            formatted_chars=len(formatted),
        )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hash.update(part["turns_text"].encode())
        loss_hash.update(part["loss_text"].encode())
        sizes = {name: size + part[name] for name, size in sizes.items()}
    return dict(
        sizes,
        conv_id=conv_id,
        turns_sha256=turns_hash.hexdigest(),
        loss_sha256=loss_hash.hexdigest(),
    )


def _iter_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)
