"""Pack multiple conversations into one training sequence as a prefix tree of turns in depth-first order."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

Turn = tuple[str, str]


class EncodedTurn(NamedTuple):
    """The token ids and loss mask of a rendered turn."""

    token_ids: np.ndarray
    loss_mask: np.ndarray


@dataclass
class _Node:
    turn: Turn
    start: int
    end: int
    first_position: int
    ancestors: list[tuple[int, int]]
    children: dict[Turn, int] = field(default_factory=dict)

    @property
    def next_position(self) -> int:
        return self.first_position + self.end - self.start

    def visible(self) -> list[tuple[int, int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class PrefixTree:
    """A prefix tree of turns. Conversations must be added in depth-first order, grouped by shared prefix."""

    def __init__(self, encoded_turns: Mapping[Turn, EncodedTurn]):
        self._encoded = encoded_turns
        self._conversations = []
        self._nodes: list[_Node] = []

    def has_room(self, turns: Sequence[Turn], max_tokens: int) -> bool:
        """Return whether a conversation shares the root and either adds no tokens or fits within ``max_tokens``."""
        shared_prefix = self._shared_nodes(turns)
        n_new_tokens = sum(
            len(self._encoded[turn].token_ids) for turn in turns[len(shared_prefix) :]
        )
        return bool(shared_prefix) and (
            not n_new_tokens or self._nodes[-1].end + n_new_tokens <= max_tokens
        )

    def add(self, turns: Sequence[Turn], **metadata) -> None:
        """Append the turns after the shared prefix and record the conversation's metadata and last node."""
        path = self._shared_nodes(turns)
        for turn in turns[len(path) :]:
            start = self._nodes[-1].end if self._nodes else 0
            node = _Node(turn, start, start + len(self._encoded[turn].token_ids), 0, [])
            if path:
                parent = self._nodes[path[-1]]
                parent.children[turn] = len(self._nodes)
                node.first_position, node.ancestors = (
                    parent.next_position,
                    parent.visible(),
                )
            path.append(len(self._nodes))
            self._nodes.append(node)
        self._conversations.append({**metadata, "last_node": path[-1]})

    def as_row(self) -> dict:
        """Return the sequence's token ids, position ids, loss mask, attention intervals and conversations."""
        return {
            "token_ids": np.concatenate(
                [self._encoded[node.turn].token_ids for node in self._nodes]
            ),
            "position_ids": np.concatenate(
                [
                    np.arange(node.first_position, node.next_position, dtype=np.int32)
                    for node in self._nodes
                ]
            ),
            "loss_mask": np.concatenate(
                [self._encoded[node.turn].loss_mask for node in self._nodes]
            ),
            "nodes": [
                {"start": node.start, "end": node.end, "ancestors": node.ancestors}
                for node in self._nodes
            ],
            "conversations": self._conversations,
        }

    def _shared_nodes(self, turns: Sequence[Turn]) -> list[int]:
        path = []
        children = {self._nodes[0].turn: 0} if self._nodes else {}
        while len(path) < len(turns) and turns[len(path)] in children:
            path.append(children[turns[len(path)]])
            children = self._nodes[path[-1]].children
        return path


def visible_tokens(node: Mapping) -> Iterator[np.ndarray]:
    """Yield the token index ranges that the last token of a :meth:`PrefixTree.as_row` node attends to."""
    return (
        np.arange(interval["start"], interval["end"])
        for interval in (*node["ancestors"], node)
    )
