"""Best-first branch-and-bound search over genre groups, run by each task for a batch of users.

Genre groups are the leaves of a tree in which each node gives an upper bound on the scores in its subtree.
Only nodes whose bound can still reach a user's top k are expanded, so the cost scales with k and the
tree depth rather than the number of groups.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 4


class GenreGroupTree:
    """Search tree over genre groups, each with an ID (``names``), movie count and genre flags. Leaves come first."""

    def __init__(self, names: np.ndarray, sizes: np.ndarray, flags: np.ndarray):
        order = np.lexsort(flags.T[np.argsort(flags.std(axis=0), kind="stable")])
        flags = flags[order].astype(np.int32)
        self.sizes = sizes[order]
        levels = []
        leaves_per_node = 1
        prev_level_size = 0
        while not levels or len(levels[-1][0]) > 1:
            starts = np.arange(0, len(flags), leaves_per_node)
            min_flags = np.minimum.reduceat(flags, starts)
            max_flags = np.maximum.reduceat(flags, starts)
            max_extra_flags = np.maximum.reduceat(
                (flags > min_flags[np.arange(len(flags)) // leaves_per_node]).sum(
                    axis=1
                ),
                starts,
            )
            level_start = sum(len(level[0]) for level in levels)
            first_child = (
                level_start - prev_level_size + FAN_OUT * np.arange(len(starts))
            )
            n_children = np.clip(level_start - first_child, 0, FAN_OUT)
            min_group_id = np.minimum.reduceat(names[order], starts)
            levels.append(
                (
                    min_group_id,
                    min_flags,
                    max_flags,
                    max_extra_flags,
                    first_child,
                    n_children,
                )
            )
            leaves_per_node = leaves_per_node * FAN_OUT
            prev_level_size = len(starts)
        (
            self.names,
            self._least,
            self._most,
            self._n_raised,
            self._first_child,
            self._n_children,
        ) = map(np.concatenate, zip(*levels))

    def search(
        self, preferences: np.ndarray, top_k: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the user, node and score of every group that may contain one of a user's ``top_k`` movies.

        Movies are ranked by score, then by ID. A node is pruned once ``top_k`` movies are known to outrank
        its best movie: all movies in higher-scoring groups, plus the first movie of each tied group with a
        lower ID.
        """
        user = np.arange(len(preferences))
        node = np.full(len(preferences), len(self.names) - 1)
        scores = self.bounds(preferences, node)
        while True:
            order = np.lexsort([self.names[node], -scores, user])
            user = user[order]
            node = node[order]
            scores = scores[order]
            is_leaf = node < len(self.sizes)
            user_start = np.searchsorted(user, user)
            is_tie_start = (np.diff(scores, prepend=0) != 0) | (
                user_start == np.arange(len(user))
            )
            tie_start = np.maximum.accumulate(np.arange(len(user)) * is_tie_start)

            cum_leaves = _exclusive_cumsum(is_leaf)
            cum_extra_movies = _exclusive_cumsum(
                is_leaf * (self.sizes.take(node, mode="clip") - 1)
            )
            remaining_slots = (
                top_k[user]
                - (cum_leaves - cum_leaves[user_start])
                - (cum_extra_movies[tie_start] - cum_extra_movies[user_start])
            )
            cum_internal_nodes = _exclusive_cumsum(~is_leaf)
            expand_mask = ~is_leaf & (
                FAN_OUT * (cum_internal_nodes - cum_internal_nodes[user_start])
                < remaining_slots
            )
            keep_mask = (remaining_slots > 0) & ~expand_mask
            if not expand_mask.any():
                return user[keep_mask], node[keep_mask], scores[keep_mask]

            n_children = self._n_children[node[expand_mask]]
            child_users = np.repeat(user[expand_mask], n_children)
            child_offsets = self._first_child[node[expand_mask]] - _exclusive_cumsum(
                n_children
            )
            children = np.repeat(child_offsets, n_children) + np.arange(
                len(child_users)
            )
            user = np.append(user[keep_mask], child_users)
            node = np.append(node[keep_mask], children)
            scores = np.append(
                scores[keep_mask], self.bounds(preferences[child_users], children)
            )

    def bounds(self, preferences: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the scores in each node's subtree, exact for a leaf.

        The bound is the score of the node's minimum flags plus its ``_n_raised`` largest per-genre gains.
        """
        base_scores = preferences * self._least[nodes]
        gains = np.sort(preferences * self._most[nodes] - base_scores, axis=1)[:, ::-1]
        return (
            base_scores
            + gains * (np.arange(gains.shape[1]) < self._n_raised[nodes, None])
        ).sum(axis=1)


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values) - values
