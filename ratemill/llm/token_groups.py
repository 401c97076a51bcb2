"""Bounded groups of token sets, and the Jaccard similarity edges between two groups."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ratemill.llm.blocks import BLOCK_TYPE, pack, unpack

GROUP = (
    "struct<nodes:array<bigint>,copies:array<bigint>,sizes:array<bigint>,"
    f"tokens:binary,members:{BLOCK_TYPE}>"
)
_TOKENS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class TokenGroup:
    """Token sets with their ids (``nodes``), duplicate counts (``copies``) and ``sizes``.

    ``tokens`` is the sorted union of the sets. ``members`` holds each set's indices into that
    union, and stays compressed until :meth:`open` is called.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    members: list[bytes]

    @staticmethod
    def stored(
        nodes: list[int], copies: list[int], token_sets: list[np.ndarray]
    ) -> tuple:
        """Serialize the token sets as a ``GROUP`` struct."""
        tokens, indices = np.unique(np.concatenate(token_sets), return_inverse=True)
        return (
            nodes,
            copies,
            list(map(len, token_sets)),
            tokens.tobytes(),
            pack(indices.astype(np.int32)),
        )

    @classmethod
    def load(cls, record: dict) -> "TokenGroup":
        arrays = (np.array(record[name]) for name in ("nodes", "copies", "sizes"))
        return cls(
            *arrays, np.frombuffer(record["tokens"], np.int64), record["members"]
        )

    def open(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decompress memberships into arrays of set indices and positions in ``token_indices``."""
        column_lookup = np.full(len(self.tokens), -1)
        column_lookup[token_indices] = np.arange(len(token_indices))
        columns = column_lookup[unpack(self.members, np.int32)]
        set_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return set_indices[columns >= 0], columns[columns >= 0]


def _incidence_matrix(
    memberships: tuple[np.ndarray, np.ndarray], n_sets: int, token_range: range
) -> np.ndarray:
    set_indices, columns = memberships
    in_range = (columns >= token_range.start) & (columns < token_range.stop)
    matrix = np.zeros((n_sets, len(token_range)), np.float32)
    matrix[set_indices[in_range], columns[in_range] - token_range.start] = 1
    return matrix


def jaccard_adjacency_matrix(
    queries: TokenGroup, group: TokenGroup, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix of the (query set, group set) pairs that meet the Jaccard threshold.

    A query's overlap with the group's union is an upper bound on its overlap with any member.
    Queries whose bound is below the threshold are pruned; if all are, the group stays compressed.
    """
    adjacency = np.zeros((len(queries.nodes), len(group.nodes)), bool)
    positions = np.searchsorted(group.tokens, queries.tokens).clip(
        max=len(group.tokens) - 1
    )
    common_indices = np.flatnonzero(group.tokens[positions] == queries.tokens)
    query_memberships = queries.open(common_indices)
    upper_bounds = np.bincount(query_memberships[0], minlength=len(queries.nodes))
    candidates = np.flatnonzero(100 * upper_bounds >= min_percent * queries.sizes)
    if not len(candidates):
        return adjacency

    group_memberships = group.open(positions[common_indices])
    overlaps = np.zeros((len(candidates), len(group.nodes)), np.int64)
    for start in range(0, len(common_indices), _TOKENS_PER_PRODUCT):
        token_range = range(
            start, min(start + _TOKENS_PER_PRODUCT, len(common_indices))
        )
        query_matrix = _incidence_matrix(
            query_memberships, len(queries.nodes), token_range
        )[candidates]
        overlaps += (
            query_matrix
            @ _incidence_matrix(group_memberships, len(group.nodes), token_range).T
        ).astype(np.int64)
    union_sizes = queries.sizes[candidates, None] + group.sizes - overlaps
    adjacency[candidates] = 100 * overlaps >= min_percent * union_sizes
    return adjacency


def _connected_component_masks(
    adjacency: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column masks for each component of a bipartite graph that has an edge."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.arange(len(unvisited)) == unvisited.argmax()
        row_mask = np.zeros_like(unvisited)
        column_mask = np.zeros(adjacency.shape[1], bool)
        while frontier.any():
            row_mask |= frontier
            new_columns = adjacency[frontier].any(axis=0) & ~column_mask
            column_mask |= new_columns
            frontier = adjacency[:, new_columns].any(axis=1) & ~row_mask
        unvisited &= ~row_mask
        yield row_mask, column_mask


def summarize_links(
    queries: TokenGroup, group: TokenGroup, min_percent: int
) -> list[tuple]:
    """Return each linked node, its local component's minimum id and its duplicate-weighted degree.

    This preserves the components and degrees of the full edge list with one entry per node.
    """
    is_self_join = queries.nodes[0] == group.nodes[0]
    adjacency = jaccard_adjacency_matrix(queries, group, min_percent)
    summary = []
    query_degrees = adjacency @ group.copies - (queries.copies if is_self_join else 0)
    group_degrees = (
        np.zeros_like(group.copies) if is_self_join else queries.copies @ adjacency
    )
    for row_mask, column_mask in _connected_component_masks(adjacency):
        nodes = np.append(queries.nodes[row_mask], group.nodes[column_mask]).tolist()
        degrees = np.append(
            query_degrees[row_mask], group_degrees[column_mask]
        ).tolist()
        component_id = min(nodes)
        summary += [
            (node, component_id, degree)
            for node, degree in zip(nodes, degrees)
            if degree
        ]
    return summary
