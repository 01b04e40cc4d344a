"""DOM alignment of a site's pages using simple tree matching (Yang, 1991).

The page trees are merged into one *wrapper* by partial tree alignment (Zhai and Liu, 2005):
matched nodes are merged, and unmatched nodes are inserted as optional. Each page node is then
assigned the *slot* of the wrapper node it matches. Consecutive siblings with the same shape, such
as an article's paragraphs, collapse into one node, so a page's shape is independent of its length.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from orderlake.llm.dom import Node

PROSE_TAGS = frozenset("p h2 h3 h4 h5 h6 pre blockquote".split())

# Same-shape siblings with these tags are usually distinct layout regions rather than list items.
_LAYOUT_TAGS = frozenset({"div", "td"})
_LAYOUT_COLUMNS = 8

# Up to this size, Python lists fill the DP table faster than NumPy arrays, with identical results.
_SMALL_TABLE_CELLS = 10_000

Pairs = list[tuple[int, int]]


class _Shape(NamedTuple):
    tag: str
    names: frozenset[str]
    children: tuple[int, ...]


def assign_slots(pages: list[Node]) -> None:
    """Set each node's ``slot`` to the path of its matching node in the pages' wrapper."""
    registry = _ShapeRegistry()
    shape_ids = [registry.of(page) for page in pages]
    wrapper_id = reduce(registry.merge, dict.fromkeys(shape_ids))
    for page in pages:
        registry.assign(page, wrapper_id, ())


class _ShapeRegistry:
    """Interns equal subtrees under one id, so each pair of shapes is matched once for all pages."""

    def __init__(self):
        self._shapes: list[_Shape] = []
        self._numbers: dict[_Shape, int] = {}
        self._nodes: dict[Node, tuple[int, list[list[Node]]]] = {}
        self._matches: dict[tuple[tuple[int, ...], ...], tuple[int, Pairs]] = {}

    def of(self, node: Node) -> int:
        children, runs = [], []
        for shape_id, siblings in groupby(node.children, self.of):
            run = list(siblings)
            is_layout = run[0].tag in _LAYOUT_TAGS and len(run) <= _LAYOUT_COLUMNS
            groups = [[child] for child in run] if is_layout else [run]
            runs += groups
            children += [shape_id] * len(groups)
        tag = "p" if node.tag in PROSE_TAGS else node.tag
        shape_id = self._number(_Shape(tag, node.names, tuple(children)))
        self._nodes[node] = shape_id, runs
        return shape_id

    def match(self, shape_id: int, other: int) -> tuple[int, Pairs]:
        """Return the weight and child index pairs of the best order-preserving top-down matching.

        Nodes match if their tags are equal, and get a higher weight if their names are also equal.
        """
        left, right = self._shapes[shape_id], self._shapes[other]
        if left.tag != right.tag:
            return 0, []
        children = left.children, right.children
        if (cached := self._matches.get(children)) is None:
            pairs = self._best_pairs(*children)
            child_weight = sum(self.match(left.children[i], right.children[j])[0] for i, j in pairs)
            cached = self._matches[children] = child_weight, pairs
        node_weight = 1 + (left.names == right.names) * (4 if left.names else 1)
        return node_weight + cached[0], cached[1]

    def merge(self, shape_id: int, other: int) -> int:
        if shape_id == other:
            return shape_id
        left, right = self._shapes[shape_id].children, self._shapes[other].children
        children, next_left, next_right = [], 0, 0
        for i, j in self.match(shape_id, other)[1]:
            children += *left[next_left:i], *right[next_right:j], self.merge(left[i], right[j])
            next_left, next_right = i + 1, j + 1
        children += left[next_left:] + right[next_right:]
        return self._number(self._shapes[shape_id]._replace(children=tuple(children)))

    def assign(self, node: Node, wrapper_id: int, slot: tuple[int, ...]) -> None:
        """Assign slots recursively. An unmatched child gets a negative index unique to its shape."""
        node.slot = slot
        shape_id, runs = self._nodes[node]
        alignment = dict(self.match(shape_id, wrapper_id)[1]) if runs else {}
        for index, (child_id, run) in enumerate(zip(self._shapes[shape_id].children, runs)):
            slot_index = alignment.get(index, ~child_id)
            matched_id = self._shapes[wrapper_id].children[slot_index] if slot_index >= 0 else child_id
            for child in run:
                self.assign(child, matched_id, (*slot, slot_index))

    def _number(self, shape: _Shape) -> int:
        shape_id = self._numbers.setdefault(shape, len(self._shapes))
        if shape_id == len(self._shapes):
            self._shapes.append(shape)
        return shape_id

    def _best_pairs(self, left: tuple[int, ...], right: tuple[int, ...]) -> Pairs:
        is_small = len(left) * len(right) <= _SMALL_TABLE_CELLS
        table = self._small_table(left, right) if is_small else self._large_table(left, right)
        pairs, j = [], 0
        for i, (row, next_row) in enumerate(pairwise(table)):
            while row[j]:
                weight = self.match(left[i], right[j])[0]
                if weight and row[j] == next_row[j + 1] + weight:
                    pairs.append((i, j))
                    j += 1
                    break
                if row[j] == next_row[j]:
                    break
                j += 1
        return pairs

    def _small_table(self, left: Sequence[int], right: Sequence[int]) -> list[list[int]]:
        """Build the DP table: ``[i][j]`` is the best weight for ``left[i:]`` and ``right[j:]``."""
        table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i in reversed(range(len(left))):
            for j in reversed(range(len(right))):
                match_weight = table[i + 1][j + 1] + self.match(left[i], right[j])[0]
                table[i][j] = max(match_weight, table[i + 1][j], table[i][j + 1])
        return table

    def _large_table(self, left: Sequence[int], right: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield the same DP rows, checkpointing one per block and recomputing blocks on demand."""
        unique_ids, columns = np.unique(right, return_inverse=True)
        block_size = math.isqrt(len(left)) + 1
        blocks = [left[start : start + block_size] for start in range(0, len(left), block_size)]

        def compute_block(block: Sequence[int], next_row: np.ndarray) -> list[np.ndarray]:
            weights = {
                shape_id: np.array([self.match(shape_id, other)[0] for other in unique_ids.tolist()])
                for shape_id in set(block)
            }
            rows = []
            for shape_id in reversed(block):
                best = np.append(np.maximum(next_row[1:] + weights[shape_id][columns], next_row[:-1]), 0)
                rows.append(next_row := np.maximum.accumulate(best[::-1])[::-1])
            return rows[::-1]

        checkpoints = [last_row := np.zeros(len(right) + 1, np.int64)]
        for block in reversed(blocks[1:]):
            checkpoints.append(compute_block(block, checkpoints[-1])[0])
        for block in blocks:
            yield from compute_block(block, checkpoints.pop())
        yield last_row
