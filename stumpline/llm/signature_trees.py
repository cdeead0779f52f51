"""Link similar sets within a block by dual-tree traversal of signature trees.

A leaf holds one set as a bitmap. An internal node holds the OR of its children's
bitmaps and the range of their sizes, which give an upper bound on the overlap between
sets in two subtrees. Bit positions are assigned per block without collisions, so for
two leaves the bound is the exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Node:
    """A subtree whose sets each have at least ``smallest`` elements and at most ``largest`` bits set."""

    bitmap: int
    smallest: int
    largest: int
    # The connected component shared by all sets in the subtree, if known.
    label: int | None
    height: int = 0
    children: tuple[Node, ...] = ()


def build_leaves(
    tokens: np.ndarray, offsets: np.ndarray, sizes: Iterable[int], labels: Iterable[int]
) -> list[Node]:
    """Build one leaf per row of tokens. A set's size may include omitted tokens unique to that set."""
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    # Frequent tokens get the high bits, so sorting by bitmap makes similar sets adjacent.
    bit_positions = (
        np.argsort(np.argsort(counts, kind="stable")) - np.sum(counts == 1)
    )[inverse]
    leaves = []
    for start, end, size, label in zip(offsets[:-1], offsets[1:], sizes, labels):
        row_bits = bit_positions[start:end][bit_positions[start:end] >= 0]
        flags = np.zeros(row_bits.max(initial=0) + 1, bool)
        flags[row_bits] = True
        bitmap = int.from_bytes(
            np.packbits(flags, bitorder="little").tobytes(), "little"
        )
        leaves.append(Node(bitmap, size, len(row_bits), label))
    return leaves


def grow(nodes: list[Node]) -> Node:
    """Build a balanced binary tree over ``nodes``, preserving their order."""
    if len(nodes) == 1:
        return nodes[0]
    left = grow(nodes[: len(nodes) // 2])
    right = grow(nodes[len(nodes) // 2 :])
    size_range = min(left.smallest, right.smallest), max(left.largest, right.largest)
    label = left.label if left.label == right.label else None
    return Node(
        left.bitmap | right.bitmap, *size_range, label, right.height + 1, (left, right)
    )


class SimilarityLinker:
    """A union-find that merges the labels of sets with Jaccard similarity of at least ``percent``.

    ``links`` is a spanning forest. Nodes that are already connected are not
    compared, so a large cluster of near-duplicates takes linear time.
    """

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.links: list[tuple[int, int]] = []
        self._parents: dict[int, int] = {}

    def root(self, label: int) -> int:
        """Return the representative of the connected component containing ``label``."""
        while (parent := self._parents.get(label, label)) != label:
            self._parents[label] = self._parents.get(parent, parent)
            label = parent
        return label

    def within(self, tree: Node) -> None:
        """Link similar sets within one tree."""
        if tree.children:
            for child in tree.children:
                self.within(child)
            self.between(*tree.children)
            self._relabel(tree)

    def between(self, left: Node, right: Node) -> None:
        """Link similar sets across two trees."""
        if self._connected(left, right):
            return
        max_overlap = min(
            (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
        )
        min_union = (
            max(left.smallest, max_overlap)
            + max(right.smallest, max_overlap)
            - max_overlap
        )
        if 100 * max_overlap < self.percent * min_union:
            return
        if left.height < right.height:
            left, right = right, left
        if left.children:
            for child in left.children:
                self.between(child, right)
            self._relabel(left)
        else:
            self._parents[self.root(left.label)] = self.root(right.label)
            self.links.append((left.label, right.label))

    def _connected(self, left: Node, right: Node) -> bool:
        both_labelled = left.label is not None and right.label is not None
        return both_labelled and self.root(left.label) == self.root(right.label)

    def _relabel(self, node: Node) -> None:
        if self._connected(*node.children):
            node.label = node.children[0].label
