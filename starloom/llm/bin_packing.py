"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items of the same size are interchangeable, and the best-fit bin for one of them remains the best fit until it is
full. A whole run of them can therefore be placed in one step, with the same result as placing them one by one.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Optional

Histogram = Sequence[tuple[int, int]]


class Bin(NamedTuple):
    room: int
    number: int


class _Node(NamedTuple):
    bin: Bin
    left: Optional["_Node"]
    right: Optional["_Node"]
    height: int


class OpenBins:
    """An AVL tree of bins, ordered by remaining capacity."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, new_bin: Bin) -> None:
        self._root = _insert(self._root, new_bin)

    def remove(self, target_bin: Bin) -> None:
        self._root = _remove(self._root, target_bin)

    def tightest(self, size: int) -> Bin | None:
        """Return the bin with the least remaining capacity that fits `size`, breaking ties by lowest bin number."""
        node, best_fit = self._root, None
        while node:
            best_fit, node = (
                (node.bin, node.left)
                if node.bin.room >= size
                else (best_fit, node.right)
            )
        return best_fit

    def roomiest(self) -> Bin:
        return self.tightest(_find_max(self._root).room)


def pack(
    histogram: Histogram, capacity: int, max_bins: int | None = None
) -> Iterator[tuple[int, int]]:
    """Pack items, given as (size, count) by decreasing size. Yield (bin number, count) for consecutive runs of items.

    An item that fits in no open bin opens a new one, and is that bin's only item if it exceeds `capacity`. Once
    `max_bins` are open, such an item overfills the least-loaded bin instead.
    """
    bins, num_bins = OpenBins(), 0
    for size, remaining in histogram:
        while remaining:
            target_bin = bins.tightest(size)
            if target_bin is None and num_bins != max_bins:
                target_bin = Bin(capacity, num_bins)
                num_bins = num_bins + 1
            else:
                target_bin = target_bin or bins.roomiest()
                bins.remove(target_bin)
            num_placed = min(remaining, max(1, target_bin.room // size))
            bins.add(Bin(target_bin.room - num_placed * size, target_bin.number))
            remaining -= num_placed
            yield target_bin.number, num_placed


def compute_balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Return the average load per bin, after setting aside a dedicated bin for each item that exceeds the average."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total_size or count >= num_bins:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return total_size // num_bins


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(root_bin: Bin, left: _Node | None, right: _Node | None) -> _Node:
    return _Node(root_bin, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(root_bin: Bin, left: _Node | None, right: _Node | None) -> _Node:
    """Build a node from subtrees whose heights differ by at most two, rotating so that they differ by at most one."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.bin, left.left, _make_node(root_bin, inner, right))
        return _make_node(
            inner.bin,
            _make_node(left.bin, left.left, inner.left),
            _make_node(root_bin, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(right.bin, _make_node(root_bin, left, inner), right.right)
        return _make_node(
            inner.bin,
            _make_node(root_bin, left, inner.left),
            _make_node(right.bin, inner.right, right.right),
        )
    return _make_node(root_bin, left, right)


def _insert(node: _Node | None, new_bin: Bin) -> _Node:
    if node is None:
        return _make_node(new_bin, None, None)
    if new_bin < node.bin:
        return _rebalance(node.bin, _insert(node.left, new_bin), node.right)
    return _rebalance(node.bin, node.left, _insert(node.right, new_bin))


def _remove(node: _Node, target_bin: Bin) -> _Node | None:
    if target_bin < node.bin:
        return _rebalance(node.bin, _remove(node.left, target_bin), node.right)
    if target_bin > node.bin:
        return _rebalance(node.bin, node.left, _remove(node.right, target_bin))
    if node.left is None:
        return node.right
    predecessor = _find_max(node.left)
    return _rebalance(predecessor, _remove(node.left, predecessor), node.right)


def _find_max(node: _Node) -> Bin:
    while node.right:
        node = node.right
    return node.bin
