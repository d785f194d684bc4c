"""Booking index for one pool of numbered units, for fast lookup of the lowest free unit.

Time is divided into buckets that each hold a few interval endpoints. Two segment trees over the
buckets store sets of units as bitmasks: the units booked for any part of a bucket, and those
booked for all of it. Together they rule out every busy unit except the few whose bookings have
endpoints in the same buckets as the request's. Only those are checked individually.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable

ALWAYS, FOREVER = -(2**63), 2**63 - 1

_ENDS_PER_BUCKET = 32

# The nodes that cover a range of leaves, and the ancestors of its first and last leaf.
_Nodes = tuple[list[int], list[int]]


class _UnitSegmentTree:
    """Segment tree of unit bitmasks that supports range updates and range union queries."""

    def __init__(self, num_leaves: int):
        self._everywhere = [0] * (2 * num_leaves)
        self._somewhere = [0] * (2 * num_leaves)

    def add(self, nodes: _Nodes, unit_mask: int) -> None:
        for node in nodes[0]:
            self._everywhere[node] |= unit_mask
            self._somewhere[node] |= unit_mask
        for node in nodes[1]:
            self._somewhere[node] |= unit_mask

    def union(self, nodes: _Nodes) -> int:
        unit_mask = 0
        for node in nodes[0]:
            unit_mask |= self._somewhere[node]
        for node in nodes[1]:
            if ancestor_mask := self._everywhere[node]:
                unit_mask |= ancestor_mask
        return unit_mask


class BookingCalendar:
    """Half-open bookings of units numbered from 1, bucketed by the expected ``endpoints``."""

    def __init__(self, endpoints: Iterable[int]):
        self._cuts = sorted({ALWAYS, *sorted(endpoints)[::_ENDS_PER_BUCKET], FOREVER})
        self._leaves = 1 << len(self._cuts).bit_length()
        self._touched, self._filled = _UnitSegmentTree(self._leaves), _UnitSegmentTree(
            self._leaves
        )
        # Sorted booking endpoints per unit. A unit is free at a given time if an even number of
        # its endpoints are at or before that time.
        self._edges: dict[int, list[int]] = defaultdict(list)

    def block(self, unit: int, start: int, end: int) -> None:
        """Book the given unit, unless it has an overlapping booking."""
        if self._is_free(unit, start, end):
            self._book(unit, start, end, *self._buckets(start, end))

    def lowest_free(
        self, start: int, end: int, capacity: int, book: bool
    ) -> int | None:
        """Return the lowest unit up to ``capacity`` free in [start, end); ``book`` reserves it."""
        contained, overlapping = self._buckets(start, end)
        busy_mask = self._touched.union(contained) | self._filled.union(overlapping) | 1
        while (unit := (busy_mask ^ (busy_mask + 1)).bit_length() - 1) <= capacity:
            if self._is_free(unit, start, end):
                if book:
                    self._book(unit, start, end, contained, overlapping)
                return unit
            busy_mask |= 1 << unit
        return None

    def _is_free(self, unit: int, start: int, end: int) -> bool:
        endpoints = self._edges[unit]
        index = bisect_right(endpoints, start)
        return index % 2 == 0 and (index == len(endpoints) or end <= endpoints[index])

    def _book(
        self, unit: int, start: int, end: int, contained: _Nodes, overlapping: _Nodes
    ) -> None:
        index = bisect_right(self._edges[unit], start)
        self._edges[unit][index:index] = start, end
        self._touched.add(overlapping, 1 << unit)
        self._filled.add(contained, 1 << unit)

    def _buckets(self, start: int, end: int) -> tuple[_Nodes, _Nodes]:
        """Return tree nodes for the buckets the interval fully contains, and those it overlaps."""
        boundaries = self._cuts
        return (
            self._nodes(
                bisect_left(boundaries, start), bisect_right(boundaries, end) - 1
            ),
            self._nodes(
                bisect_right(boundaries, start) - 1, bisect_left(boundaries, end)
            ),
        )

    def _nodes(self, low: int, high: int) -> _Nodes:
        covering_nodes, ancestors = [], []
        if low >= high:
            return covering_nodes, ancestors
        low = low + self._leaves
        high = high + self._leaves
        first, last = low, high - 1
        while low < high:
            if low & 1:
                covering_nodes.append(low)
            if high & 1:
                covering_nodes.append(high - 1)
            low, high = (low + 1) >> 1, high >> 1
        while first > 1:
            first, last = first >> 1, last >> 1
            ancestors += (first,) if first == last else (first, last)
        return covering_nodes, ancestors
